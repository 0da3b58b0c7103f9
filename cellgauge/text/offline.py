"""Stubs that implement the model interfaces, for dry runs where no real model is available.

They rely on character matching and hashing only and do not capture semantics.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from cellgauge.text.enrich import (
    PROMPT,
    DEFAULT_DESCRIPTION_TEMPLATE,
    TYPICAL_DEMAND_BY_TYPE,
)
from cellgauge.text.labels import AREA_TYPES, CLASSIFY_TASK, GENERIC_WORD, Label

_PROMPT_PATTERN = re.compile("(.*)".join(map(re.escape, PROMPT.split("%s"))), re.DOTALL)


def overlap_classifier(
    texts: list[str], labels: Sequence[Label], task: str
) -> list[list[str]]:
    """Rank matching labels by character bigram overlap and append the last label as a fallback."""
    bigrams_by_label = {
        label.name: {*pairwise(label.name), *pairwise(label.description)}
        for label in labels
    }
    predictions = []
    for text in texts:
        bigrams = set(pairwise(text.replace(GENERIC_WORD, "")))
        overlaps = {
            name: len(bigrams & label_bigrams)
            for name, label_bigrams in bigrams_by_label.items()
            if bigrams & label_bigrams
        }
        predictions.append(
            [*sorted(overlaps, key=overlaps.get, reverse=True), labels[-1].name]
        )
    return predictions


def stock_writer(prompts: list[str]) -> list[str]:
    """Return the default description for the area named in each prompt."""
    names, regions = zip(
        *[_PROMPT_PATTERN.fullmatch(prompt).groups() for prompt in prompts]
    )
    predictions = overlap_classifier(list(names), AREA_TYPES, CLASSIFY_TASK)
    return [
        DEFAULT_DESCRIPTION_TEMPLATE
        % (name.strip(" "), region.strip(" "), TYPICAL_DEMAND_BY_TYPE[labels[0]])
        for name, region, labels in zip(names, regions, predictions)
    ]


def hashing_embedder(texts: list[str], dimensions: int = 64) -> np.ndarray:
    """Embed each text by signed feature hashing of its character bigrams, then L2-normalize."""
    vectors = np.zeros((len(texts), dimensions), np.float32)
    for vector, text in zip(vectors, texts):
        hashes = np.array(
            [zlib.crc32((a + b).encode()) for a, b in pairwise(text.lower())], int
        )
        np.add.at(vector, (hashes >> 1) % dimensions, (hashes & 1) * 2 - 1)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, 1)

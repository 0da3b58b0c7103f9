"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellgauge.llm.frames import WORD_PATTERN

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er in ing ed ly wh sh ou the",
    "de": "sch ung keit ein ich zu pf ü ä ber",
    "fr": "eau é aux ier oi è que ç ment elle",
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "é😀 漢\x00字 \x1c", "a\x0bb\x0cc\r\nd"]


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def prose(seed, words=80, lang="en"):
    """Generate sentences of synthetic words, mixing in English stop words for ``en``."""
    rng = Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang].split()

    def generate_word():
        if lang == "en" and rng.random() < 0.3:
            return rng.choice(["the", "of", "is", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 9 + ["."]) for _ in range(words)
    )


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def documents(spark, texts, ids=None, langs=None, sources=None):
    columns = (
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    )
    return table(spark, zip(*columns), DOCUMENT_COLUMNS)


def table(spark, rows, schema_ddl):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}

"""Test secret detection and redaction. All keys, tokens and passwords here are fake."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cellgauge.llm import randomness
from cellgauge.llm.secret_scan import (
    find_secrets,
    fit_thresholds,
    select_threshold,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

IDENTIFIERS = (
    "internationalization AbstractSingletonProxyFactoryBean /usr/local/share/documentation "
    "the-quick-brown-fox-jumps-2024 max_connections_per_second_limit 00000000000000000000001 "
    "abcdefghijklmnopqrstuvwxyz012345 a1a1a1a1a1a1a1a1a1a1a1 INTERNATIONALIZATIONS"
)


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def test_chi_squared_p_values_match_reference_tables():
    for statistic, dof in ((3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)):
        assert randomness.chi_squared_p_value(statistic, dof) == pytest.approx(
            0.05, abs=1e-4
        )


def test_each_randomness_check_detects_its_target_pattern():
    assert randomness.uniformity_p_value((0, 1) * 16, [1] * 16) < 1e-6
    assert randomness.runs_p_value((0, 0, 1, 1) * 8) > 0.5
    assert (
        max(
            randomness.runs_p_value((0, 1) * 16),
            randomness.runs_p_value((0,) * 16 + (1,) * 16),
        )
        < 1e-6
    )
    assert randomness.serial_correlation_p_value(tuple(range(32))) < 1e-5


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
def test_random_tokens_have_near_uniform_p_values(encoding):
    rng = Random(1)
    tokens = [random_token(rng, encoding, 40) for _ in range(1000)]
    p_values = np.array(
        [randomness.randomness_p_value(t, randomness.infer_encoding(t)) for t in tokens]
    )
    assert (p_values < 0.001).mean() < 0.01 and 0.35 < (p_values < 0.5).mean() < 0.6


def test_excess_low_p_values_raise_threshold():
    assert select_threshold([1, 3, 5, 10, 30, 50, 900], 0.05) == 0.001
    assert select_threshold([500, 300, 100, 10, 30, 50, 900], 0.05) == 0.01
    assert select_threshold([50, 30, 20, 9, 9, 9, 0], 0.05) == 0.1


def test_patterns_return_exact_spans_in_code_points(spark):
    cases = {
        '😀 API_Key" : "abc.123" token=short': [("assign", 2, 21)],
        "secret=token=abcdef paſſword=abcdef": [("assign", 0, 19)],
        f"AKIA{'Z' * 16} AKIA{'Z' * 15}": [("access", 0, 20)],
        f"é{'a' * 24} {'a' * 23}": [("hex", 1, 25)],
        f"passwd:{'0' * 24}": [("assign", 0, 31), ("hex", 7, 31)],
        f"{'x ' * 1_000_000}token=abcdef": [("assign", 2_000_000, 2_000_012)],
        **dict.fromkeys([*EDGE_CASE_TEXTS, IDENTIFIERS], []),
    }
    docs = documents(spark, [*cases] * 2).withColumn("secrets", lit("clash"))
    actual = collect_by_doc_id(find_secrets(docs, fit_thresholds(docs)))
    assert [actual[n].secrets for n in range(2 * len(cases))] == [*cases.values()] * 2


def test_detects_injected_tokens_without_false_positives(spark):
    rng = Random(2)
    tokens = [
        random_token(rng, ["base62", "base64"][n % 2], 24 + n % 40) for n in range(300)
    ]
    docs = documents(
        spark, [f"{prose(n, 20)} {t} {IDENTIFIERS}" for n, t in enumerate(tokens)]
    )
    rows = find_secrets(docs, fit_thresholds(docs)).collect()
    detected = [row.text[start:end] for row in rows for _, start, end in row.secrets]
    assert set(detected) <= set(tokens) and len(detected) >= 0.95 * len(tokens)


def test_redaction_merges_overlapping_secrets(spark):
    texts = [f"token={'0' * 30} and {'a' * 24}.", "clean", "", None]
    actual = collect_by_doc_id(redact_secrets(documents(spark, texts), {}))
    assert [actual[n].text for n in range(4)] == ["[SECRET] and [SECRET].", *texts[1:]]


def test_detects_keys_of_16_to_19_characters(spark):
    rng = Random(3)
    tokens = [random_token(rng, "base62", 16 + n % 4) for n in range(200)]
    docs = documents(
        spark, [f"{prose(n, 20)} {t} {IDENTIFIERS}" for n, t in enumerate(tokens)]
    )
    rows = find_secrets(docs, fit_thresholds(docs)).collect()
    detected = [row.text[start:end] for row in rows for _, start, end in row.secrets]
    assert set(detected) <= set(tokens) and len(detected) >= 0.95 * len(tokens)


@pytest.mark.parametrize(
    "setting, encoding",
    [
        ("https://host/api-v2/{}", "base62"),
        ("https://host/api-v2/{}/status", "base64url"),
        ("backup_of_the-signing-key_{}", "base64"),
        ("https://host/documentation/downloads/attachments/{}", "base62"),
    ],
)
def test_key_embedded_in_longer_token_is_covered_by_one_span(spark, setting, encoding):
    rng, key_start = Random(4), setting.index("{")
    texts = [setting.format(random_token(rng, encoding, 40)) for _ in range(200)]
    docs = documents(spark, texts)
    detected = [
        row.secrets for row in find_secrets(docs, fit_thresholds(docs)).collect()
    ]
    single_spans = [spans[0] for spans in detected if len(spans) == 1]
    assert (
        sum(
            span.start <= key_start and key_start + 40 <= span.end
            for span in single_spans
        )
        >= 190
    )


def test_detects_random_digits_except_in_fractional_parts(spark):
    digits = "8474337369372327"
    docs = documents(spark, [f"pin {digits}", f"pin.{digits}", f"share 0.{digits}"])
    actual = collect_by_doc_id(find_secrets(docs, {("decimal", 9): 0.001}))
    assert [actual[n].secrets for n in range(3)] == [[("random", 4, 20)]] * 2 + [[]]

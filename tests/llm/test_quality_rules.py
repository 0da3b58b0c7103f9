"""Test text metrics and Kneser-Ney perplexity against pure Python reference implementations."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from cellgauge.llm.kneser_ney import fit_ngram_model, compute_perplexity
from cellgauge.llm.quality_rules import (
    TEXT_METRICS,
    SYMBOLS,
    quality_report,
    with_text_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tests.support import collect_sorted_tuples

ORDER = 3


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    starts = [i for i, window in enumerate(windows) if window_counts[window] > 1]
    repeated_words = len({i + n for i in starts for n in range(5)})
    counts = (len(words), len("".join(words)), sum(map(text.count, SYMBOLS)))
    has_failed = len(words) < 10 or 5 * repeated_words > len(words)
    return *counts, len(lines) - len(set(lines)), repeated_words, has_failed


def grams_of(text):
    symbols = ["start"] * (ORDER - 1) + list((text or "").encode()) + ["end"]
    return [tuple(symbols[i : i + ORDER]) for i in range(len(symbols) - ORDER + 1)]


def reference_ngram_model(counts):
    """Return a function giving P(last symbol | context), fitted on n-gram counts of one order."""
    if not counts or () in counts:
        return lambda ngram: 1 / 255
    backoff = reference_ngram_model(Counter(ngram[1:] for ngram in counts))
    count_freqs = Counter(counts.values())
    discounts = [0, 0.5, 1, 1.5]
    counts_by_context = defaultdict(list)
    for k in (1, 2, 3):
        if count_freqs[1] and count_freqs[k]:
            estimate = (
                k
                - (k + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[k + 1]
                / count_freqs[k]
            )
            discounts[k] = estimate if 0 < estimate < k else discounts[k]
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return backoff(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (discounted_count + backoff_mass * backoff(ngram[1:])) / sum(
            context_counts
        )

    return probability


def test_text_metrics_match_reference(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "é ", "\n", "<", "\r"], k=n)) for n in range(150)
    ]
    boundary_text = "a b c d e a b c d e " + " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS,
        *[prose(1)] * 2,
        prose(2, 100_000),
        boundary_text,
        boundary_text[:-3],
    ]
    metrics_df = with_text_metrics(
        documents(spark, texts).withColumn("n_words", lit("clash"))
    )
    expected = [(n, *reference_metrics(text or "")) for n, text in enumerate(texts)]
    assert (
        collect_sorted_tuples(metrics_df, "doc_id", *TEXT_METRICS, "base_failed")
        == expected
    )


def test_perplexity_matches_reference_regardless_of_array_size(spark):
    train_texts = {
        "en": [prose(n) for n in range(9)] + [""],
        None: [prose(1, 90, "de"), None],
        "xx": [],
    }
    langs = [lang for lang, texts in train_texts.items() for _ in texts]
    model = fit_ngram_model(
        documents(spark, sum(train_texts.values(), []), langs=langs), ORDER
    )
    reference = {
        k: reference_ngram_model(Counter(sum(map(grams_of, texts), [])))
        for k, texts in train_texts.items()
    }
    assert sum(
        reference["en"]((116, 104, last)) for last in [*range(254), "end"]
    ) == pytest.approx(1)

    cases = [
        (text, lang)
        for lang in train_texts
        for text in (prose(0), prose(77), "zq 漢", None)
    ]
    docs = documents(
        spark, [text for text, _ in cases], langs=[lang for _, lang in cases]
    )
    log_probs = [
        [math.log(reference[lang](ngram)) for ngram in grams_of(text)]
        for text, lang in cases
    ]
    for max_entries in (10**6, 40):
        actual = collect_sorted_tuples(
            compute_perplexity(docs, model, max_entries), "doc_id", "perplexity"
        )
        assert [p for _, p in actual] == pytest.approx(
            [math.exp(-sum(x) / len(x)) for x in log_probs]
        )


def test_rejects_texts_outside_per_language_perplexity_bounds(spark):
    langs, rng = ["en", "de"] * 150, Random(2)
    texts = [prose(n, 100 + n, lang) for n, lang in enumerate(langs)]
    # Deliberately corrupted texts: random letters, and a template with a varying suffix.
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200)
    )
    template = " ".join("i" * 40 + word for word in prose(1, 200).split())
    texts += [noise, template, prose(1, 200, "fr"), None, noise, texts[0], texts[0]]
    langs += ["en", "en", "de", "en", None, "en", "en"]
    docs = documents(spark, texts, [*range(305), 0, None], langs).withColumn(
        "kept", lit("clash")
    )
    report_df = quality_report(docs)
    actual = collect_by_doc_id(report_df)
    assert report_df.count() == len(texts) and all(
        actual[n].kept for n in [*range(300), None]
    )
    assert [actual[n].kept for n in range(300, 305)] == [False] * 4 + [True]
    assert actual[300].perplexity > actual[300].upper_bound
    assert actual[304].lower_bound < actual[304].perplexity < actual[304].upper_bound
    assert (
        actual[301].perplexity < actual[301].lower_bound and not actual[301].base_failed
    )


def test_word_entropy_rejects_padding_learned_by_model(spark):
    rng = Random(3)
    texts = [prose(n, 150 + n) for n in range(120)]
    # Corrupt 10% of the corpus by appending symbols to every word.
    for n in range(12):
        texts[n] = " ".join(word + 3 * rng.choice("#*$%&") for word in texts[n].split())
    actual = collect_by_doc_id(quality_report(documents(spark, texts)))
    assert [actual[n].kept for n in range(120)] == [False] * 12 + [True] * 108
    assert all(actual[n].word_entropy > actual[n].word_upper_bound for n in range(12))
    total_entropy = math.log(actual[0].perplexity) * (len(texts[0].encode()) + 1)
    assert actual[0].word_entropy == pytest.approx(total_entropy / 150)


@pytest.mark.parametrize("english", [0, 60])
def test_rare_languages_use_pooled_deviation(spark, english):
    langs = ["fr"] * 15 + [None] * 13 + ["en"] * english
    rng = Random(4)
    texts = [prose(n, 150 + n, lang or "de") for n, lang in enumerate(langs)]
    # Corrupt one text in each rare language by appending symbols to every word.
    for n in (0, 15):
        texts[n] = " ".join(
            w + "".join(rng.choices("#*$%&", k=4)) for w in texts[n].split()
        )
    actual = collect_by_doc_id(quality_report(documents(spark, texts, langs=langs)))
    assert not any(row.base_failed for row in actual.values())
    assert [n for n in range(len(texts)) if not actual[n].kept] == [0, 15]

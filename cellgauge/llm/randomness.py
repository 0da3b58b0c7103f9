"""Statistical tests of whether a token could be uniformly random over its encoding's alphabet."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise

# Character classes of each encoding, ordered by increasing alphabet size.
ENCODINGS = {
    "decimal": (string.digits,),
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "-_"),
}

# Per-encoding lookup from character to (value, character class index).
_SYMBOLS = {
    name: {
        char: ("".join(classes).index(char), class_id)
        for class_id, chars in enumerate(classes)
        for char in chars
    }
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    chars = set(token)
    return next(
        (name for name, symbols in _SYMBOLS.items() if chars <= symbols.keys()), None
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value: roughly uniform for random tokens, near 0 otherwise.

    Applies the Šidák correction to the minimum p-value of four tests: chi-squared uniformity of
    characters and of character classes, a runs test on the classes, and serial correlation.
    """
    symbols = _SYMBOLS[encoding]
    class_sizes = [len(chars) for chars in ENCODINGS[encoding]]
    values, class_ids = zip(*(symbols[char] for char in token))
    p_values = (
        uniformity_p_value(values, [1] * len(symbols)),
        uniformity_p_value(class_ids, class_sizes),
        runs_p_value(class_ids),
        serial_correlation_p_value(values),
    )
    return 1 - (1 - min(p_values)) ** len(p_values)


def uniformity_p_value(samples: tuple[int, ...], weights: list[int]) -> float:
    """Run Pearson's chi-squared test that category ``n`` occurs in proportion to ``weights[n]``."""
    sum_squares = sum(
        count * count / weights[category]
        for category, count in Counter(samples).items()
    )
    return chi_squared_p_value(
        sum_squares * sum(weights) / len(samples) - len(samples), len(weights) - 1
    )


def runs_p_value(class_ids: tuple[int, ...]) -> float:
    """Return the two-sided p-value of the Wald-Wolfowitz runs test for multiple categories."""
    n = len(class_ids)
    counts = Counter(class_ids).values()
    sum_squares = sum(count**2 for count in counts)
    sum_cubes = sum(count**3 for count in counts)
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * max(n - 1, 1))
    if variance <= 0:
        return 1.0
    n_runs = 1 + sum(prev != curr for prev, curr in pairwise(class_ids))
    return math.erfc(abs(n_runs - (n + 1 - sum_squares / n)) / math.sqrt(2 * variance))


def serial_correlation_p_value(values: tuple[int, ...]) -> float:
    """Return the two-sided p-value of Knuth's serial correlation test (circular, lag 1)."""
    n, total = len(values), sum(values)
    scaled_variance = n * sum(value * value for value in values) - total * total
    if n < 4 or scaled_variance == 0:
        return 0.0
    sum_products = sum(prev * curr for prev, curr in pairwise((*values, values[0])))
    excess_correlation = (n * sum_products - total * total) / scaled_variance + 1 / (
        n - 1
    )
    return math.erfc(
        abs(excess_correlation) * (n - 1) / math.sqrt(2 * n * (n - 3) / (n + 1))
    )


def chi_squared_p_value(statistic: float, dof: int) -> float:
    """Compute the chi-squared upper-tail probability using its finite series expansion."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    odd_offset = dof % 2 / 2
    term = (
        math.exp(-half_statistic)
        * half_statistic**odd_offset
        / math.gamma(1 + odd_offset)
    )
    tail = math.erfc(math.sqrt(half_statistic)) if odd_offset else 0.0
    for n in range(1, dof // 2 + 1):
        tail = tail + term
        term = term * half_statistic / (n + odd_offset)
    return min(tail, 1.0)

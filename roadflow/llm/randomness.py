"""A battery of randomness tests for short encoded strings, implemented as Spark expressions.

The null hypothesis is that every character was drawn uniformly and independently from the string's alphabet, as in a
generated key. Three nearly independent chi-squared statistics test it:

- character class frequencies: digits, uppercase letters, lowercase letters and symbols;
- uniformity of individual characters, after accounting for the class frequencies;
- character order: runs in the lower and upper half of the alphabet, together with the serial correlation.

Fisher's method combines them into one p-value.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    cbrt,
    coalesce,
    exp,
    instr,
    lit,
    log1p,
    octet_length,
    replace,
    signum,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from roadflow.llm.columns import let, array_sum

# The character classes of common encodings, from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": [digits, "abcdef"],
    "upper hex": [digits, "ABCDEF"],
    "base32": ["234567", ascii_uppercase],
    "lower base32": ["234567", ascii_lowercase],
    "base36": [digits, ascii_lowercase],
    "upper base36": [digits, ascii_uppercase],
    "base62": [digits, ascii_uppercase, ascii_lowercase],
    "base64": [digits, ascii_uppercase, ascii_lowercase, "+/"],
    "base64url": [digits, ascii_uppercase, ascii_lowercase, "-_"],
}

# Correlation between the runs and serial statistics for a random string.
_ORDER_CORRELATION = 0.75


def randomness_p_value(value: Column) -> Column:
    """Return the p-value for the hypothesis that `value` is random, or null if no encoding covers its characters.

    Uses the matching encoding with the smallest alphabet. The string must have at least two characters.
    """
    matched_classes = coalesce(
        *(
            when(value.rlike(rf"\A[{re.escape(''.join(classes))}]+\z"), lit(classes))
            for classes in ENCODINGS.values()
        )
    )
    neg_log_p = let(
        matched_classes,
        lambda classes: when(
            classes.isNotNull(), _test_battery_neg_log_p(value, classes)
        ),
    )
    # Survival function of the chi-squared distribution with six degrees of freedom.
    return let(neg_log_p, lambda x: exp(-x) * (1 + x + x * x / 2))


def _test_battery_neg_log_p(value: Column, classes: Column) -> Column:
    def run_tests(alphabet: Column) -> Column:
        size = F.length(alphabet)
        n_classes = F.size(classes)
        char_chi2 = _chi_squared(value, split(alphabet, ""), size)
        frequency_neg_log_p = let(
            _chi_squared(value, classes, size),
            lambda class_chi2: _chi_squared_neg_log_p(class_chi2, n_classes - 1)
            + _chi_squared_neg_log_p(char_chi2 - class_chi2, size - n_classes),
        )
        scores = transform(
            split(value, ""),
            lambda char: (instr(alphabet, char) - (size + 1) / 2)
            / sqrt((size * size - 1) / 12),
        )
        return frequency_neg_log_p + let(scores, _order_tests_neg_log_p)

    return let(array_join(classes, ""), run_tests)


def _chi_squared(value: Column, categories: Column, alphabet_size: Column) -> Column:
    """Compute Pearson's chi-squared statistic over `categories`, strings of characters that partition the alphabet."""
    length = octet_length(value)

    def compute_term(category: Column) -> Column:
        without_class = call_function("translate", value, category, lit(""))
        other_chars = when(F.length(category) == 1, replace(value, category)).otherwise(
            without_class
        )
        return F.pow(length - octet_length(other_chars), 2) / F.length(category)

    return (
        array_sum(transform(categories, compute_term)) * alphabet_size / length - length
    )


def _order_tests_neg_log_p(scores: Column) -> Column:
    """Return the combined -ln p of the runs and serial correlation tests, given the characters' z-scores."""
    n_pairs = F.size(scores) - 1
    products = zip_with(
        F.slice(scores, 1, n_pairs),
        F.slice(scores, 2, n_pairs),
        lambda left, right: left * right,
    )

    def combine_tests(pair_products: Column) -> Column:
        # A negative product marks the end of a run.
        runs = array_sum(transform(pair_products, lambda product: signum(product)))
        serial = array_sum(pair_products)
        serial_residual = (serial - _ORDER_CORRELATION * runs) / math.sqrt(
            1 - _ORDER_CORRELATION**2
        )
        return (F.pow(runs, 2) + F.pow(serial_residual, 2)) / n_pairs / 2

    return let(products, combine_tests)


def _chi_squared_neg_log_p(statistic: Column, dof: Column) -> Column:
    """Approximate -ln p of a chi-squared statistic using the Wilson-Hilferty transform and Lin's (1989) normal tail."""
    variance = 2 / (9 * dof)
    z_score = (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)

    def approximate_neg_log_p(z: Column) -> Column:
        neg_log_tail = math.log(2) + 0.717 * F.abs(z) + 0.416 * z * z
        return when(z >= 0, neg_log_tail).otherwise(-log1p(-exp(-neg_log_tail)))

    return let(z_score, approximate_neg_log_p)

"""Statistical tests of whether a token's symbols were drawn uniformly and independently from its encoding's alphabet."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    cbrt,
    exp,
    greatest,
    instr,
    least,
    length,
    lit,
    log,
    signum,
    split,
    sqrt,
    transform,
    when,
)

from buspulse.functions.lookup import json_literal
from buspulse.llm.expressions import (
    case_when,
    let,
    map_adjacent_pairs,
    named_struct,
    total,
)

# Encoding name -> (detection regex, character classes), ordered from the narrowest alphabet to the widest.
_ENCODINGS = {
    "hex": ("[0-9a-f]+", (digits, "abcdef")),
    "upper_hex": ("[0-9A-F]+", (digits, "ABCDEF")),
    "base32": ("(?=.*[2-7])[A-Z2-7]+", (ascii_uppercase, "234567")),
    "base36": ("(?=.*[0-9])[0-9a-z]+", (digits, ascii_lowercase)),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", (digits, ascii_uppercase)),
    "base62": ("[0-9A-Za-z]+", (digits, ascii_uppercase, ascii_lowercase)),
    "base64": ("[0-9A-Za-z+/]+", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    "base64url": ("[0-9A-Za-z_-]+", (ascii_uppercase, ascii_lowercase, digits + "-_")),
}


def detect_encoding(token: Column) -> Column:
    """Return the narrowest encoding that matches the token, or null if none does."""
    return case_when(
        (token.rlike(f"^{pattern}$"), name) for name, (pattern, _) in _ENCODINGS.items()
    )


def p_values(token: Column, encoding: Column) -> Column:
    """Return p-values for the ``symbols`` and ``classes`` (chi-squared), ``runs`` and ``serial`` correlation tests."""
    char_classes = json_literal(
        {name: symbols for name, (_, symbols) in _ENCODINGS.items()},
        "map<string,array<string>>",
    )

    def run_tests(alphabet: Column) -> Column:
        size = length(alphabet)
        mean = (size + 1) / 2
        stddev = sqrt((size * size - 1) / 12)
        z_scores = transform(
            split(token, ""), lambda symbol: (instr(alphabet, symbol) - mean) / stddev
        )
        return let(
            z_scores,
            lambda values: named_struct(
                symbols=_uniformity_p_value(token, split(alphabet, ""), size),
                classes=_uniformity_p_value(token, char_classes[encoding], size),
                runs=_independence_p_value(
                    map_adjacent_pairs(values, lambda left, right: signum(left * right))
                ),
                serial=_independence_p_value(
                    map_adjacent_pairs(values, lambda left, right: left * right)
                ),
            ),
        )

    return let(array_join(char_classes[encoding], ""), run_tests)


def combined_p_value(test_results: Column) -> Column:
    """Combine p-values by Fisher's method with Brown's correction: four correlated tests count as about three."""
    product = let(
        test_results,
        lambda p: greatest(p.symbols * p.classes * p.runs * p.serial, lit(1e-300)),
    )
    return let(
        -log(product) * 3 / 4,
        lambda half_chi2: exp(-half_chi2) * (1 + half_chi2 + half_chi2 * half_chi2 / 2),
    )


def _uniformity_p_value(token: Column, bins: Column, alphabet_size: Column) -> Column:
    """Return Pearson's chi-squared p-value for the symbol counts in ``bins``, by the Wilson-Hilferty approximation."""

    def chi_squared_term(bin_symbols: Column) -> Column:
        observed = length(token) - length(
            call_function("translate", token, bin_symbols, lit(""))
        )
        expected = length(token) * (length(bin_symbols) / alphabet_size)
        return F.pow(observed - expected, 2) / expected

    degrees_of_freedom = F.size(bins) - 1
    variance = 2 / (9 * degrees_of_freedom)
    statistic = total(transform(bins, chi_squared_term), "double")
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _independence_p_value(terms: Column) -> Column:
    """Return the two-sided p-value under the null hypothesis of uncorrelated terms with mean 0 and variance 1.

    For the runs test, a term is -1 where a run above or below the alphabet's midpoint ends, and 1 elsewhere.
    """
    return 2 * _normal_tail(
        let(terms, lambda values: F.abs(total(values, "double")) / sqrt(F.size(values)))
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail probability to within 0.3% (Börjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        tail_probability = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, least(tail_probability, lit(0.5))).otherwise(
            1 - tail_probability
        )

    return let(z_score, upper_tail)

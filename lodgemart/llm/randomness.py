"""Randomness tests, as column expressions, that distinguish generated keys from words and names.

A key's characters are uniform and independent over its encoding's alphabet, so each test statistic
is near zero at any length. Human-written tokens deviate from that by a roughly constant amount
per character. The tests follow Knuth, "The Art of Computer Programming", 3.3.2.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.llm.arrays import let, total

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "lower_base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
}
# Assumed minimum contribution of each character of a human-written token to the combined statistic.
_DEVIATION_PER_CHARACTER = 0.75
# Longer tokens use the threshold for this length, since their deviations may be small.
_SUFFICIENT_TOKEN_LENGTH = 48
_DEGREES_OF_FREEDOM = 5


def infer_alphabet(token: Column) -> Column:
    """Return the smallest encoding alphabet that covers the token, or null if none does."""
    candidates = (
        F.when(token.rlike(f"^[{alphabet}]+$"), alphabet)
        for alphabet in ENCODINGS.values()
    )
    return F.coalesce(*candidates)


def randomness_statistics(token: Column) -> Column:
    """Compute test statistics for a token of two or more characters; null if no encoding matches.

    ``uniformity`` is chi-squared over the alphabet, ``runs`` counts transitions between its two
    halves and ``serial`` is the lag-1 correlation, all as z-scores. ``classes`` is chi-squared
    over digits, uppercase letters and the rest, which needs fewer characters to detect a bias.
    """

    def compute_for_alphabet(alphabet: Column) -> Column:
        symbols = F.transform(
            F.split(token, ""), lambda char: F.position(char, alphabet) - 1
        )
        return F.when(
            alphabet.isNotNull(),
            let(symbols, lambda s: _compute_test_statistics(token, alphabet, s)),
        )

    return let(infer_alphabet(token), compute_for_alphabet)


def written_p_value(token: Column) -> Column:
    """Return the probability that a human-written token of this length looks at least this random.

    The squared statistics of such a token sum to a non-central chi-squared value, whose square
    root is approximately normal. Its mean grows with length, so a short token is never strong
    evidence.
    """

    def combine_statistics(stats: Column) -> Column:
        sum_of_squares = sum(
            stats[name] ** 2 for name in ("uniformity", "runs", "serial")
        )
        length = F.least(F.length(token), F.lit(_SUFFICIENT_TOKEN_LENGTH))
        centre = length * _DEVIATION_PER_CHARACTER + (_DEGREES_OF_FREEDOM - 1)
        return let(
            F.sqrt(sum_of_squares + stats["classes"]) - F.sqrt(centre), _normal_cdf
        )

    return F.coalesce(let(randomness_statistics(token), combine_statistics), F.lit(1.0))


def fdr_threshold(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value significant under Benjamini-Hochberg, or null if there is none."""

    def step_up(sorted_p_values: Column) -> Column:
        return F.array_max(
            F.filter(
                sorted_p_values,
                lambda p, i: p * F.size(sorted_p_values) <= (i + 1) * fdr,
            )
        )

    return let(F.sort_array(p_values), step_up)


def _compute_test_statistics(
    token: Column, alphabet: Column, symbols: Column
) -> Column:
    n = F.size(symbols).cast("double")
    k = F.length(alphabet)
    midpoint = (k - 1) / 2

    def sum_adjacent_pairs(pair_fn) -> Column:
        num_pairs = F.size(symbols) - 1
        return total(
            F.zip_with(
                F.slice(symbols, 1, num_pairs), F.slice(symbols, 2, num_pairs), pair_fn
            )
        )

    def compute_class_term(pattern: str) -> Column:
        expected = n * F.regexp_count(alphabet, F.lit(pattern)) / k
        squared_deviation = (F.regexp_count(token, F.lit(pattern)) - expected) ** 2
        return F.coalesce(F.try_divide(squared_deviation, expected), F.lit(0.0))

    squared_counts = F.transform(
        F.split(alphabet, ""), lambda char: (n - F.length(F.replace(token, char))) ** 2
    )
    chi_squared = total(squared_counts) * k / n - n
    transitions = sum_adjacent_pairs(
        lambda a, b: ((a > midpoint) != (b > midpoint)).cast("int")
    )
    lag_product_sum = sum_adjacent_pairs(lambda a, b: (a - midpoint) * (b - midpoint))
    return F.struct(
        ((chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)).alias(
            "uniformity"
        ),
        sum(map(compute_class_term, ("[0-9]", "[A-Z]", "[^0-9A-Z]"))).alias("classes"),
        ((2 * transitions - (n - 1)) / F.sqrt(n - 1)).alias("runs"),
        (lag_product_sum * 12 / (k * k - 1) / F.sqrt(n - 1)).alias("serial"),
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with Page's logistic formula (error below 0.0002)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z**3))

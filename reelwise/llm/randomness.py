"""Statistical tests of whether a token is uniformly random over its encoding's alphabet.

Each test returns a p-value: the probability that a random string of the same length gives a result
at least as extreme.
"""

from math import factorial, pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.expressions import let, total

# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "lower_base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")
_VOWELS = "aeiouy"
# These account for about 80% of letter occurrences in the major Latin-script languages.
_COMMON_LETTERS = "acehilnorstu"


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding matching the token as ``name, alphabet, shares``, or null.

    ``shares`` holds the alphabet's proportions of lowercase, uppercase and other characters.
    """
    struct_exprs = []
    for name, alphabet in ENCODINGS.items():
        case_counts = [
            sum(map(is_case, alphabet)) for is_case in (str.islower, str.isupper)
        ]
        shares = ", ".join(
            f"{n}D / {len(alphabet)}"
            for n in (*case_counts, len(alphabet) - sum(case_counts))
        )
        struct_exprs.append(
            f"struct('{name}' AS name, '{alphabet}' AS alphabet, array({shares}) AS shares)"
        )
    encodings = F.expr(f"array({', '.join(struct_exprs)})")
    return F.get(
        F.filter(
            encodings, lambda encoding: F.btrim(token, encoding["alphabet"]) == ""
        ),
        0,
    )


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the tests' p-values with Fisher's method. The token needs at least three characters.

    Character classes cannot distinguish keys from words when a token contains only letters of one
    case, so those tokens also get the letter frequency and vowel alternation tests.
    """
    tests = (symbol_uniformity, class_uniformity, runs, serial_correlation)
    is_single_case = token.rlike("^(?:[a-z]++|[A-Z]++)$")
    spelling_p_values = (
        common_letters_p_value(token),
        vowel_alternation_p_value(token),
    )
    return let(
        _fisher_combined_p_value(*(test(token, encoding) for test in tests)),
        lambda p_value: F.when(
            is_single_case, _fisher_combined_p_value(p_value, *spelling_p_values)
        ).otherwise(p_value),
    )


def symbol_uniformity(token: Column, encoding: Column) -> Column:
    """Chi-squared test that all symbols of the alphabet are equally frequent.

    Expected counts per symbol are small, so the statistic is compared with a chi-squared
    distribution matched to its exact variance and skewness at this token length.
    """
    n = F.length(token).cast("double")
    k = F.length(encoding["alphabet"])
    squared_counts = F.transform(
        F.split(encoding["alphabet"], ""),
        lambda symbol: (n - F.length(F.replace(token, symbol))) ** 2,
    )
    statistic = k / n * total(squared_counts) - n
    scale = (k + 2 * n - 6) / (2 * n)
    dof = (k - 1) * (n - 1) / n / scale**2
    return _chi_squared_tail(dof + (statistic - (k - 1)) / scale, dof)


def class_uniformity(token: Column, encoding: Column) -> Column:
    """Chi-squared test on symbols grouped by case; more sensitive to words and identifiers."""
    counts = F.array(
        *(F.regexp_count(token, F.lit(pattern)) for pattern in _CHARACTER_CLASSES)
    )
    expected_counts = F.transform(
        encoding["shares"], lambda share: share * F.length(token)
    )
    terms = F.zip_with(
        counts,
        expected_counts,
        lambda observed, expected: F.when(
            expected > 0, (observed - expected) ** 2 / expected
        ).otherwise(0.0),
    )
    n_classes = F.size(F.array_remove(encoding["shares"], 0.0))
    return _chi_squared_tail(total(terms), n_classes - 1)


def runs(token: Column, encoding: Column) -> Column:
    """Two-sided runs test over lowercase, uppercase and other characters."""
    n_pairs = F.length(token) - 1
    n_transitions = (
        F.regexp_count(
            token, F.lit("|".join(f"{pattern}+" for pattern in _CHARACTER_CLASSES))
        )
        - 1
    )
    p_same_pair = total(F.transform(encoding["shares"], lambda share: share**2))
    p_same_triple = total(F.transform(encoding["shares"], lambda share: share**3))

    def z_score(p_same: Column) -> Column:
        variance = n_pairs * p_same * (1 - p_same) + 2.0 * (n_pairs - 1) * (
            p_same_triple - p_same**2
        )
        return F.abs(n_transitions - n_pairs * (1 - p_same)) / F.sqrt(variance)

    return 2 * _normal_tail(let(p_same_pair, z_score))


def serial_correlation(token: Column, encoding: Column) -> Column:
    """Two-sided test for lag-1 autocorrelation of the symbols' alphabet positions."""
    k = F.length(encoding["alphabet"])
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, encoding["alphabet"]) - (k + 1) / 2,
    )
    products = let(
        centred,
        lambda values: F.transform(
            values,
            lambda value, i: value * F.coalesce(F.get(values, i + 1), F.lit(0.0)),
        ),
    )
    stddev = (k * k - 1) / 12 * F.sqrt(F.length(token) - 1)
    return 2 * _normal_tail(F.abs(total(products)) / stddev)


def common_letters_p_value(token: Column) -> Column:
    """One-sided test for an excess of common letters in an alphabetic token."""
    n = F.length(token)
    p_common = len(_COMMON_LETTERS) / len(ascii_lowercase)
    observed = F.regexp_count(token, F.lit(f"(?i)[{_COMMON_LETTERS}]"))
    return _normal_tail(
        (observed - n * p_common) / F.sqrt(n * p_common * (1 - p_common))
    )


def vowel_alternation_p_value(token: Column) -> Column:
    """One-sided test for the excess vowel-consonant alternation typical of natural language."""
    n_pairs = F.length(token) - 1
    p_vowel = len(_VOWELS) / len(ascii_lowercase)
    n_transitions = F.regexp_count(token, F.lit(f"(?i)[{_VOWELS}]+|[^{_VOWELS}]+")) - 1
    p_transition = 2 * p_vowel * (1 - p_vowel)
    variance = n_pairs * p_transition * (1 - p_transition) + 2.0 * (n_pairs - 1) * (
        p_transition / 2 - p_transition**2
    )
    return _normal_tail((n_transitions - n_pairs * p_transition) / F.sqrt(variance))


def _fisher_combined_p_value(*p_values: Column) -> Column:
    log_p_values = F.array(
        *(F.log(F.greatest(p_value, F.lit(1e-100))) for p_value in p_values)
    )
    return let(
        -total(log_p_values),
        lambda x: F.exp(-x) * sum(x**k / factorial(k) for k in range(len(p_values))),
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""

    def z_score(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)

    return _normal_tail(let(degrees_of_freedom, z_score))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail (Börjesson and Sundberg), within 0.3% for any z-score."""

    def upper_tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / sqrt(2 * pi)
        tail_prob = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return let(
            F.least(tail_prob, F.lit(0.5)), lambda p: F.when(z >= 0, p).otherwise(1 - p)
        )

    return let(z_score, upper_tail)

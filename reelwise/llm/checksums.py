"""Column expressions for check-digit validation. Separators in the input are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.expressions import let, total

# Check letters for Spanish national ID (DNI) numbers, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: Column) -> Column:
    """Strip all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn (mod 10) checksum of a payment card number."""
    doubled_digit_sums = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted_digits = F.transform(
        F.reverse(_to_base36_values(extract_digits(value))),
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled_digit_sums[digit]),
    )
    return total(weighted_digits) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN checksum (ISO 7064), mapping A-Z to 10-35."""
    rotated = F.regexp_replace(
        F.regexp_replace(value, "[^0-9A-Z]+", ""), "^(.{4})(.*)$", "$2$1"
    )
    remainder = F.aggregate(
        _to_base36_values(rotated),
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return remainder == 1


def passes_mod23(value: Column) -> Column:
    """Validate the check letter of a Spanish DNI against its eight digits."""
    check_letter = F.substring(
        F.lit(_DNI_LETTERS), extract_digits(value).cast("int") % 23 + 1, 1
    )
    return value.endswith(check_letter)


def passes_routing_check(value: Column) -> Column:
    """Validate an ABA routing number: the 3-7-1 weighted sum must be a positive multiple of 10."""
    weights = F.lit([3, 7, 1])
    weighted_digits = F.transform(
        _to_base36_values(extract_digits(value)),
        lambda digit, i: digit * weights[i % 3],
    )
    return let(
        total(weighted_digits), lambda checksum: (checksum > 0) & (checksum % 10 == 0)
    )


def _to_base36_values(characters: Column) -> Column:
    return F.transform(
        F.split(characters, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

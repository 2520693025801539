"""Parse, round and format monetary amounts. Rounding is always half-even, to cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, as_column, let
from ledgerwatch.functions.text import or_empty, trimmed
from ledgerwatch.schemas import MONEY_TYPE, TOTAL_TYPE

CURRENCY_SYMBOL = "R$"
MISSING_AMOUNT_PLACEHOLDER = "-"

# Strings that represent a missing amount in a report.
BLANK_AMOUNTS = ("", "-", "nan", "None")

_PLAIN_NUMBER_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z"
# Matches a plain number, excluding an exact half cent that follows an even cent.
_TRUNCATE_EVEN_TIE_PATTERN = r"\A[+-]?\d*+(?:\.\d[02468](?=50*+\z)|\.?\d*+\z)"
# Matches a remainder above half a cent, or exactly half a cent after an odd cent.
_ROUND_UP_PATTERN = r"\.\d(?:\d[6-9]|\d50*+[1-9]|[13579]5)"


def or_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def budget_balance() -> Column:
    """Compute a budget line's unreserved balance (`saldo_dotacao`); null if either input is null."""
    return F.col("val_disponivel") - F.col("val_reservado_liquido")


def is_plain_number(text: ColumnOrName) -> Column:
    """Return whether the string is an optional sign and digits with at most one decimal point."""
    return as_column(text).rlike(_PLAIN_NUMBER_PATTERN)


def plain_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as an amount, rounding from full precision; null if invalid.

    Casting rounds half-up, which differs from half-even only for a tie after an even cent, so
    those ties are truncated before the cast.
    """
    return F.regexp_extract(text, _TRUNCATE_EVEN_TIE_PATTERN, 0).try_cast(MONEY_TYPE)


def parse_scientific_amount(text: ColumnOrName) -> Column:
    """Parse scientific notation such as `1.25E3` as an amount; null on overflow."""
    return F.bround(as_column(text).try_cast("decimal(38,22)"), 2).try_cast(MONEY_TYPE)


def parse_numeric_amount(text: ColumnOrName) -> Column:
    """Parse plain or scientific notation as an amount; null if invalid."""
    return F.coalesce(plain_amount(text), parse_scientific_amount(text))


def _increment_digits(digits: Column) -> Column:
    prefix = F.rtrim(digits, F.lit("9"))
    incremented_digit = F.translate(F.right(prefix, F.lit(1)), "012345678", "123456789")
    return F.rpad(
        F.overlay(prefix, incremented_digit, F.length(prefix)), F.length(digits), "0"
    )


def two_decimals(number: ColumnOrName) -> Column:
    """Format a plain number to two decimals, with no plus sign, extra leading zeros or '-0.00'.

    Uses string operations, so it is exact even for numbers that overflow the decimal type.
    """

    def round_to_cents(text: Column) -> Column:
        integer_part = F.ltrim(F.substring_index(text, ".", 1), F.lit("+-"))
        truncated = F.concat(
            F.lit("0"),
            integer_part,
            F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 2, "0"),
        )
        cents = F.when(
            text.rlike(_ROUND_UP_PATTERN), let(truncated, _increment_digits)
        ).otherwise(truncated)
        signed_cents = F.concat_ws("", F.when(text.startswith("-"), "-"), cents)
        return F.regexp_replace(
            signed_cents, r"\A(?:-(?=0++\z))?(-?)0*(\d+)(\d\d)\z", "$1$2.$3"
        )

    return let(as_column(number), round_to_cents)


def _format_as_currency(formatted_number: Column) -> Column:
    return F.concat(
        F.lit(f"{CURRENCY_SYMBOL} "), F.translate(formatted_number, ",.", ".,")
    )


def format_brl(amount: ColumnOrName) -> Column:
    """Format an amount like 'R$ -1.234,50', or as '-' if it is null."""
    return F.coalesce(
        _format_as_currency(F.format_number(amount, 2)),
        F.lit(MISSING_AMOUNT_PLACEHOLDER),
    )


def _normalize_brazilian_number(text: Column) -> Column:
    """Convert Brazilian notation to a plain number.

    Dots are always treated as thousands separators, so '1234.56' becomes 123456.
    """
    return F.translate(text, ",.", ".")


def parse_brl(text: ColumnOrName) -> Column:
    """Parse an amount like 'R$ -1.234,50', with an optional currency symbol; null if invalid."""
    number_text = trimmed(
        F.regexp_replace(trimmed(text), rf"\A\Q{CURRENCY_SYMBOL}\E", "")
    )
    return plain_amount(_normalize_brazilian_number(number_text))


def display_brl(text: ColumnOrName) -> Column:
    """Format a money cell: blanks as '-', numbers without a symbol as BRL, and the rest as is."""
    trimmed_text = or_empty(trimmed(text))
    number = _normalize_brazilian_number(trimmed_text)
    formatted_number = F.reverse(
        F.regexp_replace(F.reverse(two_decimals(number)), r"\d{3}(?=\d)", "$0,")
    )
    return (
        F.when(trimmed_text.isin(*BLANK_AMOUNTS), MISSING_AMOUNT_PLACEHOLDER)
        .when(is_plain_number(number), _format_as_currency(formatted_number))
        .otherwise(as_column(text))
    )

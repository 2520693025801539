"""Normalize JSON numbers that Spark's parser would round or reject.

The parser reads plain numbers of up to 38 digits exactly, reads all others as doubles, and rejects
numbers longer than 1,000 characters. Long numbers are therefore rewritten in a form that preserves
both their value rounded to cents and their value as a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.base import let, make_struct

_MAX_SIGNIFICANT_DIGITS = 30

_LONG_NUMBER_PATTERN = r"[0-9.]{16}(?:[eE]|[0-9.]{23})"
_NUMBER_PATTERN = r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d{1,9}))?\z"
# Matches a string, a candidate number, or a run of other characters. Tokens cover the whole input.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-\d][-+.\deE]*+|[^-\d"]++'


def _normalize_number(number: Column) -> Column:
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, i) for i in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    # Append a 1 when nonzero digits are truncated, so a value just above a rounding tie stays above.
    sticky_digit = F.when(
        F.length(F.rtrim(digits, F.lit("0"))) > _MAX_SIGNIFICANT_DIGITS, "1"
    )
    shift = F.coalesce(exponent.try_cast("bigint"), F.lit(0))
    components = make_struct(
        digits=F.concat_ws(
            "", F.left(digits, F.lit(_MAX_SIGNIFICANT_DIGITS)), sticky_digit
        ),
        point=F.length(digits) - F.length(fraction) + shift,
    )

    def format_number(parts: Column) -> Column:
        point_pos = parts.point.cast("int")
        integer_digits = F.when(
            point_pos > 0, F.rpad(parts.digits, point_pos, F.lit("0"))
        ).otherwise("0")
        fraction_digits = F.concat(
            F.repeat(F.lit("0"), -point_pos),
            F.substr(parts.digits, F.greatest(point_pos, F.lit(0)) + 1),
        )
        plain = F.concat(integer_digits, F.lit("."), fraction_digits, F.lit("0"))
        scientific = F.concat(
            F.lit("0."), parts.digits, F.lit("0E"), parts.point.cast("string")
        )
        is_plain = (parts.digits != "") & parts.point.between(
            -3, _MAX_SIGNIFICANT_DIGITS
        )
        return F.when(is_plain, plain).otherwise(scientific)

    return F.concat(sign, let(components, format_number))


def normalize_long_numbers(raw_json: Column) -> Column:
    """Normalize long numbers in a JSON string. Most inputs have none and skip tokenization."""

    def normalize_token(token: Column) -> Column:
        is_long_number = token.rlike(_NUMBER_PATTERN) & token.rlike(
            _LONG_NUMBER_PATTERN
        )
        return F.when(is_long_number, _normalize_number(token)).otherwise(token)

    tokens = F.regexp_extract_all(raw_json, F.lit(_TOKEN_PATTERN), 0)
    normalized_json = F.array_join(F.transform(tokens, normalize_token), "")
    return F.when(raw_json.rlike(_LONG_NUMBER_PATTERN), normalized_json).otherwise(
        raw_json
    )

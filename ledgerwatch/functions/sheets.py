"""Serialize rows to spreadsheet XML cells. Row numbers are added when the workbook is assembled."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from ledgerwatch.functions.base import let
from ledgerwatch.functions.text import HTML_ENTITIES, escape_html
from ledgerwatch.tasks.xlsx import (
    LIKE_AN_ESCAPE,
    NOT_IN_XML,
    TEXT_END,
    TEXT_START,
    build_cell_xml_prefix,
)

# A superset of the characters that `_escaped` may change. Most strings have none and skip escaping.
_MAY_NEED_ESCAPING = rf"[\x00-\x1f\ufffe-\uffff_{''.join(HTML_ENTITIES)}]"


def _escaped(text: Column) -> Column:
    def escape_character(character: Column) -> Column:
        hex_escape = F.format_string("_x%04X_", F.ascii(character))
        return F.when(character.rlike(NOT_IN_XML), hex_escape).otherwise(character)

    markup = escape_html(F.regexp_replace(text, LIKE_AN_ESCAPE, "_x005F_"))
    hex_escaped_markup = F.array_join(
        F.transform(F.split(markup, ""), escape_character), ""
    )
    return F.when(text.rlike(NOT_IN_XML), hex_escaped_markup).otherwise(markup)


def _build_cell(col_index: int, value: Column, data_type: DataType) -> Column:
    """Build the cell XML for a value. Null input returns null, which leaves the cell blank."""
    if isinstance(data_type, BooleanType):
        start = '" t="b"><v>'
        content = value.cast("int").cast("string")
        end = "</v></c>"
    elif isinstance(data_type, NumericType):
        start = '"><v>'
        content = value.cast("string")
        end = "</v></c>"
    else:
        text = value.cast("string")
        content = F.when(text.rlike(_MAY_NEED_ESCAPING), let(text, _escaped)).otherwise(
            text
        )
        start, end = TEXT_START, TEXT_END
    return F.concat(
        F.lit(build_cell_xml_prefix(col_index) + start), content, F.lit(end)
    )


def build_data_cells(values: Sequence[tuple[Column, DataType]]) -> Column:
    """Build cell XML from (value, type) pairs. All but numbers and booleans are written as text."""
    return F.concat_ws(
        "",
        *[
            _build_cell(col_index, *pair)
            for col_index, pair in enumerate(values, start=1)
        ],
    )

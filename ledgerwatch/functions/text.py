"""String cleaning, padding and escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value after a spreadsheet round trip.
MISSING_MARKERS = ("nan", "None", "<NA>")

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#x27;",
    "\r": "&#13;",
}


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: ColumnOrName) -> Column:
    """Replace null and exact missing-value markers with '', and trim all other strings."""
    return F.when(~as_column(text).isin(*MISSING_MARKERS), trimmed(text)).otherwise("")


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to `width`, treating null as ''. Longer strings are never truncated."""
    text = or_empty(text)
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def escape_html(text: ColumnOrName) -> Column:
    """Escape HTML special characters, treating null as ''."""
    text = or_empty(text)
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text

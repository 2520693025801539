"""Budget line and commitment item keys, case number formatting, and code normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, as_column
from ledgerwatch.functions.text import or_empty, trimmed, zero_pad
from ledgerwatch.schemas import REQUEST_CODES

# The watchlist codes that make up a budget key, in key order.
BUDGET_KEY_CODES = (
    "orgao",
    "uo",
    "funcao",
    "subfuncao",
    "programa",
    "proj_ativ",
    "despesa",
    "fonte",
    "referencia",
    "destinacao",
    "vinculacao",
)

# Padding widths for watchlist codes that lose their leading zeros in spreadsheets.
CODE_WIDTHS = {"fonte": 2, "destinacao": 3, "vinculacao": 4}

# Digit counts for agency, project and case numbers, and the placeholder for an unknown case.
AGENCY_WIDTH = 2
PROJECT_WIDTH = 4
CASE_WIDTH = 16
UNKNOWN_CASE = "0000.0000/0000000-0"


def _normalize_watchlist_code(name: str) -> Column:
    return zero_pad(name, CODE_WIDTHS[name]) if name in CODE_WIDTHS else or_empty(name)


def budget_key() -> Column:
    """Build the dot-separated budget key (`dotacao`) for a watchlist row."""
    return F.concat_ws(".", *map(_normalize_watchlist_code, BUDGET_KEY_CODES))


def request_codes() -> dict[str, Column]:
    """Return the codes used to request a watchlist row's expenses, keyed by request column."""
    return {
        name: _normalize_watchlist_code(source)
        for name, source in REQUEST_CODES.items()
    }


def commitment_budget_key() -> Column:
    """Build the dot-separated budget key (`dotacao_completa`) for a commitment record.

    It has eight segments, so it never equals a `budget_key`.
    """
    expense_code = F.concat_ws(
        "", "cod_categoria", "cod_grupo", "cod_modalidade", "cod_elemento", F.lit("00")
    )
    return F.array_join(
        F.array(
            zero_pad("cod_orgao", AGENCY_WIDTH),
            "cod_unidade",
            "cod_funcao",
            "cod_sub_funcao",
            "cod_programa",
            "cod_projeto_atividade",
            expense_code,
            "cod_fonte_recurso",
        ),
        ".",
        null_replacement="",
    )


def agency_and_project(key: ColumnOrName) -> tuple[Column, Column]:
    """Extract the agency and project (segments 1 and 6) from a key. Missing segments are null."""
    segments = F.when(as_column(key) != "", F.split(key, r"\."))
    return F.get(segments, 0), F.get(segments, 5)


def normalize_key(key: ColumnOrName) -> Column:
    """Normalize a key for snapshot comparison by trimming it and replacing null with ''."""
    return or_empty(trimmed(key))


def item_code(code: ColumnOrName) -> Column:
    """Normalize a commitment code to a key, stripping the '.0' that spreadsheets add to numbers."""
    return F.regexp_replace(normalize_key(code), r"\.0\z", "")


def canonical_code(code: ColumnOrName) -> Column:
    """Normalize a code to the API format: trim it and truncate plain numbers to integers.

    '007.0' becomes '7' and '.5' becomes '0'. Uses string operations to stay exact at any length.
    """
    code = trimmed(code)
    integer_part = F.ltrim(F.substring_index(code, ".", 1), F.lit("0"))
    is_number = code.rlike(r"\A(?:\d++(?:\.\d*+)?|\.\d++)\z")
    return F.when(is_number, F.greatest(integer_part, F.lit("0"))).otherwise(code)


def mask_case(number: ColumnOrName) -> Column:
    """Format a case number as NNNN.NNNN/NNNNNNN-N.

    Null becomes all zeros. Values with too many digits are returned unchanged.
    """
    digits = zero_pad(F.regexp_replace(number, r"\D", ""), CASE_WIDTH)
    formatted = F.regexp_replace(digits, r"(\d{4})(\d{4})(\d{7})(\d)", "$1.$2/$3-$4")
    return F.when(F.length(digits) == CASE_WIDTH, formatted).otherwise(
        as_column(number)
    )


def unmask_case(number: ColumnOrName) -> Column:
    """Strip the separators from a formatted case number."""
    return F.translate(number, "./-", "")


def is_known_case(digits: ColumnOrName) -> Column:
    """Return false if an unformatted case number is empty or all zeros, which means unknown."""
    return as_column(digits).rlike("[^0]")

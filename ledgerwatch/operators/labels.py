"""Contract labels from each creditor's watchlist, matched by agency and project, then by agency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, as_column
from ledgerwatch.functions.codes import AGENCY_WIDTH, PROJECT_WIDTH, agency_and_project
from ledgerwatch.functions.text import or_empty, zero_pad
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.ranking import last_values


def label_entries(watchlist: DataFrame) -> DataFrame:
    """Select watchlist labels with zero-padded agency and project codes, so '7' matches '07'."""
    return watchlist.select(
        "row_id",
        "cnpj",
        zero_pad("orgao", AGENCY_WIDTH).alias("orgao"),
        zero_pad("proj_ativ", PROJECT_WIDTH).alias("proj_ativ"),
        or_empty("contrato_gestao").alias("label"),
    )


def label_by_codes(
    df: DataFrame, watchlist: DataFrame, agency: ColumnOrName, project: ColumnOrName
) -> DataFrame:
    """Add the `sigla_orgao` label and `matched_by` ('project', 'agency' or 'none').

    Each grain uses the creditor's last matching watchlist row, and an empty label falls back to
    the next grain. A null `agency` or `project` never matches.
    """
    entries = label_entries(watchlist)
    code_specs = {
        "orgao": (agency, AGENCY_WIDTH),
        "proj_ativ": (project, PROJECT_WIDTH),
    }
    labelled = df.withColumns(
        {
            f"_{name}": F.when(as_column(code).isNotNull(), zero_pad(code, width))
            for name, (code, width) in code_specs.items()
        }
    )
    for label_col, code_cols in (
        ("_project", ["orgao", "proj_ativ"]),
        ("_agency", ["orgao"]),
    ):
        lookup = last_values(entries, ["cnpj", *code_cols], ["label"]).filter(
            F.col("label") != ""
        )
        join_keys = ["cnpj", *[f"_{name}" for name in code_cols]]
        labelled = join_lookup(
            labelled, lookup.toDF(*join_keys, label_col), join_keys, "left"
        )
    matched_by = (
        F.when(F.col("_project").isNotNull(), "project")
        .when(F.col("_agency").isNotNull(), "agency")
        .otherwise("none")
    )
    return labelled.withColumns(
        {
            "sigla_orgao": F.coalesce("_project", "_agency", F.lit("")),
            "matched_by": matched_by,
        }
    ).drop("_orgao", "_proj_ativ", "_project", "_agency")


def label_by_dotted_key(
    df: DataFrame, watchlist: DataFrame, key: ColumnOrName
) -> DataFrame:
    """Apply `label_by_codes` with the agency and project parsed from a dotted `key`."""
    return label_by_codes(df, watchlist, *agency_and_project(key))

"""Export snapshots, change reports, settlements and payables as per-creditor workbooks."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ledgerwatch import defaults
from ledgerwatch.functions.base import ColumnOrName, exact_column, make_struct
from ledgerwatch.functions.codes import normalize_key
from ledgerwatch.functions.dates import local_time_text
from ledgerwatch.functions.money import budget_balance
from ledgerwatch.functions.text import or_empty
from ledgerwatch.operators.labels import label_by_dotted_key
from ledgerwatch.operators.shaping import full_name, union_all, get_expanded_columns
from ledgerwatch.plans import tracing
from ledgerwatch.plans.budget_changes import latest_budget_report
from ledgerwatch.plans.commitment_changes import latest_commitment_report
from ledgerwatch.plans.reports import BUDGET_REPORT, COMMITMENT_REPORT, ReportSpec
from ledgerwatch.schemas import ATTACHMENT_PREFIX, BUDGET_AMOUNTS, camel_case
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.endpoints import COMMITMENTS, PAYABLES, SETTLEMENTS, Endpoint
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.workbooks import (
    EXTRA_CELLS_TYPE,
    ROWS_PER_SHEET,
    SheetSpec,
    write_workbooks,
)
from ledgerwatch.sources.workspace import Workspace

# Ownership and ordering columns are not exported; the file and row order already convey them.
_METADATA_COLUMNS = (
    "cnpj",
    "run_id",
    "row_id",
    "watchlist_row_id",
    "num_pagina",
    "position",
    "stored_at",
)

# Derived columns, placed before and after a record's declared fields.
_LEADING_COLUMNS = (
    "contrato_gestao",
    "secretaria",
    "dotacao",
    "dotacao_exclusiva",
    "cod_empenho",
)
_TRAILING_COLUMNS = (
    "dotacao_completa",
    "sigla_orgao",
    "saldo_dotacao",
    "data_hora_extracao",
)


def _build_extra_cells(df: DataFrame, fixed_headers: Mapping[str, str]) -> Column:
    """Build a key-value array of the non-null cells in extra columns and dynamic fields.

    `fixed_headers` maps the fixed columns to their headers. Colliding keys get a `__2` suffix.
    """
    extra_fields = [
        field
        for field in df.schema
        if field.name not in (*fixed_headers, *_METADATA_COLUMNS)
    ]
    map_columns = [
        field.name for field in extra_fields if isinstance(field.dataType, MapType)
    ]
    columns_by_header = {}
    for field in extra_fields:
        if field.name not in map_columns:
            columns_by_header[
                (
                    field.name
                    if full_name(field) in columns_by_header
                    else full_name(field)
                )
            ] = field.name
    values = [exact_column(name).cast("string") for name in columns_by_header.values()]
    keys = [
        f"{key}__2" if key in fixed_headers.values() else key
        for key in columns_by_header
    ]
    cells = F.arrays_zip(F.lit(keys), F.array(*values)).cast(EXTRA_CELLS_TYPE)
    cells = F.filter(cells, lambda cell: cell.value.isNotNull())

    def build_map_cells(entries: Column, prefix: str, existing_keys: Column) -> Column:
        def build_cell(entry: Column) -> Column:
            key = F.concat(F.lit(prefix), entry.key)
            suffix = F.when(F.array_contains(existing_keys, key), "__2").otherwise("")
            return make_struct(key=F.concat(key, suffix), value=entry.value)

        non_null_entries = F.filter(entries, lambda entry: entry.value.isNotNull())
        return F.coalesce(F.transform(non_null_entries, build_cell), F.array())

    headers = F.lit([*fixed_headers.values()])
    for name in map_columns:
        prefix = ATTACHMENT_PREFIX if name == "attachments" else ""
        cells = F.concat(
            cells,
            build_map_cells(F.map_entries(name), prefix, F.concat(headers, cells.key)),
        )
    return cells


def build_record_sheet(
    df: DataFrame,
    endpoint: Endpoint,
    order_by: Sequence[ColumnOrName] = ("row_id",),
    **totals: str,
) -> SheetSpec:
    """Build the sheet spec for an endpoint's records, using the API's field names as headers.

    Declared and derived columns appear in every file; other columns appear only in files where
    they have a value. `totals` maps each total's name to the header of the column to sum.
    """
    paths = {name: field.path for name, field in endpoint.fields.items()}
    headers = {**endpoint.parameters, **paths}
    known_columns = set(df.columns) - set(get_expanded_columns(df, "further"))
    names = [
        name
        for name in (*_LEADING_COLUMNS, *paths, *_TRAILING_COLUMNS)
        if name in known_columns
    ]
    fixed_headers = {name: headers.get(name, name) for name in names}
    columns = {header: F.col(name) for name, header in fixed_headers.items()}
    if "data_hora_extracao" in columns:
        columns["data_hora_extracao"] = local_time_text("data_hora_extracao")
    sum_columns = {name: columns[header] for name, header in totals.items()}
    return SheetSpec(
        columns, order_by, sum_columns, _build_extra_cells(df, fixed_headers)
    )


def export_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
    split: bool = False,
) -> DataFrame:
    """Export each creditor's current budget snapshot as one workbook per contract.

    Rows beyond `rows_per_sheet` go to additional sheets, or to additional files if `split` is set.
    """
    output_dir = output_dir or create_work_dir(spark, "export_workbooks")
    df = StoredTable(spark, input_dir, "budget").latest()
    df = df.withColumns(
        {
            "stored_label": F.col("contrato_gestao"),
            "contrato_gestao": or_empty("contrato_gestao"),
        }
    )
    columns = {
        "contrato_gestao": F.col("stored_label"),
        **{
            name: F.col(name) for name in ("secretaria", "dotacao", "dotacao_exclusiva")
        },
        **{camel_case(name): F.col(name) for name in BUDGET_AMOUNTS},
        "saldo_dotacao": budget_balance(),
        "data_hora_extracao": local_time_text("data_hora_extracao"),
    }
    sheet = SheetSpec(columns, totals={"saldo_total": budget_balance()})
    path = f"{output_dir}/workbooks/budget"
    return write_workbooks(
        df, ["cnpj", "contrato_gestao"], sheet, path, rows_per_sheet, split
    )


def _export_per_creditor(
    spark: SparkSession,
    tables: Mapping[str, tuple[DataFrame, SheetSpec]],
    output_dir: str,
    split: bool,
) -> DataFrame:
    def export_table(name: str) -> DataFrame:
        (df, sheet), path = tables[name], f"{output_dir}/workbooks/{name}"
        manifest = write_workbooks(df, ["cnpj"], sheet, path, split=split)
        return manifest.select(F.lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, *[partial(export_table, name) for name in tables])
    )


def export_commitment_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split: bool = False,
) -> DataFrame:
    """Export each creditor's current commitments, labelled by contract, as a workbook."""
    output_dir = output_dir or create_work_dir(spark, "export_commitment_workbooks")
    commitments = tracing.read_current_commitments(spark, input_dir)
    watchlist = read_table(spark, input_dir, "watchlist")
    labelled = label_by_dotted_key(
        commitments, watchlist, normalize_key("dotacao_completa")
    ).drop("matched_by")
    sheet = build_record_sheet(labelled, COMMITMENTS)
    return _export_per_creditor(
        spark, {"commitments": (labelled, sheet)}, output_dir, split
    )


def export_report_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split: bool = False,
) -> DataFrame:
    """Export each creditor's latest budget and commitment change reports, additions first.

    No file is written for a creditor without changes, so any earlier export is left in place.
    """

    def build_sheet(report: ReportSpec) -> SheetSpec:
        columns = {header: F.col(name) for name, header in report.headings.items()}
        return SheetSpec(columns, report.row_order)

    output_dir = output_dir or create_work_dir(spark, "export_report_workbooks")
    with Workspace(spark) as workspace:
        budget_report, commitment_report = run_concurrently(
            spark,
            lambda: workspace.stage(latest_budget_report(spark, input_dir)),
            lambda: workspace.stage(latest_commitment_report(spark, input_dir)),
        )
        tables = {
            "budget_report": (budget_report, build_sheet(BUDGET_REPORT)),
            "commitments_report": (commitment_report, build_sheet(COMMITMENT_REPORT)),
        }
        return _export_per_creditor(spark, tables, output_dir, split)


def export_trace_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
    split: bool = False,
) -> DataFrame:
    """Trace commitments and export each creditor's settlements and payables as workbooks.

    All fields are included. Settlements are sorted by commitment and payables by ID.
    """
    output_dir = output_dir or create_work_dir(spark, "export_trace_workbooks")
    settlements, payables = tracing.trace_commitments(
        spark, input_dir, output_dir, year, company
    )
    payables = payables.withColumn(
        "further", F.from_json("further", "map<string, string>")
    )
    settlement_order = ["cod_empenho", "position"]
    payable_order = [*PAYABLES.fields, F.to_json("further")]
    tables = {
        "settlements": (
            settlements,
            build_record_sheet(settlements, SETTLEMENTS, settlement_order),
        ),
        "payables": (payables, build_record_sheet(payables, PAYABLES, payable_order)),
    }
    return _export_per_creditor(spark, tables, output_dir, split)

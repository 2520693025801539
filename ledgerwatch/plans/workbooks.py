"""Jobs that load creditors' workbooks and restore and replicate their snapshot files."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import budget_key
from ledgerwatch.functions.money import parse_numeric_amount, total
from ledgerwatch.functions.text import or_empty
from ledgerwatch.operators.ranking import last_row_per_group
from ledgerwatch.operators.shaping import (
    with_columns_evaluated_once,
    union_all,
    expand_map_columns,
)
from ledgerwatch.plans.outbox import has_email_address, clean_recipient_columns
from ledgerwatch.plans.reports import BUDGET_REPORT, COMMITMENT_REPORT, REPORTS
from ledgerwatch.schemas import TOTAL_TYPE, WATCHLIST_CODES
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.sinks import KeyedTable, stage, write_table
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.workbooks import (
    cell_text,
    cells_by_heading,
    get_latest_files,
    read_sheets,
    read_workbook_folder,
)

# Per-creditor input file names and the required watchlist columns.
WATCHLIST_FILE = "dotacoes.xlsx"
RECIPIENTS_FILE = "emails.xlsx"
WATCHLIST_TEXT_COLUMNS = ("contrato_gestao", "secretaria", *WATCHLIST_CODES)
WATCHLIST_FLAG_COLUMN = "dotacao_exclusiva"

# Maps each snapshot file to the column summed as a control total to verify a complete restore.
SNAPSHOT_FILES = {
    BUDGET_REPORT.snapshot_file: "valDisponivel",
    COMMITMENT_REPORT.snapshot_file: "valTotalEmpenhado",
}
DESTINATIONS = ("primary", "mirror")

_SHEET_ROW_KEY = ("cnpj", "file_id", "sheet_row")


def loaded_watchlist_path(output_dir: str) -> str:
    """Return the path of the loaded watchlist table, which includes all code columns."""
    return f"{output_dir}/loaded/watchlist"


def restored_path(output_dir: str, dataset: str) -> str:
    """Return the path of a dataset's restored table, which has one string column per header."""
    return f"{output_dir}/{dataset}/restored"


def unreadable_snapshots_path(output_dir: str) -> str:
    """Return the path of the quarantine table listing unreadable snapshot files."""
    return f"{output_dir}/quarantine/snapshot_files"


def read_files(
    spark: SparkSession,
    input_dir: str,
    workbook_dir: str | None,
    opened: Collection[str] | None = None,
) -> DataFrame:
    """Read files from `workbook_dir` if set, otherwise from the `workbook_files` table.

    `opened` optionally lists the only file names whose content needs to be loaded.
    """
    if workbook_dir:
        return read_workbook_folder(spark, workbook_dir, opened)
    return read_table(spark, input_dir, "workbook_files")


def _is_header_row() -> Column:
    return F.col("sheet_row") == 1


def _extract_data_rows(sheets: DataFrame) -> DataFrame:
    """Drop header rows and add a `cell` map column keyed by header."""
    return with_columns_evaluated_once(
        sheets.filter(~_is_header_row()), cell=cells_by_heading()
    )


def _parse_input_sheets(files: DataFrame, file_name: str) -> DataFrame:
    """Parse each creditor's latest `file_name` input, staging the rows to avoid reparsing."""
    input_files = files.filter(
        (F.col("folder") == "inputs") & (F.col("file_name") == file_name)
    )
    return stage(read_sheets(get_latest_files(input_files), "cnpj", "file_id"))


def _validate_input_files(
    files: DataFrame, sheets: DataFrame, required_columns: list[str]
) -> DataFrame:
    """Return one row per creditor, with its input file's validation error, if any, in `problem`."""
    missing_columns = F.array_except(F.lit(required_columns), F.col("cells.heading"))
    validation_error = (
        F.when(F.col("file_id").isNull(), "file is missing")
        .when(
            F.col("error").isNotNull(), F.concat(F.lit("file is unreadable: "), "error")
        )
        .when(
            F.size(missing_columns) > 0,
            F.concat(
                F.lit("columns are missing: "), F.array_join(missing_columns, ", ")
            ),
        )
    )
    creditors = files.select("cnpj").distinct()
    return creditors.join(sheets.filter(_is_header_row()), "cnpj", "left").select(
        "cnpj", "file_id", validation_error.alias("problem")
    )


def scan_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Flatten workbooks with arbitrary schemas into a single table of typed cells.

    Files are read from `workbook_dir` if set, otherwise from the `workbook_files` table.
    Unreadable files produce no cells and are recorded in a quarantine table.
    """
    output_dir = output_dir or create_work_dir(spark, "scan_workbooks")
    files = read_files(spark, input_dir, workbook_dir).hint("rebalance")
    metadata_columns = ["file_id", "cnpj", "folder", "file_name"]
    sheets = write_table(
        read_sheets(files, *metadata_columns), f"{output_dir}/sheet_rows"
    )
    unreadable_files = sheets.filter(F.col("error").isNotNull()).select(
        *metadata_columns, "error"
    )
    write_table(unreadable_files, f"{output_dir}/quarantine/workbooks")

    is_number = F.col("kind") == "number"
    value = F.col("value")
    return (
        sheets.filter(~_is_header_row())
        .select("file_id", "sheet_row", F.inline("cells"))
        .select(
            "file_id",
            "sheet_row",
            "sheet_column",
            "heading",
            "kind",
            F.when(~is_number, value).alias("text_value"),
            F.when(is_number, value.try_cast("double")).alias("number_value"),
        )
    )


def _parse_flag(cell: Column) -> Column:
    """Return whether a number or digit string has a nonzero integer part; null for other cells."""
    is_numeric = (cell.kind == "number") | cell.value.rlike(r"\A\d+\z")
    return F.when(is_numeric, F.abs(cell.value.try_cast("double")) >= 1)


def load_watchlist_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Load and validate each creditor's watchlist workbook, adding a budget key to each row.

    The output table retains all code columns and sheet row numbers. Creditors with a missing or
    invalid file and rows with an invalid flag are quarantined.
    """
    output_dir = output_dir or create_work_dir(spark, "load_watchlist_workbooks")
    files = read_files(spark, input_dir, workbook_dir, [WATCHLIST_FILE])
    sheets = _parse_input_sheets(files, WATCHLIST_FILE)
    validation_results = _validate_input_files(
        files, sheets, [*WATCHLIST_TEXT_COLUMNS, WATCHLIST_FLAG_COLUMN]
    )
    invalid_files = write_table(
        validation_results.filter(F.col("problem").isNotNull()),
        f"{output_dir}/quarantine/watchlist_files",
    )
    cell_map = F.col("cell")
    rows = _extract_data_rows(
        sheets.join(invalid_files, "file_id", "left_anti")
    ).select(
        *_SHEET_ROW_KEY,
        *[
            or_empty(cell_text(cell_map[name])).alias(name)
            for name in WATCHLIST_TEXT_COLUMNS
        ],
        _parse_flag(cell_map[WATCHLIST_FLAG_COLUMN]).alias(WATCHLIST_FLAG_COLUMN),
        cell_map[WATCHLIST_FLAG_COLUMN].value.alias("flag_as_written"),
    )
    has_flag = F.col(WATCHLIST_FLAG_COLUMN).isNotNull()
    valid_rows = (
        rows.filter(has_flag)
        .drop("flag_as_written")
        .withColumn("dotacao", budget_key())
    )
    watchlist, _ = run_concurrently(
        spark,
        lambda: write_table(valid_rows, loaded_watchlist_path(output_dir)),
        lambda: write_table(
            rows.filter(~has_flag), f"{output_dir}/quarantine/watchlist_rows"
        ),
    )
    return watchlist.select(
        *_SHEET_ROW_KEY,
        "contrato_gestao",
        "secretaria",
        "dotacao",
        WATCHLIST_FLAG_COLUMN,
    )


def load_recipient_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Load each creditor's mailing list and report creditors with no recipients."""
    output_dir = output_dir or create_work_dir(spark, "load_recipient_workbooks")
    files = read_files(spark, input_dir, workbook_dir, [RECIPIENTS_FILE])
    sheets = _parse_input_sheets(files, RECIPIENTS_FILE)
    recipient_columns = clean_recipient_columns()
    rows = _extract_data_rows(sheets).select(
        *_SHEET_ROW_KEY,
        *[cell_text(F.col("cell")[name]).alias(name) for name in recipient_columns],
    )
    recipients = write_table(
        rows.filter(has_email_address()).withColumns(recipient_columns),
        f"{output_dir}/loaded/recipients",
    )
    creditors_without_recipients = _validate_input_files(files, sheets, ["email"]).join(
        recipients.select("cnpj").distinct(), "cnpj", "left_anti"
    )
    write_table(
        creditors_without_recipients.fillna({"problem": "no row has an address"}),
        f"{output_dir}/quarantine/creditors_without_recipients",
    )
    return recipients


def restore_snapshot_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Restore each creditor's snapshots from its primary folder, falling back to local, then empty.

    Writes one table per dataset, merging columns by header. A corrupt file is quarantined with no
    fallback, so it cannot be mistaken for an empty or older snapshot.
    Returns a restore summary per creditor and file.
    """
    output_dir = output_dir or create_work_dir(spark, "restore_snapshot_files")
    files = read_files(spark, input_dir, workbook_dir, SNAPSHOT_FILES)
    candidates = files.filter(
        F.col("file_name").isin(*SNAPSHOT_FILES)
        & F.col("folder").isin("primary", "local")
    ).withColumn("is_primary", F.col("folder") == "primary")
    selected_files = last_row_per_group(
        candidates, ["cnpj", "file_name"], "is_primary", "modified_at", "file_id"
    )
    metadata_columns = ["cnpj", "file_name", "folder", "file_id"]
    sheets = stage(read_sheets(selected_files, *metadata_columns))

    def write_dataset(dataset: str, file_name: str) -> None:
        text_by_header = F.transform_values(
            cells_by_heading(), lambda _, cell: cell_text(cell)
        )
        dataset_sheets = sheets.filter(F.col("file_name") == file_name)
        rows = dataset_sheets.select(*_SHEET_ROW_KEY, text_by_header.alias("further"))
        wide_rows = expand_map_columns(rows.filter(~_is_header_row()), {"further": ""})
        write_table(wide_rows, restored_path(output_dir, dataset))

    unreadable_files = sheets.filter(F.col("error").isNotNull()).select(
        *metadata_columns, "error"
    )
    run_concurrently(
        spark,
        *[
            partial(write_dataset, report.dataset, report.snapshot_file)
            for report in REPORTS
        ],
        lambda: write_table(unreadable_files, unreadable_snapshots_path(output_dir)),
    )
    return _summarize_restore(files, sheets)


def _summarize_restore(files: DataFrame, sheets: DataFrame) -> DataFrame:
    amount_header = F.coalesce(
        *[
            F.when(F.col("file_name") == name, header)
            for name, header in SNAPSHOT_FILES.items()
        ]
    )
    cell = F.col("checked")
    amount = F.when(
        cell.kind == "number",
        F.coalesce(parse_numeric_amount(cell.value), cell.value.try_cast(TOTAL_TYPE)),
    )
    expected_files = (
        files.select("cnpj")
        .distinct()
        .withColumn("file_name", F.explode(F.lit([*SNAPSHOT_FILES])))
    )
    is_readable = F.count("error") == 0
    return (
        union_all(
            [
                with_columns_evaluated_once(
                    sheets, checked=cells_by_heading()[amount_header]
                ),
                expected_files,
            ]
        )
        .groupBy("cnpj", "file_name")
        .agg(
            F.coalesce(F.max("folder"), F.lit("none")).alias("source"),
            F.max("file_id").alias("file_id"),
            F.when(is_readable, F.count_if(F.col("sheet_row") > 1)).alias("row_count"),
            F.when(is_readable, total(amount)).alias("amount_total"),
        )
    )


def replicate_snapshot_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    destination_dirs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert every creditor's local snapshot files into each destination without parsing them.

    Each destination stores files as table rows, compacting millions of small files into a few
    large objects. It is seeded from the folder of the same name and stored under `output_dir`
    unless `destination_dirs` maps names to paths. If one destination fails, the others are written
    before the error is raised. Returns file metadata read back from the destinations.
    """
    if destination_dirs is None:
        output_dir = output_dir or create_work_dir(spark, "replicate_snapshot_files")
        destination_dirs = {
            name: f"{output_dir}/snapshot_files/{name}" for name in DESTINATIONS
        }
    files = read_table(spark, input_dir, "workbook_files")
    files = get_latest_files(files.filter(F.col("file_name").isin(*SNAPSHOT_FILES)))
    key_columns = ["cnpj", "file_name"]

    def select_folder_files(folder: str) -> DataFrame:
        return files.filter(F.col("folder") == folder).selectExpr(
            *key_columns,
            "file_id AS source_file_id",
            "coalesce(content, X'') AS content",
        )

    def replicate(folder: str) -> DataFrame:
        table = KeyedTable(spark, destination_dirs[folder], key_columns)
        existing_files = table.read() if table.exists() else select_folder_files(folder)
        file_struct = F.struct("source_file_id", "content")
        local_files = (
            select_folder_files("local")
            .filter(F.length("content") > 0)
            .select(*key_columns, file_struct.alias("new"))
        )
        action = (
            F.when(F.col("new").isNull(), "kept")
            .when(F.col("old").isNull(), "created")
            .otherwise("updated")
        )
        merged = existing_files.select(*key_columns, file_struct.alias("old")).join(
            local_files, key_columns, "full"
        )
        written = table.replace(
            merged.select(
                *key_columns,
                action.alias("action"),
                F.inline(F.array(F.coalesce("new", "old"))),
            )
        )
        return written.withColumn("folder", F.lit(folder))

    replicas = run_concurrently(
        spark, *[partial(replicate, folder) for folder in destination_dirs]
    )
    return union_all(replicas).select(
        "cnpj",
        "folder",
        "file_name",
        "action",
        "source_file_id",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )

"""Excel source and sink. Spark partitions and groups the data; tasks process one file at a time."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from ledgerwatch.functions.base import ColumnOrName, as_column, make_struct
from ledgerwatch.functions.money import total
from ledgerwatch.functions.sheets import build_data_cells
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.ranking import last_row_per_group
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.sources import folders
from ledgerwatch.sources.files import with_file_content, list_files, safe_name
from ledgerwatch.sources.sinks import stage, write_table
from ledgerwatch.tasks import workbooks

# Excel allows 1,048,576 rows per sheet, including the header row.
ROWS_PER_SHEET = 1_048_575

EXTRA_CELLS_TYPE = "array<struct<key: string, value: string>>"

_SHEET_ROW_SCHEMA = (
    "sheet_row int, cells array<struct<sheet_column: int, kind: string, value: string, "
    "heading: string, is_leftmost: boolean>>, error string"
)


def read_workbook_folder(
    spark: SparkSession, folder: str, names_to_load: Collection[str] | None = None
) -> DataFrame:
    """Read files laid out as CNPJ/FOLDER/NAME under `folder` into the `workbook_files` schema.

    Files are listed and read once, on the executors. `file_id` is a hash of `path`. Hidden files
    are skipped and zero-byte files count as corrupt. If `names_to_load` is given, content is only
    loaded for files with those names.
    """
    path_parts = F.split(F.concat_ws("/", F.lit(folder.rstrip("/")), "path"), "/")
    listing_df = stage(list_files(spark, folder)).select(
        F.xxhash64("path").alias("file_id"),
        F.try_element_at(path_parts, F.lit(-3)).alias("cnpj"),
        F.try_element_at(path_parts, F.lit(-2)).alias("folder"),
        F.try_element_at(path_parts, F.lit(-1)).alias("file_name"),
        "modified_at",
        "path",
    )
    should_load = (
        F.lit(True)
        if names_to_load is None
        else F.col("file_name").isin(*names_to_load)
    )
    loaded_df = with_file_content(listing_df.filter(should_load), folder)
    return stage(union_all([loaded_df, listing_df.filter(~should_load)]))


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each creditor, folder and file name."""
    return last_row_per_group(
        files, ["cnpj", "folder", "file_name"], "modified_at", "file_id"
    )


def read_sheets(files: DataFrame, *keep: str, continued: bool = False) -> DataFrame:
    """Parse the non-empty rows of each file's first sheet, passing through the `keep` columns.

    `cells` lists the row's values with their column, kind and heading. Every file has a row with
    `sheet_row` 1; if the file is unreadable that is its only row, and `error` gives the reason.
    With `continued`, overflow sheets in workbooks we exported are read as part of the first sheet.
    """
    passthrough_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in files.select(*keep).dtypes
    )
    parse_files = partial(workbooks.read_files, continued)
    return files.select(*keep, "content").mapInArrow(
        parse_files, f"{passthrough_schema}, {_SHEET_ROW_SCHEMA}"
    )


def cells_by_heading() -> Column:
    """Map a sheet row's headings to its cells, using the leftmost column for duplicate headings."""
    leftmost_cells = F.filter("cells", lambda cell: cell.is_leftmost)
    return F.map_from_entries(
        F.transform(leftmost_cells, lambda cell: F.struct(cell.heading, cell))
    )


def cell_text(cell: Column) -> Column:
    """Convert a cell to a string, formatting whole numbers as integers (30.0 becomes '30')."""
    number = cell.value.try_cast("decimal(38,18)")
    integer_text = F.when(number % 1 == 0, number.cast("decimal(38,0)").cast("string"))
    return F.when(
        cell.kind == "number",
        F.coalesce(integer_text, F.regexp_replace(cell.value, r"\.0*\z", "")),
    ).otherwise(cell.value)


@dataclass(frozen=True)
class SheetSpec:
    """A workbook layout: `columns` keyed by heading, with rows sorted by `order`.

    `further` holds each row's extra cells, as `EXTRA_CELLS_TYPE` without nulls. A file gets a
    column for each extra heading in its own rows. The format is sparse, so a row's size does not
    depend on the total number of headings. The amounts in `totals` are summed per file.
    """

    columns: Mapping[str, Column]
    order: Sequence[ColumnOrName] = ("row_id",)
    totals: Mapping[str, Column] = field(default_factory=dict)
    further: Column | None = None


def file_path(folder: str, name: ColumnOrName = "file_name") -> Column:
    """Return a file's `save_workbooks` path, sharded by the first two characters of its name."""
    return F.concat_ws("/", F.lit(folder), F.left(name, F.lit(2)), as_column(name))


def _file_name(group_columns: Sequence[str]) -> Column:
    return F.concat(safe_name(*group_columns), F.lit(".xlsx"))


def _is_filled(value: Column, data_type: DataType) -> Column:
    return (
        value.isNotNull()
        if isinstance(data_type, NumericType)
        else value.cast("string") != ""
    )


def _collect_extra_headings(
    df: DataFrame, group_columns: Sequence[str], extra_cells: Column
) -> DataFrame:
    """Collect each file's extra headings.

    `_further` holds them as one sorted row of cells; `_filled` lists those with a non-empty value.
    """
    heading = F.col("_heading")
    return (
        df.select(*group_columns, F.inline(extra_cells).alias("_heading", "_text"))
        .groupBy(*group_columns, heading)
        .agg(F.bool_or(F.col("_text") != "").alias("_is_filled"))
        .groupBy(_file_name(group_columns).alias("_file_name"))
        .agg(
            F.sort_array(
                F.collect_list(make_struct(key=heading, value=F.lit("")))
            ).alias("_further"),
            F.collect_list(F.when(F.col("_is_filled"), heading)).alias("_filled"),
        )
    )


def save_workbooks(
    df: DataFrame,
    group_columns: Sequence[str],
    sheet: SheetSpec,
    folder: str | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Build one workbook per group, overflowing to a new sheet whenever one is full.

    Returns the group columns, `file_name`, `row_count`, the sheet's totals, `filled_headings` and
    `content`. If `folder` is given, evaluating the result also writes the files there, with the
    same bytes every time. Fixed cells are rendered before the shuffle; each file's task positions
    the extra cells, then streams and compresses the output.
    """
    values = list(sheet.columns.values())
    data_types = [column.dataType for column in df.select(*values).schema]
    typed_values = [*zip(values, data_types)]
    extra_cells = (F.lit(None) if sheet.further is None else sheet.further).cast(
        EXTRA_CELLS_TYPE
    )
    filled_headings = [
        F.when(F.bool_or(_is_filled(*typed_value)), heading)
        for heading, typed_value in zip(sheet.columns, typed_values)
    ]
    metadata_df = df.groupBy(*group_columns).agg(
        _file_name(group_columns).alias("_file_name"),
        F.count("*").alias("row_count"),
        *[total(amount).alias(name) for name, amount in sheet.totals.items()],
        F.array_compact(F.array(*filled_headings)).alias("filled_headings"),
    )
    metadata_columns = metadata_df.columns
    headings = F.col("filled_headings")
    sheet_rows_df = df.withColumns(
        {
            "_file_name": _file_name(group_columns),
            "_further": extra_cells,
            "_xml": build_data_cells(typed_values),
        }
    )
    if sheet.further is not None:
        extra_headings_df = stage(
            _collect_extra_headings(df, group_columns, extra_cells)
        )
        sheet_rows_df = union_all([sheet_rows_df, extra_headings_df.drop("_filled")])
        metadata_df = metadata_df.join(extra_headings_df, "_file_name", "left")
        headings = F.concat(headings, F.coalesce("_filled", F.array()))
    uri = folder and folders.resolve_arrow_uri(df.sparkSession, folder)
    files_df = (
        sheet_rows_df.repartition("_file_name")
        .sortWithinPartitions("_file_name", F.col("_xml").isNotNull(), *sheet.order)
        .selectExpr("_file_name AS file_name", "_xml AS xml", "_further AS further")
        .mapInArrow(
            partial(workbooks.write_files, uri, [*sheet.columns], rows_per_sheet),
            "file_name string, content binary",
        )
    )
    metadata_df = metadata_df.withColumn(
        "filled_headings", F.sort_array(headings)
    ).select(*metadata_columns)
    metadata_df = metadata_df.withColumnRenamed("_file_name", "file_name")
    return metadata_df.join(files_df, "file_name").select(
        *metadata_df.columns, "content"
    )


def write_workbooks(
    df: DataFrame,
    group_columns: Sequence[str],
    sheet: SheetSpec,
    folder: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
    split: bool = False,
) -> DataFrame:
    """Write workbooks to `folder/files` and their index to `folder/index`, and return the index.

    `folder/oversize` lists the groups that needed more than one sheet. With `split`, these groups
    get one file per sheet instead, each built by its own task, and `part` is added to the index key.
    """
    if split:
        numbered_df = number_rows(df, group_columns, sheet.order, "_line")
        df = numbered_df.withColumn("part", F.ceil(F.col("_line") / rows_per_sheet))
        group_columns = [*group_columns, "part"]
    files_df = save_workbooks(
        df, group_columns, sheet, f"{folder}/files", rows_per_sheet
    )
    index_df = write_table(files_df.drop("filled_headings"), f"{folder}/index")
    oversize_df = index_df.filter(F.col("row_count") > rows_per_sheet).drop("content")
    write_table(oversize_df, f"{folder}/oversize")
    return index_df

"""Conversion between Arrow batches of workbook files and of sheet rows."""

import itertools
import json
import marshal
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem

from ledgerwatch.tasks import files, xlsx

# A sheet is limited to 16,384 columns. Any overflow fields are stored as JSON in the last column.
COLUMNS_PER_SHEET = 16_384
OVERFLOW_HEADING = "further_fields"

_CELLS_TYPE = pa.list_(
    pa.struct(
        {
            "sheet_column": pa.int32(),
            "kind": pa.string(),
            "value": pa.string(),
            "heading": pa.string(),
            "is_leftmost": pa.bool_(),
        }
    )
)
_ROWS_PER_BATCH = 5_000
_ROWS_PER_CHUNK = 500


def _iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    while chunk := list(itertools.islice(iterator, size)):
        yield chunk


def _iter_sheet_rows(
    content: bytes | None, continued: bool
) -> Iterator[tuple[int, list, str | None]]:
    """Row number, cells and error. Row 1 is always there, and alone if the file is unreadable.

    So a file is read to its end before any row is given. Meanwhile a long sheet's rows are held
    compressed, in about the room that the file itself takes.
    """
    header_cells, compressed_chunks, pending_rows = [], [], []
    try:
        for row_number, cells in xlsx.read_first_sheet(content or b"", continued):
            if row_number == 1:
                header_cells += cells
            else:
                pending_rows.append((row_number, cells))
            if len(pending_rows) == _ROWS_PER_CHUNK:
                compressed_chunks.append(zlib.compress(marshal.dumps(pending_rows), 1))
                pending_rows = []
    except MemoryError:
        raise
    except Exception as error:
        # Corruption in the archive, the XML or a cell raises a different exception in each case.
        yield 1, [], f"{type(error).__name__}: {error}"
        return
    headings = {column: value for column, _, value in header_cells}
    leftmost_columns = set(
        {headings[column]: column for column in sorted(headings, reverse=True)}.values()
    )
    labels = {
        column: (heading, column in leftmost_columns)
        for column, heading in headings.items()
    }
    buffered_rows = (
        row
        for chunk in compressed_chunks
        for row in marshal.loads(zlib.decompress(chunk))
    )
    for row_number, cells in itertools.chain(
        [(1, header_cells)], buffered_rows, pending_rows
    ):
        yield row_number, [
            cell + labels.get(cell[0], (None, False)) for cell in cells
        ], None


def read_files(
    continued: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each file's `content` into one row per sheet row: `sheet_row`, `cells` and `error`."""
    for batch in batches:
        metadata = batch.drop_columns(["content"])
        rows = (
            (index, *row)
            for index, content in enumerate(batch["content"])
            for row in _iter_sheet_rows(content.as_py(), continued)
        )
        for chunk in _iter_chunks(rows, _ROWS_PER_BATCH):
            indexes, row_numbers, cells, errors = zip(*chunk)
            yield (
                metadata.take(pa.array(indexes))
                .append_column("sheet_row", pa.array(row_numbers, pa.int32()))
                .append_column("cells", pa.array(cells, _CELLS_TYPE))
                .append_column("error", pa.array(errors, pa.string()))
            )


def _build_workbook(
    fixed_header_cells: Sequence[str], rows: Iterator[tuple], rows_per_sheet: int
) -> bytes:
    """Build a workbook from `(xml, further)` rows: fixed-column cell XML and extra key-value fields.

    `fixed_header_cells` holds the header cell XML of the fixed columns. If the first row has no
    `xml`, it lists the file's extra field names, which become the trailing columns.
    """
    first_row, extra_names = next(rows), []
    if first_row[0] is None:
        extra_names = [cell["key"] for cell in first_row[1]]
    else:
        rows = itertools.chain([first_row], rows)
    headings = [*fixed_header_cells, *extra_names]
    if len(headings) > COLUMNS_PER_SHEET:
        headings[COLUMNS_PER_SHEET - 1 :] = [OVERFLOW_HEADING]
        fixed_header_cells = fixed_header_cells[: COLUMNS_PER_SHEET - 1]
        extra_names = headings[len(fixed_header_cells) : -1]
    column_by_name = {
        name: column
        for column, name in enumerate(extra_names, start=len(fixed_header_cells) + 1)
    }

    def build_row_xml(fixed_xml: str, extra_fields: list[dict] | None) -> str:
        values = {cell["key"]: cell["value"] for cell in extra_fields or ()}
        cells = sorted(
            (column_by_name[name], values.pop(name))
            for name in [*values]
            if name in column_by_name
        )
        if values:
            cells.append(
                (len(headings), json.dumps(values, ensure_ascii=False, sort_keys=True))
            )
        return fixed_xml + xlsx.build_text_cells_xml(cells)

    extra_header_xml = xlsx.build_text_cells_xml(
        enumerate(
            headings[len(fixed_header_cells) :], start=len(fixed_header_cells) + 1
        )
    )
    header_xml = "".join(fixed_header_cells) + extra_header_xml
    return xlsx.build_xlsx(
        header_xml, itertools.starmap(build_row_xml, rows), rows_per_sheet
    )


def write_files(
    folder_uri: str | None,
    headings: Sequence[str],
    rows_per_sheet: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one workbook per group of consecutive rows with the same `file_name`.

    Outputs one row per file with its `content`, and also writes the file if `folder_uri` is set.
    """
    file_system, folder = (
        FileSystem.from_uri(folder_uri) if folder_uri else (None, None)
    )
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_pylist() for name in ("file_name", "xml", "further"))
        )
    )
    fixed_header_cells = [
        xlsx.build_text_cells_xml([heading]) for heading in enumerate(headings, start=1)
    ]
    file_names, contents, buffered_bytes = [], [], 0
    for name, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
        content = _build_workbook(
            fixed_header_cells, (file_row[1:] for file_row in file_rows), rows_per_sheet
        )
        if folder_uri:
            files.write_file_atomically(
                file_system, f"{folder}/{name[:2]}/{name}", content
            )
        file_names.append(name)
        contents.append(content)
        buffered_bytes += len(content)
        if buffered_bytes >= files.BYTES_PER_BATCH:
            yield pa.record_batch({"file_name": file_names, "content": contents})
            file_names, contents, buffered_bytes = [], [], 0
    if contents:
        yield pa.record_batch({"file_name": file_names, "content": contents})

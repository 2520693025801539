"""Reader and writer for flat xlsx sheets. Styles and formulas are not interpreted."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from html import escape
from itertools import chain, islice
from xml.etree import ElementTree

Cell = tuple[int, str, str]

# Placeholder for the row number in cell references. This character cannot appear in XML text.
ROW_NUMBER = "\x01"

_SHEETS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# The xlsx format escapes characters that are illegal in XML as _xHHHH_.
NOT_IN_XML = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
LIKE_AN_ESCAPE = r"_(?=x[0-9A-Fa-f]{4})"
_ESCAPED = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_TO_ESCAPE = re.compile(f"{LIKE_AN_ESCAPE}|\r|{NOT_IN_XML}")

TEXT_START = '" t="inlineStr"><is><t xml:space="preserve">'
TEXT_END = "</t></is></c>"
_SHEET_NAME = "Dados {}"

Rows = Iterator[tuple[int, list[Cell]]]


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> list[tuple[str, str, str]]:
    """Return the ID, type and target path of each relationship of an archive part."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return [
        (
            rel.get("Id"),
            rel.get("Type").rpartition("/")[2],
            posixpath.normpath(posixpath.join("/", folder, rel.get("Target"))).lstrip(
                "/"
            ),
        )
        for rel in relationships
    ]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _unescape(text: str) -> str:
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    if len(item) == 1 and item[0].tag == namespace + "t":
        return _unescape(item[0].text or "")
    runs = [item, *item.findall(namespace + "r")]
    return _unescape("".join(run.findtext(namespace + "t", "") for run in runs))


def _value(
    cell: ElementTree.Element, namespace: str, shared: list[str]
) -> tuple[str, str]:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return "text", "" if item is None else _parse_string_item(item, namespace)
    value = cell.findtext(namespace + "v", "")
    if cell_type == "n" or not value:
        return "number", value.strip()
    if cell_type == "s":
        return "text", shared[int(value)]
    if cell_type == "b":
        return "boolean", "true" if value.strip() in ("1", "true") else "false"
    return "text", _unescape(value)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def read_first_sheet(content: bytes, continued: bool = False) -> Rows:
    """Yield each row's number and its non-empty cells as `(column, kind, raw text)` tuples.

    If `continued` is set, also yield the data rows of the overflow sheets written by `build_xlsx`,
    continuing the row numbering.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = {kind: path for _, kind, path in _read_relationships(archive, "")}[
        "officeDocument"
    ]
    sheets = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )
    namespace = sheets[0].tag.removesuffix("sheet")
    relationships = _read_relationships(archive, workbook_path)
    shared = [
        _parse_string_item(item, namespace)
        for _, kind, path in relationships
        if kind == "sharedStrings"
        for item in _iter_elements(archive, path, "si")
    ]

    def read_sheet_rows(sheet: ElementTree.Element) -> Rows:
        sheet_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}[
            "id"
        ]
        part = {rel_id: path for rel_id, _, path in relationships}[sheet_id]
        return _rows(_iter_elements(archive, part, "row"), namespace, shared)

    number = 0
    for number, cells in read_sheet_rows(sheets[0]):
        yield number, cells
    for sheet_number, sheet in enumerate(sheets[1:] if continued else [], start=2):
        if sheet.get("name") != _SHEET_NAME.format(sheet_number):
            break
        for _, cells in islice(read_sheet_rows(sheet), 1, None):
            number += 1
            yield number, cells


def _rows(
    rows: Iterable[ElementTree.Element], namespace: str, shared: list[str]
) -> Rows:
    row_number, column_cache = 0, {}
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = []
        for cell in row.findall(namespace + "c"):
            if (letters := cell.get("r", "").rstrip("0123456789")) not in column_cache:
                column_cache[letters] = _column_number(letters)
            column = column_cache[letters] or column + 1
            if not (0 < row_number < 2**31 and 0 < column < 2**31):
                raise ValueError("a cell lies outside the sheet")
            kind, value = _value(cell, namespace, shared)
            if value:
                cells.append((column, kind, value))
        if cells:
            yield row_number, cells


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def build_cell_xml_prefix(column: int) -> str:
    """Return the opening XML for a cell in `column`, up to the end of its cell reference."""
    return f'<c r="{_column_letters(column)}{ROW_NUMBER}'


def build_text_cells_xml(texts: Iterable[tuple[int, str]]) -> str:
    """Render `(column, text)` pairs as inline string cell XML."""
    return "".join(
        build_cell_xml_prefix(column)
        + TEXT_START
        + _TO_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", escape(text))
        + TEXT_END
        for column, text in texts
    )


def _build_relationships_xml(kind: str, targets: Iterable[str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{_LINKS}/{kind}" Target="{target}"/>'
        for number, target in enumerate(targets, start=1)
    )
    return f'<Relationships xmlns="{_PACKAGE}/relationships">{relationships_xml}</Relationships>'


def _build_metadata_parts(sheet_paths: list[str]) -> dict[str, str]:
    overrides_xml = "".join(
        f'<Override PartName="/xl/{sheet_path}" ContentType="{_MEDIA}.worksheet+xml"/>'
        for sheet_path in sheet_paths
    )
    sheets_xml = "".join(
        f'<sheet name="{_SHEET_NAME.format(number)}" sheetId="{number}" r:id="rId{number}"/>'
        for number in range(1, len(sheet_paths) + 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA}.sheet.main+xml"/>'
            f"{overrides_xml}</Types>"
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEETS}" xmlns:r="{_LINKS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", sheet_paths
        ),
    }


def _make_zip_entry(name: str) -> zipfile.ZipInfo:
    """Create a ZIP entry with no timestamp set, so identical rows produce identical bytes."""
    entry = zipfile.ZipInfo(name)
    entry.compress_type = zipfile.ZIP_DEFLATED
    return entry


def build_xlsx(headings: str, rows: Iterator[str], rows_per_sheet: int) -> bytes:
    """Stream rows of cell XML into a compressed workbook, starting a new sheet when one is full."""
    content, sheet_paths = io.BytesIO(), []
    with zipfile.ZipFile(content, "w") as archive:
        for first_row in rows:
            sheet_paths.append(f"worksheets/sheet{len(sheet_paths) + 1}.xml")
            sheet_rows = chain([headings, first_row], islice(rows, rows_per_sheet - 1))
            with io.BufferedWriter(
                archive.open(_make_zip_entry(f"xl/{sheet_paths[-1]}"), "w")
            ) as writer:
                writer.write(f'<worksheet xmlns="{_SHEETS}"><sheetData>'.encode())
                for number, cells in enumerate(sheet_rows, start=1):
                    cells_xml = cells.replace(ROW_NUMBER, str(number))
                    writer.write(f'<row r="{number}">{cells_xml}</row>'.encode())
                writer.write(b"</sheetData></worksheet>")
        for name, xml in _build_metadata_parts(sheet_paths).items():
            archive.writestr(_make_zip_entry(name), xml)
    return content.getvalue()

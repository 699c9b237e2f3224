"""Decode the raw cell values of an xlsx file. Sheet selection, column matching and type casting happen in Spark."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter
from typing import IO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

# Exceptions raised by a corrupt archive, malformed XML or a dangling reference between parts.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
LAST_ROW, LAST_COLUMN = 1_048_576, 16_384
# Sheets whose XML exceeds this size are streamed, which is slower but keeps only one row's elements in memory.
WHOLE_SHEET_BYTES = 2**20

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Cell(NamedTuple):
    """A non-empty cell of type 'text', 'number' or 'boolean'. Booleans are stored as the text TRUE or FALSE."""

    column_no: int
    cell_type: str
    text_value: str | None
    number_value: float | None


class Worksheet(NamedTuple):
    """A sheet's 1-based index, name, and cells keyed by row number.

    `lookup_name` is the trimmed name, set only on the sheet it resolves to: an exact match, otherwise the first match.
    """

    sheet_no: int
    name: str
    lookup_name: str | None
    rows: dict[int, list[Cell]]


class Workbook(NamedTuple):
    """The selected sheets in tab order, and the workbook's date system."""

    sheets: list[Worksheet]
    counts_from_1904: bool


def decode_workbook(
    content: bytes,
    sheet_filter: Callable[[str | None, int], bool] | None = None,
    last_row: int = LAST_ROW,
) -> Workbook:
    """Decode an xlsx file, raising one of `DECODING_ERRORS` on failure.

    Cells are decoded only up to `last_row`, and only for sheets whose lookup name and number pass `sheet_filter`.
    Skipped data is still checked for checksum errors and malformed XML, which is much faster than decoding it.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        main_part = _related_parts(archive, "")["officeDocument"]
        parts = _related_parts(archive, main_part)
        book = ElementTree.fromstring(archive.read(main_part))
        shared = []
        if "sharedStrings" in parts:
            shared = [
                _rich_text(item)
                for item in ElementTree.fromstring(archive.read(parts["sharedStrings"]))
            ]
        sheets = []
        for sheet_no, (name, lookup_name, part_id) in enumerate(_iter_sheets(book), 1):
            with archive.open(parts[part_id]) as source:
                if sheet_filter is None or sheet_filter(lookup_name, sheet_no):
                    elements = _iter_elements(
                        source, archive.getinfo(parts[part_id]).file_size
                    )
                    sheets.append(
                        Worksheet(
                            sheet_no,
                            name,
                            lookup_name,
                            dict(_rows(elements, shared, last_row)),
                        )
                    )
                else:
                    expat.ParserCreate(namespace_separator="}").ParseFile(source)
    is_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in book.iterfind("{*}workbookPr")
    )
    return Workbook(sheets, is_1904)


def _iter_sheets(book: ElementTree.Element) -> Iterator[tuple[str, str | None, str]]:
    """Yield each sheet's name, lookup name and relationship ID."""
    sheets = book.findall("{*}sheets/{*}sheet")
    used_names = {sheet.get("name") for sheet in sheets}
    for sheet in sheets:
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        name = attributes["name"]
        trimmed = attributes["name"].strip(" ")
        yield name, (
            trimmed if trimmed == name or trimmed not in used_names else None
        ), attributes["id"]
        used_names.add(trimmed)


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts referenced by `part`, keyed by both relationship ID and type."""
    part_dir, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(part_dir, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(part_dir, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _iter_elements(source: IO[bytes], size: int) -> Iterator[ElementTree.Element]:
    """Iterate over a sheet's XML elements, each with its subtree fully parsed."""
    if size <= WHOLE_SHEET_BYTES:
        return ElementTree.fromstring(source.read(WHOLE_SHEET_BYTES + 1)).iter()
    return (element for _, element in ElementTree.iterparse(source))


def _rows(
    elements: Iterator[ElementTree.Element], shared: list[str], last_row: int
) -> Iterator[tuple[int, list[Cell]]]:
    """Yield each non-empty row's number and cells. A missing row or cell address defaults to the next position."""
    row_no = 0
    for row in elements:
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag[:-3]
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no <= LAST_ROW:
            raise ValueError(f"Row {row_no} is out of range")
        column_no = 0
        cells = []
        for cell in row.findall(f"{namespace}c") if row_no <= last_row else ():
            column_no = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or column_no + 1
            )
            if not 0 < column_no <= LAST_COLUMN:
                raise ValueError(f"Cell address out of range in row {row_no}")
            if value := _value(cell, namespace, shared):
                cells.append(Cell(column_no, *value))
        row.clear()
        if cells:
            yield row_no, sorted(cells, key=itemgetter(0))


@lru_cache(maxsize=LAST_COLUMN)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _value(
    cell: ElementTree.Element, namespace: str, shared: list[str]
) -> tuple | None:
    """Parse a cell's value, returning None for error cells and empty strings. Formulas use their cached value."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        text = "".join(map(_rich_text, cell.findall(f"{namespace}is")))
    elif cell_type == "e" or not raw_value:
        return None
    elif cell_type == "n":
        return (
            ("number", None, number)
            if math.isfinite(number := float(raw_value))
            else None
        )
    elif cell_type == "b":
        return (
            "boolean",
            "TRUE" if raw_value.strip() in ("1", "true") else "FALSE",
            None,
        )
    else:
        text = shared[int(raw_value)] if cell_type == "s" else raw_value
    return ("text", text, None) if text else None


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic guides."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in [item, *item.findall(f"{namespace}r")]
        ]
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )

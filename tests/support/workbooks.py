"""A builder for small xlsx files and a minimal reference parser."""

import datetime as dt
import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from cohortloom.functions.names import clean_names

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_workbook(
    sheets: dict[str, list[list] | str],
    shared_strings_xml: str = "",
    from_1904: bool = False,
) -> bytes:
    """Build an xlsx file from sheets given as rows or raw XML. Worksheet parts are numbered in reverse tab order."""
    sheet_paths = [
        f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="rId{i}"/>'
        for i, name in enumerate(sheets)
    )
    properties_xml = f'<workbookPr date1904="{int(from_1904)}"/>'
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(
            [
                *[("worksheet", path) for path in sheet_paths],
                ("sharedStrings", "/xl/sharedStrings.xml"),
            ]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for path, rows in zip(sheet_paths, sheets.values(), strict=True):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                f"<row>{''.join(map(_build_cell_xml, row))}</row>" for row in rows
            )
        )
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def _links(targets):
    relationships = (
        f'<Relationship Id="rId{i}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for i, (kind, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def _build_cell_xml(value):
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c t="b"><v>{int(value)}</v></c>'
    return "<c/>" if value is None else f"<c><v>{value}</v></c>"


class ParsedWorkbook:
    """A workbook parsed into `sheets[name][row][column]`. `sheets` is None if the file is not a ZIP archive."""

    def __init__(self, content: bytes):
        self.sheets = None
        if not zipfile.is_zipfile(io.BytesIO(content)):
            return
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._shared = [
            _extract_text(item, "t") for item in self._find("sharedStrings.xml", "si")
        ]
        relationships = self._find("_rels/workbook.xml.rels", "Relationship")
        paths_by_id = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        sheet_nodes = self._find("workbook.xml", "sheet")
        self.sheets = {
            node.getAttribute("name"): self._read(
                paths_by_id[node.getAttribute("r:id")]
            )
            for node in sheet_nodes
        }
        is_1904 = b'date1904="1"' in self._archive.read("xl/workbook.xml")
        self._day_zero = (
            dt.datetime(1904, 1, 1) if is_1904 else dt.datetime(1899, 12, 30)
        )

    def headers(self, sheet_name):
        """Return (column number, raw header, cleaned name) for each text cell in the first row."""
        first_row = self.sheets[sheet_name].get(1, {})
        raw_headers = {
            column: value
            for column, value in first_row.items()
            if isinstance(value, str)
        }
        return list(
            zip(
                raw_headers,
                raw_headers.values(),
                clean_names(raw_headers.values()),
                strict=True,
            )
        )

    def table(self, sheet):
        """Return the missing columns and typed rows for a sheet definition, or None if no sheet matches."""
        matching_names = [
            name for name in self.sheets or () if sheet.name in (None, name.strip(" "))
        ]
        if not matching_names:
            return None
        name = sheet.name if sheet.name in matching_names else matching_names[0]
        column_numbers = {
            clean_name: column for column, _, clean_name in self.headers(name)
        }
        rows = []
        for row_no, cells in self.sheets[name].items():
            if 1 < row_no <= 1 + (sheet.max_rows or row_no):
                raw_values = [
                    cells.get(column_numbers.get(column)) for column in sheet.columns
                ]
                raw_values = [
                    value.strip(" ") if isinstance(value, str) else value
                    for value in raw_values
                ]
                raw_values = [
                    None if value in ("", *sheet.null_tokens) else value
                    for value in raw_values
                ]
                typed_values = list(
                    map(self._convert, raw_values, sheet.columns.values())
                )
                rows.append(
                    (
                        row_no,
                        *typed_values,
                        typed_values.count(None) - raw_values.count(None),
                    )
                )
        return sorted(set(sheet.columns) - set(column_numbers)), rows

    def _convert(self, value, dtype):
        if (
            dtype in ("double", "bigint")
            and isinstance(value, str)
            and re.fullmatch(r"-?\d+(\.\d+)?", value, re.A)
        ):
            value = float(value)
        match dtype, value:
            case ("string", str()) | ("double", float()) | ("boolean", bool()):
                return value
            case "string" | "bigint", float() if value.is_integer():
                return str(int(value)) if dtype == "string" else int(value)
            case "boolean", "TRUE" | "FALSE":
                return value == "TRUE"
            case "timestamp_ntz", float() if 61 <= value <= 100000:
                return self._day_zero + dt.timedelta(seconds=round(value * 86400))
        return None

    def _find(self, part, tag):
        if f"xl/{part}" not in self._archive.namelist():
            return []
        return minidom.parseString(
            self._archive.read(f"xl/{part}")
        ).getElementsByTagName(tag)

    def _read(self, part):
        parsers = {
            "": float,
            "s": lambda index: self._shared[int(index)],
            "b": "1".__eq__,
            "e": lambda _: "",
        }
        rows = {}
        for cell in self._find(part, "c"):
            column_letter = cell.getAttribute("r")[0]
            row_no = int(cell.getAttribute("r")[1:])
            raw_value = _extract_text(cell, "v") + _extract_text(cell, "t")
            if (
                raw_value
                and (value := parsers.get(cell.getAttribute("t"), str)(raw_value)) != ""
            ):
                rows.setdefault(row_no, {})[ord(column_letter) - ord("A") + 1] = value
        return rows


def _extract_text(element, tag):
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )

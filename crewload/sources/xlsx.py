"""Executor-side helpers for reading raw cells from XLSX files and streaming rows into them.

Header handling, type casting and validation are left to Spark. This module is serialized to
executors by value and must not import the rest of the package.
"""

import io
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import chain, islice
from numbers import Number
from string import digits
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

# Office Open XML namespaces and content types.
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Style 0 is the default and style 1 applies a date format.
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}"><fonts><font/></fonts><fills><fill><patternFill/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
_SHORT_SHEET_ROWS = 20_000
_EXCEL_EPOCH = date(1899, 12, 30)
_FIRST_SERIAL_DATE = date(1900, 3, 1)

# Characters that XML cannot represent are escaped as _xHHHH_.
_ESCAPED = re.compile(r"_x(?!d[89a-f])([0-9a-f]{4})_", re.IGNORECASE)
_TO_ESCAPE = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-f]{4}_)", re.IGNORECASE
)


class SheetRow(NamedTuple):
    """A parsed row: cell text, per-cell numeric flags, and error cells by column index."""

    row_no: int
    fields: list[str | None]
    numeric: list[bool]
    errors: list[tuple[int, str]]


def read_tabs(
    content: bytes, count: int | None
) -> tuple[bool, dict[str, Iterable[SheetRow]]]:
    """Return the 1904 date system flag and the first ``count`` sheets (all if None), in order.

    Empty rows are skipped. A corrupt file raises here, before any row is returned. Large sheets
    are not held in memory after validation; they are parsed again lazily on iteration.
    """
    package = ZipFile(io.BytesIO(content))
    book_part = _read_relationships(package, "")["officeDocument"]
    book = fromstring(package.read(book_part))
    parts = _read_relationships(package, book_part)
    strings_part = parts.get("sharedStrings")
    shared_strings = (
        [_text(item) for item in _iter_elements(package, strings_part, "si")]
        if strings_part
        else []
    )
    sheet_parts = {
        sheet.get("name"): parts[value]
        for sheet in book.findall("{*}sheets/{*}sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    }
    if not sheet_parts or {"[Content_Types].xml", *sheet_parts.values()} - set(
        package.namelist()
    ):
        raise BadZipFile("the workbook is incomplete")
    selected = dict(islice(sheet_parts.items(), count))
    # Reading a part to EOF verifies its checksum.
    for part in set(package.namelist()) - {book_part, strings_part, *selected.values()}:
        with package.open(part) as stream:
            while stream.read(1 << 20):
                pass
    sheets = {
        name: _read_validated_rows(package, part, shared_strings)
        for name, part in selected.items()
    }
    return any(child.get("date1904") in ("1", "true") for child in book), sheets


def _read_validated_rows(
    package: ZipFile, part: str, shared_strings: list[str]
) -> Iterable[SheetRow]:
    """Validate a sheet and return its rows, with row 1 first regardless of storage order."""
    header, body = [], []
    for row in _parse_rows(_iter_elements(package, part, "row"), shared_strings):
        if row.row_no == 1:
            header = header or [row]
        elif len(body) < _SHORT_SHEET_ROWS:
            body.append(row)
    if len(body) < _SHORT_SHEET_ROWS:
        return header + body
    reparsed_rows = _parse_rows(_iter_elements(package, part, "row"), shared_strings)
    return chain(header, (row for row in reparsed_rows if row.row_no > 1))


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    return {
        key: posixpath.normpath(posixpath.join("/", folder, rel.get("Target"))).lstrip(
            "/"
        )
        for rel in fromstring(
            package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        for key in (rel.get("Id"), posixpath.basename(rel.get("Type")))
    }


def _iter_elements(package: ZipFile, part: str, name: str) -> Iterator[Element]:
    suffix = "}" + name
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _text(item: Element) -> str:
    """Extract plain or rich text, excluding phonetic runs."""
    runs = (run for run in item if not run.tag.endswith("}rPh"))
    text = "".join(
        node.text or "" for run in runs for node in run.iter() if node.tag[-2:] == "}t"
    )
    return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)


def _cell_text(cell: Element, namespace: str, shared_strings: list[str]) -> str | None:
    """Return a cell's value as text, using the cached result for formulas."""
    cell_type = cell.get("t")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return "".join(map(_text, cell.findall(f"{namespace}is")))
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    if raw_value and cell_type == "d":
        return raw_value.partition("T")[0]
    return raw_value


def _parse_rows(
    elements: Iterable[Element], shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_no = 0
    for row in elements:
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"no sheet has a row {row_no}")
        namespace = row.tag.removesuffix("row")
        texts, numeric_cols, errors, col_index = {}, set(), {}, -1
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip(digits)
            cell_type = cell.get("t", "n")
            col_index = _column_index(letters) if letters else col_index + 1
            if text := _cell_text(cell, namespace, shared_strings):
                (errors if cell_type == "e" else texts)[col_index] = text
            if cell_type == "n":
                numeric_cols.add(col_index)
        if texts or errors:
            col_indices = range(max(texts, default=-1) + 1)
            numeric = [index in numeric_cols for index in col_indices]
            yield SheetRow(
                row_no, list(map(texts.get, col_indices)), numeric, list(errors.items())
            )


def _column_index(letters: str) -> int:
    if len(letters) > 3 or not letters.isascii():
        raise ValueError(f"no sheet has a column {letters}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def write_tabs(
    stream, sheets: Iterable[tuple[str, Iterable[Sequence]]], comment: str = ""
) -> None:
    """Write ``(name, rows)`` sheets to a binary stream without holding large sheets in memory.

    ``comment`` is stored as the ZIP comment, so it forms the last bytes of the file.
    """
    with ZipFile(stream, "w", ZIP_DEFLATED) as package:
        package.comment = comment.encode()
        sheet_tags, parts = [], {}
        for sheet_id, (name, rows) in enumerate(sheets, 1):
            sheet_tags.append(
                f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            )
            parts[f"worksheets/sheet{sheet_id}.xml"] = "worksheet"
            _write_sheet(package, f"xl/worksheets/sheet{sheet_id}.xml", rows)
        parts["styles.xml"] = "styles"
        overrides = "".join(
            f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
            for part, part_type in (parts | {"workbook.xml": "sheet.main"}).items()
        )
        package.writestr(
            "[Content_Types].xml",
            f'<Types xmlns="{_SCHEMAS}/package/2006/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides}</Types>",
        )
        package.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f"<sheets>{''.join(sheet_tags)}</sheets></workbook>",
        )
        package.writestr("xl/styles.xml", _STYLES_XML)
        package.writestr("xl/_rels/workbook.xml.rels", _relationships_xml(parts))
        package.writestr(
            "_rels/.rels", _relationships_xml({"xl/workbook.xml": "officeDocument"})
        )


def _write_sheet(package: ZipFile, part: str, rows: Iterable[Sequence]) -> None:
    xml_rows = (_row_xml(row_no, row) for row_no, row in enumerate(rows, 1))
    # Parts over 2 GB need ZIP64 enabled up front, but some readers do not support that format.
    head = list(islice(xml_rows, _SHORT_SHEET_ROWS))
    stream = package.open(part, "w", force_zip64=len(head) == _SHORT_SHEET_ROWS)
    with io.TextIOWrapper(stream, "utf-8", newline="") as writer:
        writer.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>')
        writer.writelines(chain(head, xml_rows))
        writer.write("</sheetData></worksheet>")


def _relationships_xml(parts: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
        for rel_id, (part, rel_type) in enumerate(parts.items(), 1)
    )
    namespace = f"{_SCHEMAS}/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _row_xml(row_no: int, values: Sequence) -> str:
    cells = "".join(
        _cell_xml(f"{_column_letters(col_index)}{row_no}", value)
        for col_index, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{row_no}">{cells}</row>'


def _cell_xml(address: str, value) -> str:
    if type(value) is date and value >= _FIRST_SERIAL_DATE:
        return f'<c r="{address}" s="1"><v>{(value - _EXCEL_EPOCH).days}</v></c>'
    if isinstance(value, Number) and not isinstance(value, bool):
        return f'<c r="{address}"><v>{value}</v></c>'
    text = _TO_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", escape(str(value)))
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

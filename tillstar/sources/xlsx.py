"""Extract cell text from one sheet of an .xlsx file. Casting and validation are left to Spark."""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile

# Errors raised by the zip and XML readers when a file is truncated, encrypted or not a workbook.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Sheet size limits of the .xlsx format.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_ESCAPED_CHARACTER_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")
_CHUNK_BYTES = 8192


class Row(NamedTuple):
    """A sheet row: its row number, cell text by column index, and the indexes of its numeric cells."""

    number: int
    texts: dict[int, str]
    numeric: set[int]


class Sheet(NamedTuple):
    """A sheet's non-empty rows and the workbook's epoch for serial dates."""

    rows: Iterator[Row]
    day_zero: dt.date


def open_sheet(content: bytes, sheet_name: str) -> Sheet | None:
    """Open a sheet by exact name, regardless of its position in the workbook. Return None if it is not found."""
    archive = ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_part))
    sheet = next(
        (
            sheet
            for sheet in workbook.iterfind("{*}sheets/*")
            if sheet.get("name") == sheet_name
        ),
        None,
    )
    if sheet is None:
        return None

    parts = _read_relationships(archive, workbook_part)
    attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
    string_items = (
        _iter_children(archive, parts["sharedStrings"], "{*}sst")
        if "sharedStrings" in parts
        else []
    )
    rows = _rows(
        _iter_children(archive, parts[attributes["id"]], "*/{*}sheetData"),
        list(map(_parse_string_item, string_items)),
    )
    uses_1904_epoch = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.iterfind("{*}workbookPr")
    )
    return Sheet(
        rows, dt.date(1904, 1, 1) if uses_1904_epoch else dt.date(1899, 12, 30)
    )


def _read_relationships(archive: ZipFile, source_part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and the last segment of the type URI."""
    folder, name = posixpath.split(source_part)
    parts = {}
    for relationship in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return parts


def _iter_children(archive: ZipFile, part: str, parent_path: str) -> Iterator[Element]:
    """Stream an element's children to avoid loading a large part's whole XML tree into memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _parse_string_item(item: Element) -> str:
    """Concatenate and unescape the text runs of a string item, ignoring phonetic hints."""
    text = ""
    for child in item:
        for element in child if child.tag.endswith("}r") else (child,):
            if element.text and element.tag.endswith("}t"):
                text += element.text
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _cell_text(cell: Element, cell_type: str, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.text and child.tag.endswith("}v"):
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if cell_type == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return child.text.partition("T")[0] if cell_type == "d" else child.text
        if child.tag.endswith("}is"):
            return _parse_string_item(child)
    return None


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index, e.g. 'AB' to 27."""
    position = 0
    for letter in letters:
        position = position * 26 + ord(letter) - ord("A") + 1
    if not 1 <= position <= _MAX_COLUMNS:
        raise ValueError(f"{letters} is no column")
    return position - 1


def _rows(elements: Iterator[Element], shared_strings: list[str]) -> Iterator[Row]:
    # A row or cell without an explicit reference directly follows the previous one.
    row_number = 0
    for element in elements:
        row_number = int(element.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_ROWS:
            raise ValueError(f"{row_number} is no row")
        row, position = Row(row_number, {}, set()), -1
        for cell in element:
            cell_ref = cell.get("r")
            cell_type = cell.get("t", "n")
            position = (
                _column_index(cell_ref.rstrip("0123456789"))
                if cell_ref
                else position + 1
            )
            text = _cell_text(cell, cell_type, shared_strings)
            if text is not None:
                row.texts[position] = text
                if cell_type == "n":
                    row.numeric.add(position)
        if row.texts:
            yield row

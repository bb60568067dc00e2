"""Parse the first sheet of an .xlsx file. Spark has no built-in reader for the format."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from decimal import Decimal
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# A cell's text, and whether the sheet stores it as a number.
Cell = tuple[str, bool]


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[str, Cell]]]:
    """Yield (row number, cells by column name) for each non-empty row below the header."""
    with ZipFile(io.BytesIO(content)) as package:
        sheet_path, shared_strings = _locate_parts(package)
        header: dict[int, str] = {}
        row_number = 0
        for _, row in iterparse(package.open(sheet_path)):
            if not row.tag.endswith("}row"):
                continue
            row_number = int(row.get("r", row_number + 1))
            cells = dict(_iter_non_empty_cells(row, shared_strings))
            row.clear()
            if row_number == 1:
                header = {column: text for column, (text, _) in reversed(cells.items())}
            elif cells:
                yield row_number, {
                    name: cells.get(column) for column, name in header.items()
                }


def _locate_parts(package: ZipFile) -> tuple[str, list[str]]:
    """Return the first sheet's path, which is not always sheet1.xml, and the shared strings table."""
    first_sheet = fromstring(package.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
    sheet_rel_id = next(
        value for name, value in first_sheet.items() if name.endswith("}id")
    )
    parts, shared_strings = {}, []
    for rel in fromstring(package.read("xl/_rels/workbook.xml.rels")):
        part = parts[rel.get("Id")] = posixpath.normpath(
            posixpath.join("xl", rel.get("Target"))
        ).lstrip("/")
        if rel.get("Type").endswith("/sharedStrings"):
            shared_strings = [
                _join_text_runs(item) for item in fromstring(package.read(part))
            ]
    return parts[sheet_rel_id], shared_strings


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return (
        re.sub(r"_x(00[0-9A-F]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _iter_non_empty_cells(
    row: Element, shared_strings: list[str]
) -> Iterator[tuple[int, Cell]]:
    namespace = row.tag.removesuffix("row")
    column = 0
    for cell in row:
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            text = "".join(map(_join_text_runs, cell.findall(namespace + "is")))
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "n":
            text = (
                str(int(Decimal(text)))
                if float(text).is_integer()
                else repr(float(text))
            )
        if text and cell_type != "e":
            yield column, (text, cell_type == "n")


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

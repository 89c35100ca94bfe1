"""Extract cell text from XLSX files, which Spark cannot read natively. Casting is left to Spark."""

import io
import posixpath
import re
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

import numpy as np

# XLSX escape sequences encode characters invalid in XML, and underscores that would start an escape.
_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


class Workbook:
    """An opened workbook. ``sheets`` maps each sheet's name to its part in the archive."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        self._shared_strings: list[str] = []
        parts = {}
        for relationship in self._elements(
            "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.get("Target"))
            ).lstrip("/")
            parts[relationship.get("Id")] = part
            if relationship.get("Type").endswith("/sharedStrings"):
                self._shared_strings = [
                    _parse_rich_text(item) for item in self._elements(part, "si")
                ]
        self.sheets = {
            sheet.get("name"): parts[relationship_id]
            for sheet in self._elements("xl/workbook.xml", "sheet")
            for attribute, relationship_id in sheet.items()
            if attribute.endswith("}id")
        }

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each non-empty row's number and its cell text keyed by column number."""
        row_no = 0
        for row in self._elements(self.sheets[sheet], "row"):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = {}
            for cell in row:
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if text := self._text(cell):
                    cells[column_no] = text
            if cells:
                yield row_no, cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        """Return a cell's value as text, with numbers in plain decimal notation."""
        cell_type = cell.get("t", "n")
        namespace = cell.tag.removesuffix("c")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
        value = cell.findtext(f"{namespace}v")
        if not value:
            return None
        if cell_type == "s":
            return self._shared_strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "n" and not value.isdigit():
            return np.format_float_positional(float(value), trim="-")
        return _unescape(value)

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Stream a part's elements with the given tag, clearing each after use to free memory."""
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()


def _parse_rich_text(item: ElementTree.Element) -> str:
    runs = item.findall("{*}t") or item.findall("{*}r/{*}t")
    return "".join(_unescape(run.text or "") for run in runs)


def _unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPE_PATTERN.sub(decode, text)


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number

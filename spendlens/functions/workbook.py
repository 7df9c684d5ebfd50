"""Reading the first sheet of an ``.xlsx`` workbook with the standard library (``zipfile`` and
``xml.etree``): shared strings, inline strings, numbers, booleans and serial dates."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
EPOCH, EPOCH_1904 = datetime(1899, 12, 30), datetime(1904, 1, 1)


def _column_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """The text of a string, which may stand in several formatted runs."""
    return "".join(t.text or "" for t in (*el.iterfind("m:t", NS), *el.iterfind("m:r/m:t", NS)))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iterfind("m:numFmts/m:numFmt", NS)}
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^]]*\]', "", custom.get(fid, "")).lower()
        if fid in DATE_FORMAT_IDS or (fid in custom and re.search(r"[dy]", code)):
            dates.add(i)
    return dates


def _number(text: str, is_date: bool, epoch: datetime) -> str:
    """A number as plain decimal text, or as a time to the nearest second if it is shown as a date."""
    if is_date:
        return (epoch + timedelta(seconds=round(float(text) * 86400))).strftime("%Y-%m-%d %H:%M:%S")
    return format(Decimal(text), "f")


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Rows of the first sheet from top to bottom: the sheet's row number, from 1, and the texts by column, from 0.

    The first sheet is the one that the workbook lists first.  Cells without a value and rows without
    cells are left out, so a stray cell far away costs nothing.  Formulas count by their stored value.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rel_id = book.find("m:sheets/m:sheet", NS).get(f"{{{NS['r']}}}id")
    settings = book.find("m:workbookPr", NS)
    epoch = EPOCH_1904 if settings is not None and settings.get("date1904") in ("1", "true") else EPOCH
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iterfind("p:Relationship", NS)}[rel_id]
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
    date_styles, number = _date_styles(z), 0
    for _, row in ElementTree.iterparse(z.open(target.lstrip("/") if target.startswith("/") else "xl/" + target)):
        if row.tag != f"{{{NS['m']}}}row":
            continue
        number, col, cells = int(row.get("r", number + 1)), -1, {}
        for c in row.iterfind("m:c", NS):
            col = _column_index(c.get("r")) if c.get("r") else col + 1
            kind, v, inline = c.get("t", "n"), c.findtext("m:v", None, NS), c.find("m:is", NS)
            if kind == "inlineStr":
                v = _text(inline) if inline is not None else None
            elif v and kind == "s":
                v = shared[int(v)]
            elif v and kind == "b":
                v = "TRUE" if v == "1" else "FALSE"
            elif v and kind == "n":
                v = _number(v, int(c.get("s", "0")) in date_styles, epoch)
            if v:
                cells[col] = v
        row.clear()
        if cells:
            yield number, cells

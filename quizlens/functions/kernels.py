"""Per-partition kernels that run inside Python tasks (``mapInPandas``/``mapInArrow``).

They use only the standard library, NumPy, pandas and Arrow, and this module
is pickled by value, so executors need no copy of the package installed.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import groupby, islice
from xml.etree import ElementTree as ET

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# ---------------------------------------------------------------------------
# Workbook (.xlsx) decoding

_REL_OFFICE_DOC = "officeDocument"
_REL_SHARED = "sharedStrings"
_CELL_REF = re.compile(r"^([A-Za-z]+)([0-9]*)$")

CELL = pa.struct([("col", pa.int64()), ("header", pa.string()), ("value", pa.string()), ("is_text", pa.bool_())])
DECODED_SCHEMA = pa.schema([
    ("path", pa.string()), ("file_name", pa.string()), ("exported_at", pa.timestamp("us", "UTC")),
    ("status", pa.string()), ("error", pa.string()), ("n_rows", pa.int64()),
    ("row_no", pa.int64()), ("has_verdict", pa.bool_()), ("cells", pa.list_(CELL)),
])
#: Sheet rows that are sent on at once.
SENT_ROWS = 1024


class UnreadableWorkbook(Exception):
    pass


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el, name: str):
    for k, v in el.attrib.items():
        if _local(k) == name:
            return v
    return None


def _read_member(zf: zipfile.ZipFile, name: str) -> bytes:
    with _open_member(zf, name) as part:
        return part.read()


def _open_member(zf: zipfile.ZipFile, name: str):
    try:
        info = zf.getinfo(name)
    except KeyError as exc:
        raise UnreadableWorkbook(f"missing part {name}") from exc
    return zf.open(info)


def _cell_value(c, shared: list[str] | None) -> tuple[str | None, bool]:
    """(text, is_text) of one <c> element; (None, False) for an empty cell."""
    typ = c.get("t", "n")
    if typ == "inlineStr":
        is_el = next((x for x in c if _local(x.tag) == "is"), None)
        return (_text_of(is_el), True) if is_el is not None else (None, False)
    v_el = next((x for x in c if _local(x.tag) == "v"), None)
    if v_el is None or v_el.text is None:
        return ("", True) if v_el is not None and typ == "str" else (None, False)
    raw = v_el.text
    if typ == "s":
        idx = int(raw)
        if shared is None or idx >= len(shared):
            raise UnreadableWorkbook("shared string index out of range")
        return shared[idx], True
    if typ == "b":
        return ("TRUE" if raw.strip() in ("1", "true") else "FALSE"), False
    if typ != "n":  # formula text, errors, dates
        return raw, True
    try:
        return format_number(raw), False
    except ValueError:
        return raw, True


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = [p for p in (base_dir + "/" + target).split("/") if p]
    out: list[str] = []
    for p in parts:
        if p == "..":
            if out:
                out.pop()
        elif p != ".":
            out.append(p)
    return "/".join(out)


def _rels(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type suffix, resolved target) of one part."""
    d, _, f = part.rpartition("/")
    rel_name = f"{d}/_rels/{f}.rels" if d else f"_rels/{f}.rels"
    if rel_name not in zf.namelist():
        return {}
    root = ET.fromstring(_read_member(zf, rel_name))
    out = {}
    for rel in root:
        if _local(rel.tag) != "Relationship":
            continue
        typ = (rel.get("Type") or "").rsplit("/", 1)[-1]
        target = rel.get("Target") or ""
        if rel.get("TargetMode") == "External":
            continue
        out[rel.get("Id")] = (typ, _resolve(d, target))
    return out


def _text_of(el) -> str:
    """Text of a shared or inline string item: plain <t> or rich-text runs, no phonetics."""
    parts = []
    for child in el:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for sub in child:
                if _local(sub.tag) == "t":
                    parts.append(sub.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, part: str | None) -> list[str] | None:
    """Shared string table, or None when the workbook has none (inline strings only)."""
    if not part or part not in zf.namelist():
        return None
    root = ET.fromstring(_read_member(zf, part))
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def format_number(text: str) -> str:
    """Shortest round-trip decimal form of a numeric cell, without a trailing '.0'."""
    v = float(text)
    if v != v or v in (float("inf"), float("-inf")):
        return text.strip()
    if v.is_integer() and abs(v) < 1e16:
        return str(int(v))
    return repr(v)


def open_first_sheet(content: bytes):
    """(archive, part name, shared strings) of the first sheet in workbook order.

    Raises zipfile.BadZipFile for non-archives and UnreadableWorkbook otherwise.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    top = _rels(zf, "")
    workbook = next((t for typ, t in top.values() if typ == _REL_OFFICE_DOC), None)
    if workbook is None:
        if "xl/workbook.xml" in zf.namelist():
            workbook = "xl/workbook.xml"
        else:
            raise UnreadableWorkbook("no workbook part")
    wb_rels = _rels(zf, workbook)
    wb = ET.fromstring(_read_member(zf, workbook))
    sheets = [el for el in wb.iter() if _local(el.tag) == "sheet"]
    if not sheets:
        raise UnreadableWorkbook("workbook lists no sheet")
    rid = _attr(sheets[0], "id")
    if rid not in wb_rels:
        raise UnreadableWorkbook("first sheet has no part")
    sheet_part = wb_rels[rid][1]
    shared_part = next((t for typ, t in wb_rels.values() if typ == _REL_SHARED), None)
    shared = _shared_strings(zf, shared_part)
    return zf, sheet_part, shared


def sheet_cells(zf: zipfile.ZipFile, part: str, shared: list[str] | None):
    """(sheet_row, col, value, is_text) of every filled cell, in file order.

    Each <row> is decoded and then cleared, so memory holds one row of the sheet.
    """
    row_counter = 0
    for _, row in ET.iterparse(_open_member(zf, part), events=("end",)):
        if _local(row.tag) != "row":
            continue
        r_attr = row.get("r")
        row_counter = int(r_attr) if r_attr else row_counter + 1
        col_counter = 0
        for c in row:
            if _local(c.tag) != "c":
                continue
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col_counter = _col_index(m.group(1)) if m else col_counter + 1
            value, is_text = _cell_value(c, shared)
            if value is not None:
                yield row_counter, col_counter, value, is_text
        row.clear()


def decode_one(path: str, file_name: str, extension: str, content: bytes | None, exported_at=None):
    """The status row of one export file, then a row per filled sheet row; a failure yields none of these.

    A first pass over the sheet finds headers and errors, a second one emits the cells below a
    header.
    """
    file = dict(path=path, file_name=file_name, exported_at=exported_at)
    status = file | dict(status="ok")
    if extension == "xls":
        yield status | dict(status="unsupported", error="legacy binary .xls workbooks are not decoded")
        return
    data = content or b""
    if not zipfile.is_zipfile(io.BytesIO(data)):
        yield status | dict(status="not_zip", error=(
            "hidden file: rename it to have it read" if content is None else "file is not a zip archive"))
        return
    headers: dict[int, str] = {}
    n_rows = last_row = 0
    try:
        sheet = open_first_sheet(data)
        for r, col, value, _ in sheet_cells(*sheet):
            if r == 1:
                headers[col] = value
            elif r != last_row:
                n_rows += 1
            last_row = r
    except zipfile.BadZipFile as exc:
        yield status | dict(status="not_zip", error=f"bad zip archive: {exc}")
        return
    except Exception as exc:  # any decoding failure marks only this file
        yield status | dict(status="unreadable", error=f"{type(exc).__name__}: {exc}")
        return
    has_verdict = "Correct / Incorrect" in headers.values()
    yield status | dict(n_rows=n_rows, has_verdict=has_verdict)
    filled = ((r, dict(col=col, header=headers[col], value=value, is_text=is_text))
              for r, col, value, is_text in sheet_cells(*sheet) if r > 1 and col in headers)
    for r, cells in groupby(filled, key=lambda cell: cell[0]):
        yield file | dict(row_no=r - 1, has_verdict=has_verdict, cells=sorted((c for _, c in cells), key=lambda c: c["col"]))


def decode_workbooks(status_only: bool):
    """mapInArrow kernel: the status row of every file, and its sheet rows unless ``status_only``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, name, ext, content, exported_at in zip(*(batch.column(c) for c in (
                    "path", "file_name", "extension", "content", "modification_time"))):
                rows = decode_one(path.as_py(), name.as_py(), ext.as_py(), content.as_py(), exported_at.as_py())
                while chunk := list(islice(rows, 1 if status_only else SENT_ROWS)):
                    yield pa.RecordBatch.from_pylist(chunk, schema=DECODED_SCHEMA)
                    if status_only:
                        break
    return decode


# ---------------------------------------------------------------------------
# Numbered question list


def split_question_list(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas kernel: ``n``, ``question`` and ``line`` of each entry of whole text files.

    An entry ends at the empty line before the next number, so a question may hold empty
    lines and other numbers.
    """
    for frame in frames:
        for text in frame["value"]:
            begins: list[tuple[int, int, int]] = []
            for mark in re.finditer(r"(?:\A|(?<=\n\n))(\d+): ", text):
                if not begins or int(mark[1]) == begins[-1][0] + 1:
                    begins.append((int(mark[1]), mark.start(), mark.end()))
            ends = [start - 2 for _, start, _ in begins[1:]] + [len(text) - 2]
            yield pd.DataFrame([(n, text[body:end], text[start:end]) for (n, start, body), end in zip(begins, ends)],
                               columns=["n", "question", "line"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])

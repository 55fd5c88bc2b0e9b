"""Spreadsheet workbooks (XLSX) decoded into rows, one workbook per input row.

Spark has no XLSX reader, so the files are listed with the ``binaryFile`` source and each
task decodes its workbooks with ``mapInArrow``: the first sheet's first row names the
columns and every later row is one record. Parallelism is per file; rows stream out in
Arrow batches. The decoder handles shared and inline strings, skipped (empty) cells,
numeric cells holding exact integers, booleans and date serials.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopwright.session import ship_by_value

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_BATCH_ROWS = 8192


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = workbook.find(f"{_MAIN}sheets")
    first = next(iter(sheets))
    rel_id = first.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no sheet relationship for its first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(io.BytesIO(zf.read("xl/sharedStrings.xml"))):
        if elem.tag == f"{_MAIN}si":
            out.append("".join(t.text or "" for t in elem.iter(f"{_MAIN}t") if not _in_phonetic(elem, t)))
            elem.clear()
    return out


def _in_phonetic(si, t) -> bool:
    for ph in si.iter(f"{_MAIN}rPh"):
        if any(x is t for x in ph.iter(f"{_MAIN}t")):
            return True
    return False


def _cell_value(c, strings: list[str]):
    """(kind, text) of one cell: kind is 'n' for numbers, 's' for text, 'b' for booleans."""
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return "s", "".join(t.text or "" for t in node.iter(f"{_MAIN}t")) if node is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return kind, None
    if kind == "s":
        return "s", strings[int(v.text)]
    if kind in ("str", "e", "d"):
        return "s", v.text
    return kind, v.text


def _convert(kind: str, text: str | None, dtype: T.DataType):
    if text is None:
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        try:
            return int(text)
        except ValueError:
            try:
                value = Decimal(text)
            except InvalidOperation:
                return None
            return int(value) if value == value.to_integral_value() else None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(text)
        except ValueError:
            return None
    if isinstance(dtype, T.BooleanType):
        return text.strip().lower() in ("1", "true")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        if kind == "n":
            stamp = _EXCEL_EPOCH + dt.timedelta(days=float(text))
        else:
            try:
                stamp = dt.datetime.fromisoformat(text)
            except ValueError:
                return None
        return stamp.date() if isinstance(dtype, T.DateType) else stamp
    return text


def decode_workbook(content: bytes, schema: T.StructType) -> Iterator[dict]:
    """Records of the first sheet of one workbook, keyed by the header row's names."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        sheet = _first_sheet_path(zf)
        wanted = {f.name: f.dataType for f in schema.fields}
        header: dict[int, str] | None = None
        with zf.open(sheet) as stream:
            for _, elem in ET.iterparse(stream):
                if elem.tag != f"{_MAIN}row":
                    continue
                cells = {}
                for pos, c in enumerate(elem.iter(f"{_MAIN}c")):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else pos
                    cells[idx] = _cell_value(c, strings)
                elem.clear()
                if header is None:
                    header = {i: v[1] for i, v in cells.items() if v[1] is not None}
                    continue
                record = {name: None for name in wanted}
                for i, (kind, text) in cells.items():
                    name = header.get(i)
                    if name in wanted:
                        record[name] = _convert(kind, text, wanted[name])
                yield record


def _decoder(schema: T.StructType):
    arrow_schema = pa.schema(
        [
            pa.field(
                f.name,
                {
                    "bigint": pa.int64(),
                    "int": pa.int32(),
                    "double": pa.float64(),
                    "string": pa.string(),
                    "boolean": pa.bool_(),
                    "timestamp": pa.timestamp("us", tz="UTC"),
                    "timestamp_ntz": pa.timestamp("us"),
                    "date": pa.date32(),
                }[f.dataType.simpleString()],
            )
            for f in schema.fields
        ]
    )
    names = [f.name for f in schema.fields]

    def flush(buffer):
        return pa.RecordBatch.from_pydict({n: [r[n] for r in buffer] for n in names}, schema=arrow_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[dict] = []
        for batch in batches:
            for content in batch.column("content").to_pylist():
                for record in decode_workbook(content, schema):
                    buffer.append(record)
                    if len(buffer) >= _BATCH_ROWS:
                        yield flush(buffer)
                        buffer = []
        if buffer:
            yield flush(buffer)

    return decode


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path`` (header row names columns).

    Other sheets are ignored. Columns of ``schema`` missing from a workbook are null.
    """
    ship_by_value(sys.modules[__name__])
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("content")
    )
    return files.mapInArrow(_decoder(schema), schema)

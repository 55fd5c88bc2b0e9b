"""Delimited text files with a header row, each read by many tasks.

A line break inside quotes doesn't end a record, so a task that starts in the middle of a file can't
tell by itself where records begin. The number of quotes in all blocks before its own
says whether it starts inside quotes. Each task then cuts its own block into records; only the
pieces of records that cross blocks are shuffled and put together.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.session import ship_by_value

# Declared types of the campaign list: ids and discount as integers, dates as their text.
CAMPAIGNS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("campaign_start_date", T.StringType()),
        T.StructField("campaign_end_date", T.StringType()),
        T.StructField("discount_percent", T.LongType()),
    ]
)
# Where a piece of text stands in its block: a whole record, the end of one begun earlier, or the start of one that goes on.
WHOLE, END, START = 0, 1, 2


def _cut_records(header: str):
    """A function from lines, with their block and whether they hold an odd number of quotes, to records and pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, quoted, held, kind = None, False, [], WHOLE
        titled = False

        def rows(blocks: list, kinds: list, texts: pa.Array | list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(kinds, pa.int32()), pa.array(texts, pa.string())], ["block", "kind", "record"])

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            odd = batch.column(3).to_numpy(zero_copy_only=False)
            firsts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
            for at, end in zip(firsts, [*firsts[1:], len(blocks)], strict=True):
                if blocks[at] != block:
                    if held:
                        yield rows([block], [START if kind == WHOLE else END], ["\n".join(held)])
                    block, held = int(blocks[at]), []
                    quoted, titled = batch.column(1)[at].as_py(), batch.column(2)[at].as_py()
                    kind = END if quoted else WHOLE
                after = (np.cumsum(odd[at:end]) + quoted) % 2 == 1
                before = np.append(quoted, after[:-1])
                quoted = bool(after[-1])
                lines = batch.column(4).slice(at, end - at)
                if titled:
                    if lines[0].as_py().removeprefix("\ufeff").rstrip("\r") != header:
                        raise ValueError("the files have different header rows")
                    titled, lines, before, after = False, lines.slice(1), before[1:], after[1:]
                plain = lines.filter(pa.array(~before & ~after))
                yield rows(np.full(len(plain), block), np.full(len(plain), WHOLE), plain)
                long, joined = np.flatnonzero(before | after), []
                for line, more in zip(lines.take(pa.array(long)).to_pylist(), after[long], strict=True):
                    held.append(line)
                    if not more:
                        joined.append(("\n".join(held), kind))
                        held, kind = [], WHOLE
                yield rows([block] * len(joined), [k for _, k in joined], [t for t, _ in joined])
        if held:
            yield rows([block], [START if kind == WHOLE else END], ["\n".join(held)])

    return cut


def read_records(spark: SparkSession, path: str | Sequence[str]) -> tuple[str, DataFrame]:
    """The header row of the files at ``path``, and the text of every other ``record``."""
    ship_by_value(sys.modules[__name__])
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").first()
    if first is None:
        return "", spark.createDataFrame([], "record string")
    header = first["value"].removeprefix("\ufeff").rstrip("\r")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).select(
        "file", "start", F.xxhash64("file", "start").alias("block"), (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted")
    )
    # One small row for each stretch of a file that a task reads; the join keeps the lines in order.
    placed = lines.join(F.broadcast(blocks), ["file", "start"]).select("block", "quoted", (F.col("start") == 0).alias("top"), (quotes % 2 == 1).alias("odd"), "value")
    cut = placed.mapInArrow(_cut_records(header), "block long, kind int, record string")
    pieces = cut.where(F.col("kind") != WHOLE).join(blocks, "block")
    so_far = Window.partitionBy("file").orderBy("start", "kind")
    chains = pieces.withColumn("chain", F.count(F.when(F.col("kind") == START, 1)).over(so_far)).groupBy("file", "chain")
    whole = chains.agg(F.array_sort(F.collect_list(F.struct("start", "kind", "record"))).alias("pieces")).select(F.array_join("pieces.record", "\n").alias("record"))
    return header, cut.where(F.col("kind") == WHOLE).select("record").union(whole)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    sep: str = ",",
) -> DataFrame:
    """Rows of every data record of the CSV files at ``path``; the first line of each file is the same header.

    Quoted fields may hold separators, quotes (doubled) and line breaks, which stay as they are. An empty field,
    quoted or not, is null. Columns are found by their names in the header; those that it lacks are null.
    With no ``schema`` the types are inferred, which costs an extra pass over the files.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}
    if schema is None:
        schema = spark.read.options(header=True, inferSchema=True, **options).csv(path).schema
    header, records = read_records(spark, path)
    types = {f.name: f.dataType.simpleString() for f in schema}
    names = next(csv.reader([header], delimiter=sep), [])
    fields = ", ".join(f"`{n}` {types.get(n, 'string')}" for n in names)
    end = F.when(F.endswith("record", F.lit("\r")), 1).otherwise(0)
    text = F.substring("record", F.lit(1), F.length("record") - end)
    rows = records.select(text.alias("record")).where("record <> ''")
    if names:
        rows = rows.select(F.from_csv("record", fields, options | {"lineSep": "\n"}).alias("row"))
    found = lambda f: F.col("row").getField(f.name) if f.name in names else F.lit(None).cast(f.dataType)
    return rows.select(*[(F.nullif(found(f), F.lit("")) if isinstance(f.dataType, T.StringType) else found(f)).alias(f.name) for f in schema])

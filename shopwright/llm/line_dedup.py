"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

A line's set is its character shingles. MinHash signatures cut into bands bring lines
together that are likely similar; their sets are compared, and lines with enough in common are
linked. Connected lines form one component, of which
only the first occurrence stays: the one in the document with the smallest id.

Equal lines are one node from the start, so a line on a third of all pages is compared once.
Lines too short for a shingle have no similar ones, only equal ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.listed_keys import possibly_listed
from shopwright.llm.similar_sets import distinct, shared_keys, similar_components
from shopwright.session import shared_dir, store

SHINGLE_CHARS = 5
PERCENT = 80
#: Lines as similar as PERCENT share one of these bands in 99.7 % of all cases, more similar ones nearly always.
#: Long bands keep lines apart that have only common phrases, whose pairs would grow with the square of the corpus.
BANDS, BAND_ROWS = 19, 6
PARTS = BANDS * BAND_ROWS
#: Where a signature takes the values from that a short line lacks: the places to try one after another.
FILLERS = np.stack([np.random.default_rng(5 + i).permutation(PARTS) for i in range(40)])
MIX = np.uint64(0x9E3779B97F4A7C15)


def line_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every line's shingles of five bytes as whole numbers, in one array, and how many each line has."""
    encoded = [line.encode("utf-8", "replace") for line in lines]
    sizes = np.array([len(line) for line in encoded], "i8")
    joined = np.frombuffer(b"".join(encoded), "u1")
    codes = np.zeros(max(len(joined) - SHINGLE_CHARS + 1, 0), "u8")
    for i in range(SHINGLE_CHARS):
        codes = codes << np.uint64(8) | joined[i : i + len(codes)]
    inside = np.ones(len(joined), bool)
    for i in range(1, SHINGLE_CHARS):
        inside[np.cumsum(sizes) - i] = False
    return codes[inside[: len(codes)]], sizes - SHINGLE_CHARS + 1


def signatures(lines: list[str]) -> np.ndarray:
    """The smallest hash in each of PARTS equal parts of all shingles. Lines have at least SHINGLE_CHARS bytes.

    A part without a shingle takes the value of another, found in the same order for all lines.
    """
    codes, sizes = line_shingles(lines)
    mixed = codes * MIX
    mixed = (mixed ^ mixed >> np.uint64(29)) * MIX
    part = ((mixed >> np.uint64(40)) * np.uint64(PARTS) >> np.uint64(24)).astype("i8")
    none = np.uint32(0xFFFFFFFF)
    lowest = np.full(len(lines) * PARTS, none, "u4")
    np.minimum.at(lowest, part + np.repeat(np.arange(len(lines)) * PARTS, sizes), mixed.astype("u4"))
    missing = np.flatnonzero(lowest == none)
    own, line, column = lowest.copy(), missing // PARTS * PARTS, missing % PARTS
    for places in FILLERS:
        found = own[line + places[column]]
        lowest[missing] = found
        left = found == none
        missing, line, column = missing[left], line[left], column[left]
        if not len(missing):
            break
    lowest = lowest.reshape(-1, PARTS)
    if len(missing):
        lowest[missing // PARTS, missing % PARTS] = lowest.min(1)[missing // PARTS]
    return lowest


def band_keys(lines: list[str]) -> list[tuple[np.ndarray, int]]:
    """The keys of each line's bands. The size of its set isn't needed, and given as 0."""
    smallest = signatures(lines).astype("u8").reshape(-1, BANDS, BAND_ROWS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype="u8"), (len(lines), 1))
    for i in range(BAND_ROWS):
        keys = (keys ^ smallest[:, :, i]) * MIX
        keys ^= keys >> np.uint64(31)
    return [(own, 0) for own in keys]


def packed_shingles(lines: list[str]) -> list[bytes]:
    codes, sizes = line_shingles(lines)
    return [distinct(part).tobytes() for part in np.split(codes, np.cumsum(sizes)[:-1])]


def document_key(id_column: str, text_column: str) -> Column:
    """Tells documents apart even where ids are null or repeated."""
    return F.xxhash64(F.col(id_column).cast("string"), F.lit("/"), F.col(text_column))


def lines_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc, doc_id, place, node, line`` of the lines that are not blank; case and outer spaces don't count."""
    split = docs.select(document_key(id_column, text_column).alias("doc"), F.col(id_column).alias("doc_id"), F.posexplode(F.split(text_column, "\n")).alias("place", "line"))
    split = split.withColumn("line", F.lower(F.trim("line"))).where((F.ascii("line") > 32) | F.col("line").rlike(r"[^ \t-\r]"))
    return split.select("doc", "doc_id", "place", F.xxhash64("line").alias("node"), "line")


def similar_lines(lines: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``node, component`` of the lines that are similar to another one; ``lines`` has ``node, line``, and equal lines one node."""
    path = shared_dir(lines.sparkSession, "similar-lines")
    lines = lines.where(F.octet_length("line") >= SHINGLE_CHARS)
    bands = shared_keys(lines.select("node", F.col("line").alias("text")), band_keys)
    shared = store(bands.groupBy("node").agg(F.collect_set("token").alias("groups")), f"{path}/shared")
    keys = shared.select(F.col("node").alias("key"))
    found = possibly_listed(lines.select("node", "line", F.col("node").alias("key")), keys, keys.count())
    texts = store(found.groupBy("node").agg(F.min("line").alias("tokens")), f"{path}/texts")
    return similar_components(shared, texts, percent, packed_shingles)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents without lines that occur before, with ``n_lines`` and ``n_dropped``.

    A line occurs before if it or a similar one is in a document with a smaller id, or
    earlier in the same one; null ids come first. Blank lines stay.
    Null and empty texts stay as they are, with no lines dropped. Rows that repeat both id and
    text count as one document and change alike. Other columns are kept, but for columns
    named ``n_lines`` and ``n_dropped``, which are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    path = shared_dir(docs.sparkSession, "repeated-lines")
    lines = lines_of(docs, id_column, text_column)
    similar = store(similar_lines(lines.select("node", "line"), percent), f"{path}/similar")
    places = lines.select("node", F.struct("doc_id", "doc", "place").alias("at")).join(similar.hint("merge"), "node", "left")
    places = store(places.select(F.coalesce("component", "node").alias("component"), "at"), f"{path}/places")
    # Lines that are unique need no further step.
    repeated = places.groupBy("component").agg(F.min("at").alias("kept"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    dropped = places.join(repeated.hint("merge"), "component").where((F.col("kept.doc") != F.col("at.doc")) | (F.col("kept.place") != F.col("at.place"))).select("at.doc", "at.place")
    by_doc = dropped.groupBy("doc").agg(F.collect_set("place").alias("__dropped"))
    marked = docs.withColumn("__doc", document_key(id_column, text_column)).join(by_doc.withColumnRenamed("doc", "__doc").hint("merge"), "__doc", "left")
    split, gone = F.split(text_column, "\n"), F.coalesce("__dropped", F.array().cast("array<int>"))
    left = F.array_join(F.filter(split, lambda _, i: ~F.array_contains(gone, i)), "\n")
    n_lines = F.when(F.col(text_column).isNull(), F.lit(0)).otherwise(F.size(split)).cast("long")
    text = F.when(F.size(gone) > 0, left).otherwise(F.col(text_column))
    return marked.select(*(text.alias(c) if c == text_column else F.col(c) for c in docs.columns), n_lines.alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"))


def run_drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that repeat earlier ones."""
    return drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

"""Near copies by SimHash fingerprints, found with tables of distances to reference fingerprints.

A document's fingerprint has a bit for each bit that more than half of its shingles' hashes set,
so texts that share most shingles differ in few bits. The distances of every fingerprint to
many references are computed once. If two fingerprints differ in at most ``t`` bits, so do their
distances to any reference, which rules out most pairs before their bits are compared.

Fingerprints meet where they agree in some blocks of their bits: ``t`` different bits leave
all but ``t`` blocks alike, so no near pair is missed. Families of near copies are joined in two
steps. First, every fingerprint is compared with a few hubs of each group that it is in. Then only
groups that still hold several components are compared in full, across components.

All tables grow with the documents, so they are joined by sort-merge joins; a broadcast would
build its table in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.operators.components import connected_components
from shopwright.session import shared_dir

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints that differ in at most this many bits are near copies.
MOST_BITS = 4
#: References of the distance tables; eight distances are packed into each long.
REFERENCES = 16
#: Near fingerprints agree in two of six blocks, together 20 to 22 bits.
BLOCKS = MOST_BITS + 2
HUBS = 3
ROWS_PER_BATCH = 256
#: Shingles hashed at once in very long texts.
STRETCH = 500_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), "i8", len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - size + 1], ends[size - 1 :]
    counts = np.zeros(64, "i8")
    for at in range(0, len(starts), STRETCH):
        spans = zip(starts[at : at + STRETCH].tolist(), ends[at : at + STRETCH].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row, as signed longs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                found = np.array([fingerprint(t) for t in batch.column(1).to_pylist()], "u8").view("i8")
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(read, "doc_id long, fingerprint long")


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def reference_distances(fingerprint: Column) -> list[Column]:
    """The distances to all references, packed as bytes of the columns ``table0``, ``table1`` and so on."""
    distances = [differing_bits(fingerprint, F.xxhash64(F.lit(i))).cast("long") for i in range(REFERENCES)]
    tables = [distances[i : i + 8] for i in range(0, REFERENCES, 8)]
    return [reduce(Column.bitwiseOR, (F.shiftleft(d, 8 * k) for k, d in enumerate(t))).alias(f"table{i}") for i, t in enumerate(tables)]


def near(a: str, b: str) -> Column:
    """Whether the fingerprints of two aliased rows are near: by their distance tables first, then by their bits."""
    at = lambda side, i: F.shiftright(F.col(f"{side}.table{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(255))
    may_be = reduce(Column.__and__, (F.abs(at(a, i) - at(b, i)) <= MOST_BITS for i in range(REFERENCES)))
    return may_be & (differing_bits(F.col(f"{a}.fingerprint"), F.col(f"{b}.fingerprint")) <= MOST_BITS)


def block_keys(fingerprint: Column) -> Column:
    """A key for every choice of blocks that near fingerprints can agree in."""
    edges = np.linspace(0, 64, BLOCKS + 1).round().astype(int).tolist()
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, BLOCKS - MOST_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*(F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row; ``component_id`` is the smallest id reachable over near copies.

    Texts without words, null ones included, have fingerprint 0 and link like any other. Rows of one id count
    as one document, and null ids never name a component unless all its ids are null.
    Repeated rows are all returned; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = shared_dir(spark, "near-copies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    placed = stored(fingerprints(docs, id_column, text_column), "documents")
    once = placed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    known = stored(once.select("fingerprint", "node", *reference_distances(F.col("fingerprint"))), "fingerprints")
    tables = [c for c in known.columns if c.startswith("table")]
    members = known.withColumn("key", F.explode(block_keys(F.col("fingerprint"))))

    hub = lambda i: F.min(F.struct(F.xxhash64("fingerprint", F.lit(i)), "fingerprint", "node", *tables))
    groups = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.array(*map(hub, range(HUBS))).alias("hubs"))
    hubs = stored(groups.where("size > 1").select("key", F.explode(F.array_distinct("hubs")).alias("hub")).select("key", "hub.fingerprint", "hub.node", *(f"hub.{t}" for t in tables)), "hubs")
    links = members.alias("a").join(hubs.alias("b").hint("merge"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node")) & near("a", "b"))
    found = connected_components(links.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))
    labelled = stored(known.join(found.hint("merge"), "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component", "node"), "parts")

    members = labelled.withColumn("key", F.explode(block_keys(F.col("fingerprint"))))
    mixed = stored(members.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key"), "mixed")
    apart = stored(members.join(mixed.hint("merge"), "key", "left_semi"), "apart")
    links = apart.alias("a").join(apart.alias("b").hint("merge"), (F.col("a.key") == F.col("b.key")) & (F.col("a.part") < F.col("b.part")) & near("a", "b"))
    found = connected_components(links.select(F.col("a.part").alias("src"), F.col("b.part").alias("dst")))
    named = stored(labelled.join(found.withColumnRenamed("node", "part").hint("merge"), "part", "left").select("fingerprint", F.coalesce("component", "part").alias("component_id")), "components")
    return placed.join(named.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document, the fingerprint as 16 hexadecimal digits."""
    found = near_copies(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

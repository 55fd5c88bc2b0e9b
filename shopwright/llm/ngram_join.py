"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets overlap by at least ``percent`` of their union;
the result gives each document the smallest id it reaches over links. The join compares
documents with groups of documents, in four steps:

1. *Shared shingles.* Shingles have one order, by their hash. If two sets are similar, the
   first part of each holds a known number of common shingles, so only these first parts are
   dealt out. Sets with too few shingles found elsewhere have no partner and are done.
2. *Groups.* The remaining documents are partitioned into groups of similar ones by their
   smallest shingle, under two hash functions, and linked within each group.
3. *Token-group matrix.* Each group stores the union of its shingles. For two groups, the
   shingles that both hold bound the overlap of their members. Only rare shingles are in the matrix.
4. Only pairs of groups that reach the bound are opened and compared member by member. A
   large group is compared with many small ones at a time. Texts that mostly consist of common
   shingles, such as filled-in forms, are compared with those that share one of their rarest.

Large groups are divided into chunks of bounded size, so no task holds a whole group of
copies, and documents that are linked already are never compared again across groups.
Equal texts are one text throughout. Shingles and texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.listed_keys import possibly_listed
from shopwright.llm.similar_sets import CHUNK_MEMBERS, chunk_of, link_groups, links_by_rarest, links_in_groups, shared_keys
from shopwright.llm.words import shingle_sets
from shopwright.operators.components import connected_components
from shopwright.session import shared_dir, store

SHINGLE_WORDS = 5
PERCENT = 80
ROWS_PER_BATCH = 256
#: A shingle in more texts than this is common. Texts are found without their common shingles
#: unless these are over half of those that similar texts must share.
COMMON = 50
#: Factors of the hash functions that form groups.
GROUPINGS = np.array([1, 0xD6E8FEB86659FD93], "u8")


def least_overlap(size, percent: int):
    """The fewest shingles a set of this size has in common with a similar one."""
    return -(-percent * size // 100)


def shared_at_least(size, percent: int):
    """How many shingles the first parts of two similar sets share, when the smaller has this size."""
    return np.minimum(least_overlap(size, percent), 16 + size // 32)


def shared_first(size: Column, percent: int) -> Column:
    """The same number for a column."""
    return F.least(F.ceil(size * percent / 100), 16 + F.floor(size / 32))


def least_shared(size: Column, percent: int) -> Column:
    """How many shingles of a first part any similar set must share, when it may be the larger one."""
    return shared_first(F.ceil(size * percent / 100), percent)


def first_part(tokens: np.ndarray, percent: int) -> np.ndarray:
    """As many of the set's first shingles as similar sets must have in common with it, and those that may differ."""
    size = len(tokens)
    return tokens[: size - least_overlap(size, percent) + shared_at_least(size, percent)] if size else tokens


def seated_with_hosts(opened: DataFrame, grouped: DataFrame) -> DataFrame:
    """``host, table, group``: which groups are compared together, for pairs ``one, other`` of groups.

    The larger group of a pair is the host. Its guests are dealt out to tables of about
    CHUNK_MEMBERS documents, so a large group is sent once per table, not once per guest.
    """
    members = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    sides = opened.select("one", "other", F.explode(F.array("one", "other")).alias("group")).join(members.hint("merge"), "group")
    sized = F.struct("members", "group")
    pairs = sides.groupBy("one", "other").agg(F.max(sized).alias("host"), F.min(sized).alias("guest"))
    pairs = pairs.select(F.col("host.group").alias("host"), F.col("guest.group").alias("guest"), "guest.members")
    tables = pairs.groupBy("host").agg(F.ceil(F.sum("members") / CHUNK_MEMBERS).cast("int").alias("tables"))
    guests = pairs.join(tables.hint("merge"), "host").select("host", F.pmod(F.xxhash64("guest"), F.col("tables")).cast("int").alias("table"), F.col("guest").alias("group"))
    hosts = tables.select("host", F.explode(F.sequence(F.lit(0), F.col("tables") - 1)).alias("table"), F.col("host").alias("group"))
    return guests.union(hosts)


def packed_sets(texts: list[str]) -> list[bytes]:
    return [tokens.tobytes() for tokens in shingle_sets(texts, SHINGLE_WORDS)]


def links_between_groups(sets: DataFrame, shared: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The links that are missing between groups of linked documents, found by the token-group matrix."""
    spark, path = sets.sparkSession, shared_dir(sets.sparkSession, "similar-groups")

    # Texts of mostly common shingles are compared with each other by the rarest of all their shingles, and
    # all others by the matrix of rare ones.
    common = shared.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > COMMON).select("token", F.lit(True).alias("common"))
    marked = shared.join(common.hint("merge"), "token", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    per_text = marked.groupBy("node", "size").agg(F.sum(F.col("common").cast("int")).alias("n_common"))
    per_text = per_text.select("node", "n_common", (F.col("n_common") * 2 > least_shared(F.col("size"), percent)).alias("mostly"))

    # Linked texts form a group, and so do unlinked ones of mostly common shingles that have been
    # compared in one chunk. Any other text is a group of its own.
    linked = connected_components(links)
    members = linked.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    linked = linked.join(members.hint("merge"), "component").select("node", "component", F.xxhash64("component", chunk_of(F.col("node"), F.col("members"))).alias("linked"))
    keyed = sets.select("node", F.col("groups")[0].alias("key"))
    compared = keyed.join(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).hint("merge"), "key").select("node", F.xxhash64("key", chunk_of(F.col("node"), F.col("members"))).alias("chunk"))
    alone = F.when(F.col("mostly"), F.col("chunk")).otherwise(F.xxhash64("node", F.lit(0)))
    compared.join(per_text.hint("merge"), "node").join(linked.hint("merge"), "node", "left").select(
        "node", "n_common", "mostly", F.coalesce("component", alone).alias("component"), F.coalesce("linked", alone).alias("group")
    ).write.parquet(f"{path}/grouped")
    grouped = spark.read.parquet(f"{path}/grouped")
    marked = marked.join(grouped.hint("merge"), "node")
    matrix = marked.where("NOT common").groupBy("token", "component", "group").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), F.max("n_common").alias("n_common"), F.min("mostly").alias("mostly")
    )

    a, b = matrix.alias("a"), matrix.alias("b")
    same = (F.col("a.token") == F.col("b.token")) & (F.col("a.component") < F.col("b.component"))
    near = (F.col("a.largest") * 100 >= F.col("b.smallest") * percent) & (F.col("b.largest") * 100 >= F.col("a.smallest") * percent)
    meeting = a.join(b.hint("merge"), same & near & ~(F.col("a.mostly") & F.col("b.mostly")))
    overlap = meeting.groupBy(F.col("a.group").alias("one"), F.col("b.group").alias("other")).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.min(F.col("a.smallest") + F.col("b.smallest")).alias("sizes"),
        F.max(F.greatest("a.largest", "b.largest")).alias("largest"),
        F.least(F.max("a.n_common"), F.max("b.n_common")).alias("n_common"),
    )
    # Similar sets have so many shingles in common, less those behind their first parts and the common ones.
    all_in_common = F.ceil(F.col("sizes") * percent / (100 + percent))
    behind = F.ceil(F.col("largest") * percent / 100) - shared_first(F.col("largest"), percent)
    opened = store(overlap.where(F.col("tokens") >= all_in_common - behind - F.col("n_common")).select("one", "other"), f"{path}/opened")
    compared = seated_with_hosts(opened, grouped).join(grouped.select("node", "group").hint("merge"), "group").join(sets.select("node", "tokens").hint("merge"), "node")
    between = store(link_groups(compared, ["host", "table"], percent, packed_sets), f"{path}/between")
    forms = grouped.where("mostly").select("node", "component").join(sets.select("node", "tokens").hint("merge"), "node")
    return between.union(links_by_rarest(forms, percent, packed_sets))


def similar_texts(texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``node, component`` of the texts that link with another one; ``texts`` has ``node, text``, and equal texts one node."""
    path = shared_dir(texts.sparkSession, "similar-texts")

    def first_parts(batch: list[str]) -> list[tuple[np.ndarray, int]]:
        return [(first_part(tokens, percent), len(tokens)) for tokens in shingle_sets(batch, SHINGLE_WORDS)]

    shared = store(shared_keys(texts.select("node", "text"), first_parts), f"{path}/shared")

    # A text whose first part shares too little with all others together has no partner.
    active = shared.groupBy("node", "size").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least_shared(F.col("size"), percent)).select("node")
    active = store(active, f"{path}/active")

    def read_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                sets = shingle_sets(batch.column(1).to_pylist(), SHINGLE_WORDS)
                groups = [[int((s * f).min().view("i8")) ^ i for i, f in enumerate(GROUPINGS)] if len(s) else [] for s in sets]
                columns = [batch.column(0), batch.column(1), pa.array(groups, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "tokens", "groups"])

    keys = active.select(F.col("node").alias("key"))
    wanted = possibly_listed(texts.withColumn("key", F.col("node")), keys, active.count()).join(keys.hint("merge"), "key", "left_semi")
    # Texts take less room than their sets, so these are made anew where texts are compared.
    once = wanted.groupBy("node").agg(F.min("text").alias("tokens"))
    sets = store(once.mapInArrow(read_groups, "node long, tokens string, groups array<long>"), f"{path}/sets")

    links = store(links_in_groups(sets.select("node", F.explode("groups").alias("group")).distinct(), sets.select("node", "tokens"), percent, packed_sets), f"{path}/links")
    more = store(links_between_groups(sets, shared.join(active.hint("merge"), "node", "left_semi"), links, percent), f"{path}/more")
    return connected_components(links.union(more))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    A document with fewer words than a shingle has all of them as its one shingle. Null texts and texts
    without words have no shingles and link with nothing, not even with each other. Null ids
    are never named as a component unless all its ids are null. Repeated rows are all returned.
    """
    text = F.col(text_column).cast("string")
    node = F.when(text.rlike(r"[^ \t-\r]"), F.xxhash64(text))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), node.alias("node"), text.alias("text"))
    reached = similar_texts(rows.where("node IS NOT NULL"), percent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                sizes = [len(s) for s in shingle_sets(batch.column(2).to_pylist(), SHINGLE_WORDS)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], ["doc_id", "node", "n_shingles"])

    path = shared_dir(docs.sparkSession, "similar-documents")
    rows.mapInArrow(count, "doc_id long, node long, n_shingles long").join(reached.hint("merge"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")
    ).write.parquet(path)
    placed = docs.sparkSession.read.parquet(path)
    named = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(named.hint("merge"), "component", "left").select("doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The documents without those that link to one with a smaller id; of repeated ids all rows stay."""
    later = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and the smallest document it reaches over similar ones."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

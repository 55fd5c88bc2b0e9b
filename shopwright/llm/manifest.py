"""A manifest of a dataset as trees of digests, with a proof of inclusion for every record.

Each record is a leaf. The leaves of a source, in order of their ids, form a tree in which up
to ``RUN`` consecutive nodes have one parent; the roots of all sources, in order of the sources, form
another. Every parent is stored as a record of its digest and its children's digests, so two manifests
share the records of equal parts, and a changed record is found by following digests that differ.

Proofs are read from these records alone: requests start at the root and follow the digits of a
leaf's rank, keep the children beside the chosen one at each step, and turn the collected
segments round at the end. Requests for neighbouring leaves travel as one until their ways part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.session import shared_dir

#: Consecutive nodes under one parent.
RUN = 16
RECORD_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(columns: list[Column]) -> Column:
    """The digest of a record: each value with its length in bytes before it, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


class Trees:
    """Trees of digests and their stored records, in a new folder.

    ``leaves`` has ``digest``, the columns that name a tree and those that order its leaves; more columns are kept.
    """

    def __init__(self, leaves: DataFrame, tree: list[str], order: list[str], path: str):
        self.spark, self.path, self.tree = leaves.sparkSession, path, tree
        self.leaves = self.stored(self.ranked(leaves, order), "leaves")
        nodes = self.leaves.select(*tree, "rank", "nodes", "digest")
        self.roots = nodes.where("nodes = 1").select(*tree, "digest", F.lit(0).alias("height"))
        self.height = 0
        while (nodes := nodes.where("nodes > 1")).take(1):
            self.height += 1
            nodes = self.stored(self.parents(nodes), f"records/{self.height}")
            self.roots = self.roots.union(nodes.where("nodes = 1").select(*tree, "digest", F.lit(self.height)))
        self.roots = self.stored(self.roots, "roots")

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")

    def ranked(self, leaves: DataFrame, order: list[str]) -> DataFrame:
        """The leaves with their ``rank`` in their tree, from 0, and its number of leaves as ``nodes``.

        Sorted ranges are numbered by themselves, then moved on by the number of leaves in earlier ranges.
        """
        keys = [*self.tree, *order, "digest"]
        ranges = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
        places = self.stored(ranges.withColumns({"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "sorted")
        whole = Window.partitionBy(*self.tree)
        before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        counts = places.groupBy(*self.tree, "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        moves = counts.select(*self.tree, "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("move"), F.sum("n").over(whole).alias("nodes"))
        return places.join(self.stored(moves, "ranges"), [*self.tree, "range"]).withColumn("rank", F.col("place") + F.col("move")).drop("place", "move", "range")

    def parents(self, nodes: DataFrame) -> DataFrame:
        run = F.expr(f"rank div {RUN}").alias("rank")
        runs = nodes.groupBy(*self.tree, run, F.expr(f"(nodes + {RUN - 1}) div {RUN}").alias("nodes")).agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("run"))
        children = runs.withColumn("children", F.col("run.digest")).drop("run")
        return children.withColumn("digest", digest(F.array_join("children", "")))

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """Every leaf with its ``path``: the digests before and after it at each step, from the root to the leaf's run.

        ``above`` has each tree's name and the ``path`` that leads to its root, if it is part of a larger one.
        """
        start = self.roots.withColumn("path", F.array().cast(PATH)) if above is None else self.roots.join(above, self.tree)
        start = start.withColumn("rank", F.lit(0).cast("long"))
        reached = start.where("height = 0").select(*self.tree, "rank", "path", F.array("digest").alias("children"), F.lit(False).alias("hashed"))
        coming = start.limit(0).drop("height")
        for height in range(self.height, 0, -1):
            here = coming.unionByName(start.where(F.col("height") == height).drop("height"))
            records = self.spark.read.parquet(f"{self.path}/records/{height}").select("digest", "children").dropDuplicates(["digest"])
            opened = here.join(records, "digest")
            if height == 1:
                reached = reached.unionByName(opened.drop("digest").withColumn("hashed", F.lit(True)))
            else:
                chosen = opened.select(*self.tree, "rank", "path", "children", F.posexplode("children").alias("digit", "digest"))
                coming = chosen.select(*self.tree, (F.col("rank") * RUN + F.col("digit")).alias("rank"), self.longer_path().alias("path"), "digest")
        requests = self.leaves.withColumns({"run": F.expr(f"rank div {RUN}"), "digit": F.expr(f"CAST(rank % {RUN} AS INT)")}).drop("rank", "nodes")
        met = requests.join(reached.withColumnRenamed("rank", "run"), [*self.tree, "run"])
        return met.withColumn("path", F.when(F.col("hashed"), self.longer_path()).otherwise(F.col("path"))).drop("run", "digit", "children", "hashed")

    @staticmethod
    def longer_path() -> Column:
        """The path and the digests beside the child at place ``digit``."""
        before = F.array_join(F.slice("children", F.lit(1), F.col("digit")), "")
        after = F.array_join(F.slice("children", F.col("digit") + 2, F.lit(RUN)), "")
        return F.concat("path", F.array(F.struct(before.alias("before"), after.alias("after"))))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path give."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def prove_records(docs: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """``doc_id, leaf, other, subroot, root, path`` for every row of ``docs``: the digests of its source and of all, and the steps from leaf to root.

    If ``docs`` has a column ``other_leaf``, it comes along as ``other``: a digest to try in the leaf's place.
    Null values, null sources and null ids are values of their own, and sort first. Rows of one id are ordered by
    their digests. Columns that are not listed take no part. An empty table gives no rows.
    """
    path = shared_dir(docs.sparkSession, "manifest")
    other = F.col("other_leaf") if "other_leaf" in docs.columns else F.lit(None)
    # A null source is a name like any other in joins.
    source = F.coalesce(F.concat(F.lit("+"), F.col(source_column).cast("string")), F.lit("")).alias("source")
    docs.select(source, F.col(id_column).alias("doc_id"), record_digest([F.col(c) for c in columns]).alias("digest"), other.cast("string").alias("other")).write.parquet(f"{path}/digests")
    records = Trees(docs.sparkSession.read.parquet(f"{path}/digests"), ["source"], ["doc_id"], f"{path}/records")
    sources = Trees(records.roots.select(F.lit("all").alias("dataset"), "source", "digest"), ["dataset"], ["source"], f"{path}/sources")
    root = sources.roots.first()
    found = records.proofs(sources.proofs().select("source", "path")).join(records.roots.select("source", F.col("digest").alias("subroot")), "source")
    return found.select("doc_id", F.col("digest").alias("leaf"), "other", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), F.reverse("path").alias("path"))


def run_prove_records(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof of inclusion, tried on altered texts for a fifth of the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(*RECORD_COLUMNS)
    altered = record_digest([F.translate("text", UPPER, LOWER) if c == "text" else F.col(c) for c in RECORD_COLUMNS])
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = prove_records(docs.withColumn("other_leaf", F.when(chosen, altered)))
    beside = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    shown = found.withColumns({"proof_sha256": digest(F.array_join(beside, "")), "folded_root": folded(F.coalesce("other", "leaf"), F.col("path"))})
    return shown.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

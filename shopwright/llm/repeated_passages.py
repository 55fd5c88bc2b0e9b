"""Removing passages that repeat across documents, by sparse suffix arrays.

Only suffixes at positions chosen by their content are kept: the smallest hash of twelve
words in every stretch of 39. Equal passages choose equal positions, and each passage of 50 words
or more holds one. Such a passage also covers 19 more words on at least one side of the position, so
suffixes are dealt out by these 31 words, on either side.

Where few suffixes share their words, each is compared with all others, and each match is extended
word by word to the left and right. Where many do, every stretch of 50 words around them is hashed, and the
smallest document of each hash is found, so the work grows with their number and not with its square. Passages
of 50 words or more are repeated, and go from every document but the first. Equal texts are one text throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.listed_keys import possibly_listed
from shopwright.llm.similar_sets import shared_keys
from shopwright.llm.words import MIX, hashed, sequence_hashes
from shopwright.session import shared_dir

PASSAGE_WORDS = 50
ROWS_PER_BATCH = 256
WORD = re.compile(rb"[^ \t-\r]+")
ANCHOR_WORDS = 12
#: An anchor is chosen among the positions whose words fit into one passage.
STRETCH = PASSAGE_WORDS - ANCHOR_WORDS + 1
#: Of the other words of a passage, at least half lie on one side of the anchor.
SIDE = (PASSAGE_WORDS - ANCHOR_WORDS) // 2
REACH = PASSAGE_WORDS - ANCHOR_WORDS
#: At most so many suffixes of one key are compared one by one.
FEW = 32


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The words of each text, between ASCII white space, as hashes."""
    split = [text.encode("utf-8", "replace").split() for text in texts]
    return np.split(hashed([word for words in split for word in words]), np.cumsum([len(words) for words in split])[:-1])


def anchors(words: np.ndarray) -> np.ndarray:
    """The positions with the smallest hash in any stretch; of equal ones the last."""
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, "i8")
    grams = sequence_hashes(words, ANCHOR_WORDS)
    stretches = np.lib.stride_tricks.sliding_window_view(grams[::-1], STRETCH)
    return np.unique(len(grams) - 1 - np.arange(len(stretches)) - stretches.argmin(1))


def suffix_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the anchors' words with those after and before them, their positions, and which side they take."""
    at = anchors(words)
    size = ANCHOR_WORDS + SIDE
    if not len(at):
        return np.zeros(0, "u8"), at, at
    long = sequence_hashes(words, size)
    after, before = at[at < len(long)], at[at >= SIDE]
    keys = np.concatenate([long[after], long[before - SIDE] ^ np.uint64(1)])
    return keys, np.concatenate([after, before]), np.repeat([0, 1], [len(after), len(before)])


def surroundings(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words within reach before and after each anchor, nearest first, shortened to 32 bits; 0 beyond the text."""
    padded = np.zeros(len(words) + 2 * REACH, "u4")
    padded[REACH : REACH + len(words)] = (words >> np.uint64(32)).astype("u4") | np.uint32(1)
    steps = np.arange(REACH)
    return np.hstack([padded[at[:, None] + REACH - 1 - steps], padded[at[:, None] + REACH + ANCHOR_WORDS + steps]])


def shared_suffixes(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """``key, node, first_id, at, side, around`` of the suffixes whose keys other texts share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                batch = whole.slice(start, 64)
                ids, nodes, texts, wanted = (c.to_pylist() for c in batch.columns)
                rows: list[list] = [[], [], [], [], [], []]
                for doc_id, node, words, listed in zip(ids, nodes, word_hashes(texts), wanted, strict=True):
                    keys, at, side = suffix_keys(words)
                    keys = keys.astype("i8")
                    own = np.isin(keys, np.array(listed, "i8"))
                    around = surroundings(words, at[own])
                    # The side that the key leaves open comes first, and so decides the order.
                    around = np.where(side[own, None] == 1, np.roll(around, REACH, 1), around)
                    for column, values in zip(rows, (keys[own].tolist(), [node] * own.sum(), [doc_id] * own.sum(), at[own].tolist(), side[own].tolist(), [x.tobytes() for x in around]), strict=True):
                        column.extend(values)
                types = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, types, strict=True)], ["key", "node", "first_id", "at", "side", "around"])

    keys = shared.groupBy("node").agg(F.collect_set("token").alias("wanted"))
    return texts.join(keys, "node").select("first_id", "node", "text", "wanted").mapInArrow(read, "key long, node long, first_id long, at long, side long, around binary")


def run_length(same: np.ndarray) -> np.ndarray:
    """How many leading columns of each row are true."""
    return np.where(same.all(1), same.shape[1], same.argmin(1))


def compare_few(suffixes: DataFrame, keys: DataFrame) -> DataFrame:
    """``node, start, length, later`` of stretches that repeat between suffixes of the same key, of which each has FEW at most.

    ``later`` is 1 if the other text is in a smaller document.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A key may go on in the next batch: the last rows are looked at again.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            key, node, first_id, at, side = (table.column(i).to_numpy() for i in range(5))
            around = np.frombuffer(b"".join(table.column(5).to_pylist()), "u4").reshape(len(key), -1)
            found = [np.zeros((0, 4), "i8")]
            for step in range(1, min(FEW, len(key))):
                a = np.flatnonzero((key[:-step] == key[step:]) & (node[:-step] != node[step:]))
                b = a + step
                same = (around[a] == around[b]) & (around[a] != 0)
                open_, other = run_length(same[:, :REACH]), run_length(same[:, REACH:])
                left, right = np.where(side[a] == 1, [other, open_], [open_, other])
                long = left + right + ANCHOR_WORDS >= PASSAGE_WORDS
                a, b, left, right = a[long], b[long], left[long], right[long]
                for one, other in ((a, b), (b, a)):
                    later = (first_id[other] < first_id[one]) | (first_id[other] == first_id[one]) & (node[other] < node[one])
                    found.append(np.stack([node[one], at[one] - left, left + ANCHOR_WORDS + right, later], 1))
            rows = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(4)], ["node", "start", "length", "later"])
            held = table.slice(max(len(key) - FEW + 1, 0)).to_batches()

    dealt = suffixes.join(keys, "key").select("key", "node", "first_id", "at", "side", "around")
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "node long, start long, length long, later long")


def growing_hashes(words: np.ndarray) -> np.ndarray:
    """For each row, the hashes of its first 0, 1, 2 and more words."""
    out = np.zeros((len(words), words.shape[1] + 1), "u8")
    for i in range(words.shape[1]):
        mixed = (out[:, i] ^ words[:, i] ^ np.uint64(i + 1 << 40)) * MIX
        out[:, i + 1] = mixed ^ mixed >> np.uint64(32)
    return out


def passage_hashes(suffixes: DataFrame) -> DataFrame:
    """``passage, node, first_id, start`` of every stretch of PASSAGE_WORDS that holds all words of a suffix's key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                key, at, side = (batch.column(i).to_numpy() for i in (0, 3, 4))
                around = np.frombuffer(b"".join(batch.column(5).to_pylist()), "u4").reshape(len(key), -1)
                open_, other = growing_hashes(around[:, :SIDE]), growing_hashes(around[:, REACH:])
                # So many words lie on the side that the key leaves open, and the others on the key's own.
                steps = np.arange(SIDE + 1)
                passages = (open_ * MIX ^ other[:, REACH - steps] ^ key.astype("u8")[:, None]) * MIX
                inside = (around[:, 2 * REACH - 1 - steps] != 0) & np.hstack([np.ones((len(key), 1), bool), around[:, :SIDE] != 0])
                row, step = np.nonzero(inside)
                starts = at[row] - np.where(side[row] == 1, REACH - step, step)
                columns = [pa.array(passages[row, step].astype("i8")), *(batch.column(i).take(pa.array(row)) for i in (1, 2)), pa.array(starts)]
                yield pa.RecordBatch.from_arrays(columns, ["passage", "node", "first_id", "start"])

    rows = suffixes.select("key", "node", "first_id", "at", "side", "around")
    return rows.mapInArrow(read, "passage long, node long, first_id long, start long")


def find_among_many(suffixes: DataFrame) -> DataFrame:
    """The same as :func:`compare_few` for suffixes of keys that any number share."""
    passages = passage_hashes(suffixes)
    firsts = passages.groupBy("passage").agg(F.min(F.struct("first_id", "node")).alias("first"), F.min("node").alias("low"), F.max("node").alias("high"))
    held = passages.join(firsts.where("low != high").select("passage", F.col("first.node").alias("first")), "passage")
    # One bit for each start of a repeated stretch.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("start", F.lit(64)).cast("int"))
    later = F.when(F.col("first") != F.col("node"), bit).otherwise(F.lit(0).cast("long"))
    starts = held.groupBy("node", F.floor(F.col("start") / 64).alias("block")).agg(F.bit_or(bit).alias("every"), F.bit_or(later).alias("later"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, block = (batch.column(i).to_numpy() for i in (0, 1))
            parts = []
            for kind in (0, 1):
                bits = np.ascontiguousarray(batch.column(2 + kind).to_numpy()).view("u1").reshape(-1, 8)
                edges = np.diff(np.pad(np.unpackbits(bits, axis=1, bitorder="little").astype("i1"), ((0, 0), (1, 1))), axis=1)
                (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
                parts.append(np.stack([node[row], block[row] * 64 + first, end - first + PASSAGE_WORDS - 1, np.full(len(row), kind)], 1))
            rows = np.concatenate(parts)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(4)], ["node", "start", "length", "later"])

    return starts.mapInArrow(read, "node long, start long, length long, later long")


def repeated_stretches(suffixes: DataFrame) -> DataFrame:
    """``node, start, length, later`` of all stretches that repeat between the suffixes."""
    keys = suffixes.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    many = keys.where(F.col("members") > FEW).select("key")
    few = compare_few(suffixes, keys.where(F.col("members") <= FEW).select("key"))
    # Suffixes of other keys that the filter lets through do no harm: what they find is true.
    return few.union(find_among_many(possibly_listed(suffixes, many, many.count())))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching (start, end) as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the spans and the white space after them."""
    data = text.encode("utf-8", "replace")
    starts = [word.start() for word in WORD.finditer(data)] + [len(data)]
    edges = [0, *(starts[x] for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_repeated, passages, text`` for every row.

    ``passages`` are the stretches of 50 words or more that other documents have too, as
    ``start`` and ``length`` in words, and ``n_repeated`` counts their words. ``text`` has lost those
    that a document with a smaller id holds; null ids come first. Words lie between ASCII white space and
    are compared letter by letter.

    Null texts have no words and stay null. Rows with equal texts repeat each other whole; of rows
    that also share the id, all count as the first.
    """
    spark, path = docs.sparkSession, shared_dir(docs.sparkSession, "repeated-passages")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(F.col(text_column)).alias("node"), F.col(text_column).cast("string").alias("text"))
    texts = rows.where("text IS NOT NULL")

    def keys_of(batch: list[str]) -> list[tuple[np.ndarray, int]]:
        return [(np.unique(suffix_keys(words)[0]), len(words)) for words in word_hashes(batch)]

    shared_keys(texts.select("node", "text"), keys_of).select("node", "token").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    nodes = shared.select(F.col("node").alias("key")).distinct()
    wanted = possibly_listed(texts.withColumn("key", F.col("node")), nodes, nodes.count()).join(nodes, "key", "left_semi")
    once = wanted.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("text").alias("text"))
    shared_suffixes(once, shared).write.parquet(f"{path}/suffixes")
    repeated_stretches(spark.read.parquet(f"{path}/suffixes")).write.parquet(f"{path}/spans")
    spans = spark.read.parquet(f"{path}/spans").groupBy("node").agg(F.collect_set(F.struct("start", "length", "later")).alias("spans"))
    copies = texts.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id")).alias("first")).where("copies > 1")
    found = spans.join(copies, "node", "full")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                n_words, n_repeated, passages, texts = [], [], [], []
                for text, own, copied, first in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True):
                    words = len(text.encode("utf-8", "replace").split()) if text else 0
                    every = [(x["start"], x["start"] + x["length"]) for x in own or []]
                    gone = [(x["start"], x["start"] + x["length"]) for x in own or [] if x["later"]]
                    if copied and words >= PASSAGE_WORDS:
                        every = [(0, words)]
                        gone = gone if first else every
                    every, gone = merged(every), merged(gone)
                    n_words.append(words)
                    n_repeated.append(sum(b - a for a, b in every))
                    passages.append([{"start": a, "length": b - a} for a, b in every])
                    texts.append(without(text, gone) if gone else text)
                span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
                columns = [pa.array(n_words, pa.int64()), pa.array(n_repeated, pa.int64()), pa.array(passages, span), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_repeated", "passages", "text"])

    marked = rows.join(found, "node", "left").select("doc_id", "text", "spans", F.col("copies").isNotNull().alias("copied"), F.coalesce(F.col("first.doc_id").eqNullSafe(F.col("doc_id")), F.lit(True)).alias("is_first"))
    return marked.mapInArrow(cut, "doc_id long, n_words long, n_repeated long, passages array<struct<start: long, length: long>>, text string")


def run_drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the long passages that they share with others, which only the first one keeps."""
    return drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))

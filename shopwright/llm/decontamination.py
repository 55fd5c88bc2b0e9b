"""Finding and removing documents that contain benchmark texts.

Each task turns its documents into a suffix array: the word positions from which a
benchmark text could start, sorted by the words that follow. Every suffix of every
benchmark item is then located in it by binary search, which gives all verbatim matches
with their places and, over neighbouring suffixes, their full length. Only words that occur
in the benchmark matter, so positions followed by other words are not indexed.

One pass over the documents without a shuffle; the benchmark's suffixes go to all tasks. A
benchmark too large for that is searched in parts, with one pass for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.session import shared_dir, store

#: Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z become lower case.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
WINDOW_WORDS = 13
ROWS_PER_SHARD = 512
#: So many words of the benchmark are sent to all tasks at a time, at some 60 bytes a word.
PART_WORDS = 2_000_000
MATCH = "struct<item_id: long, item_start: long, start: long, length: long>"
FOUND = {"n_words": "long", "n_hit": "long", "items": "array<long>", "matches": f"array<{MATCH}>", "__spans": "array<long>"}


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def benchmark_parts(items: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Items as words, in parts of about ``PART_WORDS`` words; an item is never cut."""
    part, held = [], 0
    for item_id, text in items:
        words = words_of(text)
        if part and held + len(words) > PART_WORDS:
            yield part
            part, held = [], 0
        part.append((item_id, words))
        held += len(words)
    yield part


class BenchmarkSuffixes:
    """The different windows of benchmark items as sorted keys, ready to be looked up in a suffix array.

    A key holds the numbers of a window's words; an item shorter than a window is one
    window of its own length. ``owners`` gives the items of each window, and where it first stands in them.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window, self.numbers = window, {}
        keys, owners = [], []
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                keys.append(words[at : at + size] + [0] * (window - size))
                owners.append((item_id, at))
        keys, owners = np.array(keys, ">u4").reshape(-1, window), np.array(owners, "i8").reshape(-1, 2)
        self.first, one, which = np.unique(as_text(keys), return_index=True, return_inverse=True)
        keys = keys[one]
        self.sizes = (keys > 0).sum(1)
        self.last = as_text(np.where(keys > 0, keys, 0xFFFFFFFF).astype(">u4"))
        self.shortest = int(self.sizes.min(initial=window))
        order = np.lexsort((owners[:, 1], owners[:, 0], which))
        which, owners = which[order], owners[order]
        new = np.ones(len(which), bool)
        new[1:] = (which[1:] != which[:-1]) | (owners[1:, 0] != owners[:-1, 0])
        which, self.owned = which[new], owners[new]
        self.starts = np.searchsorted(which, np.arange(len(one) + 1))

    def owners(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all items of the windows: the place in ``windows``, the item and the window's first place in it."""
        counts = self.starts[windows + 1] - self.starts[windows]
        row = np.repeat(np.arange(len(windows)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found = self.owned[self.starts[windows[row]] + within]
        return row, found[:, 0], found[:, 1]

    def matches(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places in ``numbers`` where a window occurs, and which. 0 stands for unknown words and ends of documents."""
        places = np.arange(len(numbers))
        ends = np.append(np.flatnonzero(numbers == 0), len(numbers))
        known = ends[np.searchsorted(ends, places)] - places
        suffixes = places[known >= self.shortest]
        following = suffixes[:, None] + np.arange(self.window)
        keys = np.where(following < (suffixes + known[suffixes])[:, None], numbers[np.minimum(following, len(numbers) - 1)], 0)
        keys = as_text(keys.astype(">u4"))
        order = np.argsort(keys, kind="stable")
        array, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return array[low[window] + within], window


def as_text(keys: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort like the rows."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1] * 4}").ravel()


def longest_matches(place: np.ndarray, item: np.ndarray, item_place: np.ndarray, size: np.ndarray) -> list[dict]:
    """Windows that continue each other in both texts, joined into matches of full length."""
    order = np.lexsort((place, place - item_place, item))
    place, item, item_place, size = (x[order] for x in (place, item, item_place, size))
    new = np.ones(len(place), bool)
    new[1:] = (item[1:] != item[:-1]) | (np.diff(place - item_place) != 0) | (np.diff(place) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    length = place[last] + size[last] - place[first]
    return [dict(zip(("item_id", "item_start", "start", "length"), map(int, x), strict=True)) for x in zip(item[first], item_place[first], place[first], length, strict=True)]


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", window: int = WINDOW_WORDS
) -> DataFrame:
    """The documents with ``n_words, n_hit, items, matches``; columns of these names are replaced.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.
    ``n_hit`` counts the document's words inside any occurrence of a window, ``items`` lists
    the items with occurring windows in order, and ``matches`` holds the longest verbatim
    matches as ``item_id, item_start, start, length`` in words. Of a window that a text repeats, matches
    show the first place.

    Null and empty texts have no words. Items without text, words or id match nothing;
    repeated items and documents are treated one by one, and all rows are returned.
    """
    items = benchmark.select(F.col(item_column).cast("long"), F.col("text").cast("string")).dropna()
    kept = [c for c in docs.columns if c not in FOUND]
    rows = docs.select(*kept, *(F.lit(None).cast(t).alias(name) for name, t in FOUND.items()))
    parts = benchmark_parts(items.toLocalIterator())
    rows = match_part(rows, BenchmarkSuffixes(next(parts), window), text_column)
    for i, part in enumerate(parts):
        before = store(rows, f"{shared_dir(docs.sparkSession, 'benchmark-matches')}/{i}")
        rows = match_part(before, BenchmarkSuffixes(part, window), text_column)
    return rows.drop("__spans")


def match_part(rows: DataFrame, index: BenchmarkSuffixes, text_column: str) -> DataFrame:
    """The rows with the matches of one part of the benchmark added to those in their columns ``FOUND``.

    ``__spans`` holds the start and end of every stretch of hit words, so words that several parts hit count once.
    """
    names = rows.columns
    at, first_found = names.index(text_column), len(names) - len(FOUND)
    match_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "item_start", "start", "length")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_PER_SHARD):
                batch = whole.slice(first, ROWS_PER_SHARD)
                texts = [words_of(text) for text in batch.column(at).to_pylist()]
                own_items, own_matches, spans = ([x or [] for x in batch.column(first_found + i).to_pylist()] for i in (2, 3, 4))
                n_words = np.array([len(words) for words in texts], "i8")
                # Each document is followed by a 0, which no match can cross.
                starts = np.cumsum(n_words + 1) - n_words - 1
                numbers = np.zeros(int(n_words.sum()) + len(texts), "i8")
                for start, words in zip(starts, texts, strict=True):
                    numbers[start : start + len(words)] = np.fromiter(map(index.numbers.get, words, [0] * len(words)), "i8", len(words))
                place, window = index.matches(numbers)
                edges = np.zeros(len(numbers) + 1, "i8")
                np.add.at(edges, place, 1)
                np.add.at(edges, place + index.sizes[window], -1)
                for start, own in zip(starts, spans, strict=True):
                    np.add.at(edges, start + np.array(own[::2], "i8"), 1)
                    np.add.at(edges, start + np.array(own[1::2], "i8"), -1)
                hit = np.cumsum(edges) > 0
                n_hit = np.add.reduceat(hit[:-1], starts, dtype="i8")
                turns = np.flatnonzero(np.diff(hit, prepend=False))
                spans = [own - start for own, start in zip(np.split(turns, np.searchsorted(turns, starts[1:])), starts, strict=True)]
                order = np.lexsort((place, window))
                place, window = place[order], window[order]
                doc = np.searchsorted(starts, place, "right") - 1
                for d in np.unique(doc):
                    different, one = np.unique(window[doc == d], return_index=True)
                    row, item, item_place = index.owners(different)
                    own_items[d] = sorted({*own_items[d], *item.tolist()})
                    own_matches[d] = own_matches[d] + longest_matches(place[doc == d][one][row] - starts[d], item, item_place, index.sizes[different[row]])
                found = [pa.array(n_words), pa.array(n_hit), pa.array(own_items, pa.list_(pa.int64())), pa.array(own_matches, match_type), pa.array(spans, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:first_found], *found], names)

    return rows.mapInArrow(search, rows.schema)


def is_contaminated(hit_share: int = 20):
    """A document counts as contaminated when at least one word in ``hit_share`` is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * hit_share >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth repeats benchmark windows, unchanged."""
    return match_benchmark(docs, benchmark).where(~is_contaminated()).select(*docs.columns)


def run_match_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark texts, from which items, and whether it is contaminated."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = match_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))

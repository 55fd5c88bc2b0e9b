"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts holds how often each byte follows the last four bytes, the last three,
and so on down to none. A byte's probability comes from the longest context in which it was seen; each shorter step is
paid for with the context's escape probability. Branches seen only once are pruned, so contexts are as long as the
language's texts support. The statistics are frozen after training, so a text's exact code length is a
sum of lookups. The language that codes the whole text in the fewest bits wins.

The trees of all languages are stored together, level by level, as sorted arrays of byte sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: About so many texts of each language are learned from.
TRAINING_DOCS = 1000
#: Bytes in the longest context.
DEPTH = 4
#: Longer sequences than two bytes are kept if seen so often.
LEAST_SEEN = 2
UNKNOWN = "und"
ROWS_PER_BATCH = 256
#: Bytes scored at once; longer texts are scored in stretches.
STRETCH = 2_000_000
#: Bits for a byte that no context has seen.
NEW_BYTE = 8.0


def sequences(data: np.ndarray) -> np.ndarray:
    """Each byte after the first DEPTH together with the DEPTH bytes before it, as one number."""
    found = np.zeros(max(len(data) - DEPTH, 0), "u8")
    for i in range(DEPTH + 1):
        found = found << np.uint64(8) | data[i : i + len(found)]
    return found


def last_bytes(found: np.ndarray, count: int) -> np.ndarray:
    return found & np.uint64((1 << 8 * count) - 1)


def places(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted numbers hold the asked ones, and whether they do."""
    at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
    return at, known[at] == asked if len(known) else np.zeros(len(asked), bool)


@dataclass
class Level:
    """Contexts of one length: code lengths of the sequences seen, and of escapes, one column per language."""

    seen: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class LanguageModel:
    """The context trees of some languages, from contexts of no bytes to those of DEPTH bytes."""

    languages: list[str]
    levels: list[Level] = field(default_factory=list)

    def code(self, found: np.ndarray) -> np.ndarray:
        """Bits to code the last byte of each sequence after the bytes before it."""
        bits, left = np.zeros((len(found), len(self.languages)), "f4"), np.arange(len(found))
        for size, level in reversed(list(enumerate(self.levels))):
            at, known = places(level.seen, last_bytes(found[left], size + 1))
            bits[left[known]] += level.bits[at[known]]
            left = left[~known]
            at, known = places(level.contexts, last_bytes(found[left] >> np.uint64(8), size))
            bits[left[known]] += level.escapes[at[known]]
        bits[left] += NEW_BYTE
        return bits

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits to code each text, one column per language."""
        total = np.zeros((len(texts), len(self.languages)))
        held: list[tuple[int, np.ndarray]] = []

        def add() -> None:
            sizes = np.array([len(part) for _, part in held])
            found, where = np.unique(np.concatenate([part for _, part in held]), return_inverse=True)
            sums = np.add.reduceat(self.code(found)[where], np.cumsum(sizes) - sizes, 0, "f8")
            np.add.at(total, [i for i, _ in held], sums)
            held.clear()

        size = 0
        for i, text in enumerate(texts):
            data = np.frombuffer(b" " * DEPTH + text, "u1")
            for start in range(0, len(text), STRETCH):
                held.append((i, sequences(data[start : start + STRETCH + DEPTH])))
                size += len(held[-1][1])
                if size >= STRETCH:
                    add()
                    size = 0
        if held:
            add()
        return total


def grow_trees(languages: list[str], lang: np.ndarray, size: np.ndarray, found: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The model from how often each language has each sequence of ``size`` bytes and one more; ``lang`` numbers the languages."""
    model = LanguageModel(languages)
    below, chance_below = np.zeros(1, "u8"), np.full((1, len(languages)), 2.0**-NEW_BYTE)
    for length in range(DEPTH + 1):
        own = size == length
        seen, where = np.unique(found[own], return_inverse=True)
        if not len(seen):
            break
        times = np.zeros((len(seen), len(languages)))
        times[where, lang[own]] = counts[own]
        contexts, first, group = np.unique(seen >> np.uint64(8), return_index=True, return_inverse=True)
        total, kinds = np.add.reduceat(times, first), np.add.reduceat((times > 0).astype("f8"), first)
        whole = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / whole, 1.0)
        shorter = chance_below[np.searchsorted(below, last_bytes(seen, length))] if length else chance_below
        chance = np.where(times > 0, times / whole[group], escape[group] * shorter)
        model.levels.append(Level(seen, -np.log2(chance).astype("f4"), contexts, -np.log2(escape).astype("f4")))
        below, chance_below = seen, chance
    return model


def as_bytes(text: str) -> bytes:
    """The text as learned and scored: ASCII capitals in lower case."""
    return text.encode("utf-8", "replace").lower()


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", max_docs: int = TRAINING_DOCS, order_column: str = "doc_id") -> LanguageModel:
    """Learn from about ``max_docs`` texts of each language, chosen by a hash of ``order_column``.

    Rows without text or language are left out. Spark sums the counts; what reaches the driver is at most
    one count for each sequence that a language has repeated.
    """
    rows = docs.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
    rows = rows.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"), F.pmod(F.xxhash64(order_column), F.lit(1 << 30)).alias("draw"))
    # One row per language.
    shares = rows.groupBy("lang").agg((F.lit(float(max_docs << 30)) / F.count(F.lit(1))).alias("share"))
    sample = rows.join(F.broadcast(shares), "lang").where("draw < share").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.setdefault(lang, []).append(sequences(np.frombuffer(b" " * DEPTH + as_bytes(text), "u1")))
            for lang, parts in texts.items():
                whole = np.concatenate(parts)
                for size in range(DEPTH + 1):
                    found, times = np.unique(last_bytes(whole, size + 1), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(np.full(len(found), size)), pa.array(found.view("i8")), pa.array(times)], ["lang", "size", "found", "n"])

    counts = sample.mapInArrow(count, "lang string, size long, found long, n long").groupBy("lang", "size", "found").agg(F.sum("n").alias("n"))
    table = counts.where((F.col("size") < 2) | (F.col("n") >= LEAST_SEEN)).toArrow()
    languages = sorted(set(table["lang"].unique().to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    lang = np.array([number[x] for x in table["lang"].to_pylist()], "i8")
    return grow_trees(languages, lang, table["size"].to_numpy(), table["found"].to_numpy().astype("u8"), table["n"].to_numpy())


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row.

    ``score`` is the winner's share of probability, given the code lengths and equally
    likely languages. Texts that are null or have no letter are ``und`` with score 0, as is
    every text when the model knows no language. Equal code lengths go to the first
    language in alphabetical order. Repeated rows are all returned, an empty table gives no
    rows, and other columns, whatever their names, are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(first, ROWS_PER_BATCH)
                texts = batch.column(1).to_pylist()
                lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                known = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
                if known:
                    bits = model.code_lengths([as_bytes(texts[i]) for i in known])
                    best = bits.argmin(1)
                    score[known] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                    for i, b in zip(known, best, strict=True):
                        lang[i] = model.languages[b]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row, from the checksum of its id as text; a null id has none."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def run_predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

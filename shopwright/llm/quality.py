"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. A line's own evidence comes from its characters and
from those of the lines before and after it; the chain adds a preference for neighbouring
lines to agree. Forward and backward messages give the probability that each line is good,
and the document's score is their mean weighted by line length.

The field is fitted on a bounded sample of labelled documents, whose lines carry the
document's label. Scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.language import fold

#: Labelled documents the field is fitted on, at most.
TRAINING_DOCS = 6000
THRESHOLD = 0.3
ROWS_PER_BATCH = 256

#: Kinds of bytes that a line's features count.
KINDS = ["lower", "upper", "digit", "space", "stop", "mark", "pipe"]
KIND_OF_BYTE = np.array(
    [
        KINDS.index(
            "lower" if c >= 128 or chr(c).islower() else "upper" if chr(c).isupper() else "digit" if chr(c).isdigit() else "space" if c <= 32 else "stop" if chr(c) in ".,;:'\"()-?" else "pipe" if chr(c) == "|" else "mark"
        )
        for c in range(256)
    ],
    "u1",
)


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the number of lines of each text.

    A null or empty text is one empty line.
    """
    lines = [(text or "").encode("utf-8", "replace").split(b"\n") for text in texts]
    counts = np.array([len(own) for own in lines])
    flat = [line for own in lines for line in own]
    sizes = np.array([len(line) for line in flat], "i8")
    starts = np.cumsum(sizes + 1) - sizes - 1
    kinds = KIND_OF_BYTE[np.frombuffer(b"\n".join(flat) + b"\n", "u1")]
    of_kind = np.stack([np.add.reduceat(kinds == k, starts, dtype="i8") for k in range(len(KINDS))], 1).astype("f8")
    of_kind[:, KINDS.index("space")] -= 1  # the line break
    share = of_kind / np.maximum(sizes, 1)[:, None]
    words = of_kind[:, KINDS.index("space")] + 1
    seen: list[bool] = []
    echoes: list[float] = []  # share of words that repeat the word before them
    for own in lines:
        before: set[bytes] = set()
        for line in own:
            seen.append(len(line) > 0 and line in before)
            before.add(line)
            split = line.split()
            echoes.append(sum(map(eq, split, split[1:])) / max(len(split), 1))
    own = np.column_stack([share, np.log1p(sizes), np.log1p(sizes / words), of_kind[:, KINDS.index("stop")] / words, of_kind[:, KINDS.index("mark")] / words, np.array(seen, "f8"), echoes, sizes == 0])
    first = np.zeros(len(flat), bool)
    first[np.cumsum(counts) - counts] = True
    last = np.append(first[1:], True)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    return np.column_stack([own, before, after, first, last]), sizes, counts


def passed_on(message: np.ndarray, stay: float) -> np.ndarray:
    """The log-odds that a neighbour with these log-odds lends to a line, for a reward ``stay`` of agreeing."""
    return np.logaddexp(message + stay, 0) - np.logaddexp(message, stay)


def chain_messages(evidence: np.ndarray, counts: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """What each line hears from the lines before and after it, as log-odds of being good."""
    starts = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    starts, lengths = starts[order], counts[order]
    before, after = np.zeros(len(evidence)), np.zeros(len(evidence))
    for step in range(1, int(lengths[0]) if len(lengths) else 0):
        open_ = np.searchsorted(-lengths, -step, "left")  # texts with more than step lines
        at = starts[:open_] + step
        before[at] = passed_on(evidence[at - 1] + before[at - 1], stay)
        at = starts[:open_] + lengths[:open_] - 1 - step
        after[at] = passed_on(evidence[at + 1] + after[at + 1], stay)
    return before, after


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass
class LineField:
    """Weights of the line features and the reward for neighbouring lines that agree."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The length-weighted mean probability of good lines for each text."""
        features, sizes, counts = line_features(texts)
        evidence = self.evidence(features)
        before, after = chain_messages(evidence, counts, self.stay)
        weight = sizes + 1.0
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(probability(evidence + before + after) * weight, starts) / np.add.reduceat(weight, starts)


def fit_line_field(texts: list[str | None], labels: list[int], steps: int = 300, rate: float = 0.05, shrink: float = 1e-3) -> LineField:
    """Fit by gradient ascent on the likelihood of the lines' labels, each document counting alike.

    Without texts of both labels, every line gets the share of good texts (half without any).
    """
    share = (sum(labels) + 1) / (len(labels) + 2)
    features, _, counts = line_features(texts) if texts else line_features([""])
    field = LineField(features.mean(0), features.std(0) + 1e-6, np.zeros(features.shape[1]), float(np.log(share / (1 - share))), 0.0)
    if len(set(labels)) < 2:
        return field
    x = np.clip((features - field.mean) / field.scale, -8, 8)
    y = np.repeat(np.array(labels, "f8"), counts)
    weight = np.repeat(1 / counts, counts) / len(counts)
    linked = np.ones(len(x), bool)
    linked[np.cumsum(counts) - counts] = False
    right = np.flatnonzero(linked)
    theta = np.concatenate([field.weights, [field.bias, field.stay]])
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        evidence = x @ theta[:-2] + theta[-2]
        before, after = chain_messages(evidence, counts, theta[-1])
        error = (y - probability(evidence + before + after)) * weight
        a, b = evidence[right - 1] + before[right - 1], evidence[right] + after[right]
        agree = probability(theta[-1] + np.logaddexp(0, a + b) - np.logaddexp(a, b))
        slope = np.concatenate([error @ x, [error.sum(), ((1 - agree) * weight[right]).sum()]])
        slope -= shrink * theta * np.append(np.ones(len(theta) - 1), 10)
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta += rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return LineField(field.mean, field.scale, theta[:-2], float(theta[-2]), float(theta[-1]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineField:
    """Fit on up to ``max_docs`` documents with a ``quality`` of 0 or 1, chosen by a hash of their ids."""
    usable = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)").distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toPandas()
    rows = rows.sort_values(["doc_id", "quality"], kind="stable")
    return fit_line_field([t if isinstance(t, str) else None for t in rows["text"]], rows["quality"].tolist())


def score_quality(docs: DataFrame, field: LineField, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """The documents with ``score`` (0 to 1, higher is better) and ``predicted``; columns of these names are replaced.

    Null and empty texts are scored as one empty line; repeated rows keep their places.
    """
    kept = docs.select(*(c for c in docs.columns if c not in ("score", "predicted")))
    at = kept.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(first, ROWS_PER_BATCH)
                found = np.clip(field.scores(batch.column(at).to_pylist()), 0, 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array((found >= threshold).astype("i4"))], [*batch.schema.names, "score", "predicted"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{types}, score double, predicted int")


def keep_good(docs: DataFrame, field: LineField, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, unchanged."""
    return score_quality(docs, field, threshold).where("predicted = 1").select(*docs.columns)


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    field = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet").where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return score_quality(docs, field).select("doc_id", held_out.alias("held_out"), "score", "predicted")

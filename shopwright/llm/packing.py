"""Packing documents into training sequences of power-of-two length.

Every document is tokenized and closed with an end token, then cut along the binary
representation of its length: as many pieces of the maximum length as fit, then one piece
for each remaining binary digit, longest first. A piece is a sequence of its own, so no
sequence crosses documents and none needs padding; training batches are drawn from one
length bucket at a time, as each length is stored in a folder of its own.

The work is one pass over the documents without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopwright.session import shared_dir

#: How the vocabulary's training split text into pieces before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two letters always starts a new piece, so long texts may be cut there.
SAFE_CUT = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")
CUT_CHARS = 1_000_000
#: The fast encoder can't take longer runs of white space.
LONG_BLANK = re.compile(r"\s{20000}")
ROWS_PER_BATCH = 256
END_TOKEN = 0


class Encoder:
    """Token ids as the tokenizer of a folder's 50k byte-level vocabulary gives them, from its much faster rank file."""

    def __init__(self, folder: str):
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {token.content: number for number, token in self.whole.get_added_tokens_decoder().items()}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={t: r for t, r in ranks.items() if t.decode("utf-8", "replace") not in special}, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")


def stretches(text: str) -> Iterator[str]:
    """The text in stretches of about a million characters that tokenize independently."""
    start = 0
    while len(text) - start > CUT_CHARS and (cut := SAFE_CUT.search(text, start + CUT_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(encoder: Encoder, text: str | None) -> np.ndarray:
    """The ids of a text and the end token; a null text counts as empty."""
    ids = [np.array(encoder.encode(part), "<u4") for part in stretches(text or "")]
    return np.concatenate([*ids, np.array([END_TOKEN], "<u4")])


def binary_lengths(total: int, max_tokens: int) -> list[int]:
    """``total`` as a sum of powers of two up to ``max_tokens``, in descending order."""
    rest = total % max_tokens
    return [max_tokens] * (total // max_tokens) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = 1024,
) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``, stored by length in the shared folder.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, ``start`` counts
    the document's ids before the sequence and ``doc_tokens`` all its ids with the end
    token. ``length`` is a power of two up to ``max_tokens`` (itself a power of two) and
    ``offset`` is always 0.

    A null or empty text gives the end token alone. Repeated rows and null ids are packed
    like any other row; an empty table gives no rows; further columns are not read.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(first, ROWS_PER_BATCH)
                row, start, length, total, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    tokens, at = token_ids(encoder, text), 0
                    for size in binary_lengths(len(tokens), max_tokens):
                        row.append(i)
                        start.append(at)
                        length.append(size)
                        total.append(len(tokens))
                        ids.append(tokens[at : at + size].tobytes())
                        at += size
                columns = [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, total)), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pieces = rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")
    path = shared_dir(docs.sparkSession, "sequences")
    write_buckets(pieces.withColumn("sequence_id", F.monotonically_increasing_id()), path)
    stored = docs.sparkSession.read.schema("doc_id long, start long, doc_tokens long, ids binary, sequence_id long, length long").parquet(path)
    return stored.select("doc_id", "start", "length", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"), "ids")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("length").parquet(path)


def default_tokenizer() -> str:
    """The folder of vocabularies that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of up to 1024 tokens, with a checksum of each sequence's ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""From raw documents to training sequences, in five stages.

Each stage takes the documents that its predecessor kept, as a table of Parquet files in the
shared folder, so a stage that fails can be run again from there. The last one returns
training sequences instead of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.llm.decontamination import remove_contaminated
from shopwright.llm.line_dedup import drop_repeated_lines
from shopwright.llm.ngram_join import keep_one_of_similar
from shopwright.llm.packing import default_tokenizer, pack_documents
from shopwright.llm.quality import fit_quality, keep_good
from shopwright.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, as learned from the labelled ones among them."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; documents that lose their whole text go."""
    left = drop_repeated_lines(docs).where("n_dropped = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    return left.select(*docs.columns)


def keep_one_document_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_similar(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat texts of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_lines_seen_before),
    ("n-gram Jaccard join", keep_one_document_of_each_group),
    ("benchmark decontamination", remove_benchmark_texts),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    path = shared_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

"""Corpus preparation from raw documents to tokens.

Language identification drops what is in no known language, repeated lines and
near-duplicate documents go, then documents with benchmark passages, and the rest is
encoded. Each stage's result is written below the shared folder and read by the next.
A document without an id gets one made from its text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.contamination import benchmark_matches
from supplyscope.llm.language import fit, identify
from supplyscope.llm.lines import drop_repeated_lines
from supplyscope.llm.pieces import encode_documents
from supplyscope.llm.simhash import near_duplicates
from supplyscope.session import output_path


def with_ids(docs: DataFrame) -> DataFrame:
    """Documents with a hash of their text for a missing id, of 2**62 or more, so that documents with an own id come first."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the model, learnt from their labels, does not reject."""
    return identify(docs, fit(docs.select("doc_id", "text", "lang"))).filter("not rejected").select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has, ``n_chars`` counted anew."""
    return drop_repeated_lines(with_ids(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if it was loaded repeatedly."""
    docs = with_ids(docs)
    first = near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    docs = with_ids(docs)
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the remaining documents."""
    return encode_documents(docs.select("doc_id", "text")).drop("text")


STAGES = [
    ("language identification", known_language),
    ("line dedup", unrepeated_lines),
    ("near-duplicate documents", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

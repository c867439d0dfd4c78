"""The whole preparation of a corpus: from raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` writes every stage's result to
the shared folder before the next begins, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm import jobs
from sharelens.llm.decontaminate import find_leaks
from sharelens.llm.line_dedup import drop_repeated_lines
from sharelens.llm.near_dedup import near_duplicates
from sharelens.llm.packing import pack_examples
from sharelens.llm.storage import stored
from sharelens.llm.tokens import tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules do not take for junk."""
    scored = jobs.quality_model(spark, folder).score(docs, name="quality_score")
    return scored.where(F.col("quality_score") >= jobs.QUALITY_BAR).select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; those of which nothing is left go."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and all documents without an id, which are not compared."""
    named = docs.where("doc_id is not null")
    kept = named.join(near_duplicates(named).where("kept").select("doc_id"), "doc_id", "left_semi")
    return kept.union(docs.where("doc_id is null"))


def keep_benchmarks_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that copy no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all that is left, in training sequences of at most 2048."""
    return pack_examples(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", keep_first_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", keep_benchmarks_out),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

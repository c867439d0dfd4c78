"""One function per corpus job: (spark, folder of tables) to the job's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm import decontaminate, fingerprints, line_dedup, near_dedup, packing, quality, repeats, suffix_dedup, token_counts, token_store
from sharelens.llm.tokens import tokenizer_file
from sharelens.session import new_run_dir

#: Documents that score less are taken for junk.
QUALITY_BAR = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and read them back: place, length and checksum of each one's ids."""
    store = new_run_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), store)
    return token_store.read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    docs = documents(spark, folder).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens dealt out to training sequences of at most 2048."""
    pieces = packing.pack_examples(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> Column:
    """Documents whose labels no model learns from: a fifth, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.RuleModel:
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return quality.learn_rules(documents(spark, folder), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by rules learnt from the labels that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text", held_out().alias("held_out"))
    return quality_model(spark, folder).score(docs).drop("text") \
        .withColumn("predicted", (F.col("score") >= QUALITY_BAR).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, on four-word shingles, and which one to keep."""
    return near_dedup.near_duplicates(documents(spark, folder), size=4)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more that an earlier one holds."""
    return repeats.remove_repeats(documents(spark, folder)) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that copy benchmark items, literally or edited, with the passage and its score."""
    return decontaminate.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited copy and of the next document."""
    return fingerprints.compare_edits(documents(spark, folder))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat an earlier line, but for one character, or one word of a long line, at most."""
    return line_dedup.repeated_lines(documents(spark, folder))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without stretches of 50 bytes or more that an earlier one holds."""
    return suffix_dedup.remove_repeated_bytes(documents(spark, folder)) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

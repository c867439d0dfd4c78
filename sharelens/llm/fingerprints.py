"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash in Spark's own functions: hashes of word shingles are dealt to
bins once, and the smallest of a bin is its value.  An empty bin takes the value of a
full one that it picks at random, alike for all texts (optimal densification).  Eight
low-order bits of each value are kept, and chance agreement is taken off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.expressions import let
from sharelens.llm.rows import id_range

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
CHANCE = 1 / 256


def bin_of(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; of all words together where there are fewer, none without words."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), "")
    return let(words, lambda w: F.when(F.size(w) >= WORDS, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)])))
        .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<long>")))


def fingerprint(text: Column) -> Column:
    """Two hexadecimal digits per bin; an empty string for a text without words."""
    def fill(least: Column, bins: Column) -> Column:
        def value(bin: Column) -> Column:
            borrowed = let(F.transform(bins, lambda b: F.xxhash64(b, bin)), lambda order: F.get(least, F.array_position(order, F.array_min(order)).cast("int") - 1))
            own = F.array_position(bins, bin).cast("int")
            return F.right(F.hex(F.when(own > 0, F.get(least, own - 1)).otherwise(borrowed).bitwiseOR(F.lit(256))), F.lit(2))

        return F.array_join(F.transform(F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")), value), "")

    least = let(F.sort_array(shingle_hashes(F.coalesce(text, F.lit("")))),
                lambda s: F.filter(s, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(s, i - 1)))))
    return let(least, lambda x: F.when(F.size(x) == 0, "").otherwise(F.lower(let(F.transform(x, bin_of), lambda bins: fill(x, bins)))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1; texts without words are alike only among themselves."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2))))
    corrected = (same / BINS - CHANCE) / (1 - CHANCE)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(corrected, F.lit(0.0)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document of the next larger doc_id; the last one's next is the first.

    Documents are windowed in ranges of doc_id.  Each range also gets a copy of the
    first document after it.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.withColumn("range", id_range(docs, "doc_id", ranges))
    heads = placed.groupBy("range").agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()  # one row per range
    if not heads:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    before = {heads[i].doc_id: heads[i - 1].range for i in range(len(heads))}
    places = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    copies = docs.where(F.col("doc_id").isin(list(before))).withColumn("range", places[F.col("doc_id")])
    order = Window.partitionBy("range").orderBy("copy", "doc_id")
    return placed.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True))) \
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not copy").drop("range", "copy")


def compare_edits(docs: DataFrame, text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last quarter is taken from the next text's start.

    Null texts count as empty.  doc_id must be a unique integer.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole.alias("text"), fingerprint(whole).alias("fingerprint"))
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    return with_next(docs, ["text", "fingerprint"]) \
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")) \
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint")) \
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))

"""Find the links inside large groups of similar texts without comparing all pairs.

Each text is described by how it differs from its group: the shingles that only it has
against those of most texts, and the ones it lacks.  Two texts are as far apart as their
differences, less what these have in common.  So every text either links to the one
closest to the group's typical set, or needs a partner with a number of the same
differences.  Those partners meet on their rarest common difference.  Nothing is lost:
the typical set only decides how much work is saved.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.session import materialize


def differences(texts: DataFrame, share: Fraction) -> DataFrame:
    """Differences of each text from the shingles that over half of its group have, and their ``excess``.

    With a likeness of p/q, two texts are linked if the sum of their excesses is at most
    2 (p + q) times the number of differences they have in common.
    """
    p, q = share.numerator, share.denominator
    members = texts.groupBy("family").agg(F.count("*").alias("members"))
    typical = texts.select("family", F.explode("hashes").alias("hash")).groupBy("family", "hash").agg(F.count("*").alias("n")) \
        .join(members, "family").where(F.col("n") * 2 > F.col("members")).groupBy("family").agg(F.collect_list("hash").alias("typical"))
    known = F.coalesce("typical", F.array().cast("array<long>"))
    return texts.join(typical, "family", "left").select(
        "family", "doc_id", "component", F.size("hashes").alias("n"),
        F.concat(F.array_except("hashes", known), F.array_except(known, "hashes")).alias("apart")) \
        .withColumn("excess", F.size("apart").cast("long") * (p + q) - F.col("n") * (q - p)).drop("n")


def candidate_links(texts: DataFrame, share: Fraction) -> DataFrame:
    """Pairs a, b that join all linked texts of a family which lie in different components.

    ``texts`` has family, doc_id, component and the distinct shingle hashes of each text.
    """
    weight = 2 * (share.numerator + share.denominator)
    apart = materialize(differences(texts, share))
    hubs = apart.groupBy("family").agg(F.min(F.struct("excess", "doc_id", "component")).alias("hub"))
    apart = apart.join(hubs, "family").withColumn("loose", F.col("excess") + F.col("hub.excess") > 0)
    to_hub = apart.where(~F.col("loose") & (F.col("component") != F.col("hub.component"))) \
        .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))

    # All other links have a loose end.  ``partner`` is the least excess at the other one.
    loosest = apart.where("loose").groupBy("family").agg(F.min("excess").alias("least_loose"))
    able = apart.join(loosest, "family").withColumn("partner", F.when(F.col("loose"), F.col("hub.excess")).otherwise(F.col("least_loose"))) \
        .where(F.size("apart") * weight >= F.col("excess") + F.col("partner"))
    able = able.select("family", "doc_id", "component", "excess", "loose", "partner", "apart")
    # Rows per difference carry two numbers only; what else is known of a text is joined back once it has its few places.
    each = able.select("doc_id", F.explode("apart").alias("difference"), "family").select("doc_id", F.xxhash64("family", "difference").alias("difference"))
    shared = each.groupBy("difference").agg(F.count("*").alias("n")).where("n > 1")
    ranked = each.join(shared, "difference").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "difference"))).alias("ranked"))
    # At the rarest difference of a pair, both texts still have enough of them left to be linked.
    places = able.drop("apart").join(ranked, "doc_id").withColumn("all", F.size("ranked")) \
        .where(F.col("all") * weight >= F.col("excess") + F.col("partner")) \
        .select("*", F.posexplode("ranked").alias("place", "at")) \
        .select("doc_id", "component", "excess", "loose", "partner", F.col("at.difference").alias("difference"),
                ((F.col("all") - F.col("place")) * weight - F.col("excess")).alias("room")) \
        .where("room >= partner").drop("partner")
    places = materialize(places)
    loose = places.where("loose")
    others = places.join(loose.groupBy("difference").agg(F.min("excess").alias("least")), "difference").where("room >= least").drop("least")
    loose = loose.join(others.groupBy("difference").agg(F.min("excess").alias("least")), "difference").where("room >= least")
    x, y = loose.alias("x"), others.alias("y")
    met = x.join(y, (F.col("x.difference") == F.col("y.difference"))
                 & (F.col("x.component") != F.col("y.component"))
                 & (F.col("x.room") >= F.col("y.excess")) & (F.col("y.room") >= F.col("x.excess"))) \
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    return to_hub.union(met).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

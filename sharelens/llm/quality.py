"""Text quality scored by a sparse set of rules over text statistics.

Shallow trees are grown on labelled texts; each path from root to leaf is a rule, a
conjunction of bounds on statistics.  A lasso logistic regression weighs the rules
and drops most.  What remains is a Spark column, so scoring runs no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.expressions import let
from sharelens.session import materialize

CAPITALS = "[A-ZÀ-ÖØ-Þ]"
MARKS = r"[!-+/:-@\[-`{-~]"
STATISTICS = ["length", "capitals", "marks", "word_length", "distinct_words", "distinct_words_per_root"]
SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.M)

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: str) -> Column:
    """The values of STATISTICS for a whole text, in an array; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    length = F.greatest(F.length(whole), F.lit(1))

    def share(kind: str) -> Column:
        return F.regexp_count(whole, F.lit(kind)) / length

    def with_words(sizes: Column) -> Column:
        return F.array(F.length(whole).cast("double"), share(CAPITALS), share(MARKS),
                       length / sizes["all"], sizes["distinct"] / sizes["all"], sizes["distinct"] / F.sqrt(sizes["all"]))

    return let(let(F.split(whole, " "), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct"))), with_words)


@dataclass(frozen=True)
class RuleModel:
    """Log-odds are ``bias`` plus the weights of all rules that hold."""

    bias: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """Add the probability of good quality, from the text alone."""
        def weigh(stats: Column) -> Column:
            odds = F.lit(self.bias)
            for rule, weight in self.rules:
                odds = odds + F.when(holds(rule, stats), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-odds))

        return docs.withColumn(name, let(text_statistics(text), weigh))


def holds(rule: Rule, stats: Column) -> Column:
    test = F.lit(True)
    for name, sign, bound in rule:
        value = stats[STATISTICS.index(name)]
        test = test & (value <= bound if sign == "<=" else value > bound)
    return test


def tree_paths(description: str) -> list[Rule]:
    """Every path of a described forest, down to each depth, once."""
    paths, above = {}, []
    for indent, feature, sign, bound in SPLIT.findall(description):
        above = [(depth, test) for depth, test in above if depth < len(indent)]
        above.append((len(indent), (STATISTICS[int(feature)], sign, float(bound))))
        paths[tuple(sorted(test for _, test in above))] = None
    return list(paths)


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                sample: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit on at most ``sample`` labelled documents, those whose doc_id hashes lowest.

    Rows without a label or a document are ignored.  With labels of one class only,
    or none, every text scores the share of good labels (0.5 without any).
    """
    chosen = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "label").limit(sample)  # small enough to broadcast
    known = materialize(docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").select("label", text_statistics(text).alias("values")))
    seen = known.agg(F.count("label").alias("n"), F.sum("label").alias("good")).first()
    if not seen.n or seen.good in (0, seen.n):
        share = min(max((seen.good or 0) / seen.n, 0.001), 0.999) if seen.n else 0.5
        return RuleModel(math.log(share / (1 - share)))
    rows = known.select("label", array_to_vector("values").alias("stats"))
    forest = RandomForestClassifier(featuresCol="stats", numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    rules = tree_paths(forest.toDebugString)
    held = known.select("label", array_to_vector(F.array(*[holds(r, F.col("values")).cast("double") for r in rules])).alias("rules"))
    fit = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=60,
                             standardization=False).fit(held)
    kept = tuple((r, float(w)) for r, w in zip(rules, fit.coefficients) if w)
    return RuleModel(float(fit.intercept), kept)

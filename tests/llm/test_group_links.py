"""Links inside groups of similar texts, against a comparison of all pairs."""

import random
from fractions import Fraction

import pytest

from sharelens.llm.group_links import candidate_links


def groups_of(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("share", [Fraction(4, 5), Fraction(1, 2)])
def test_no_group_is_torn(spark, share):
    rng = random.Random(8)
    sets = []
    for family in range(3):
        base = range(family * 1000, family * 1000 + 60)
        for _ in range(50):
            kept = set(base[:rng.choice([60, 60, 45, 30])]) - set(rng.sample(base, rng.randrange(0, 12)))
            sets.append(kept | {family * 1000 + 100 + rng.randrange(20) for _ in range(rng.randrange(0, 12))})
    linked = {(a, b) for b in range(len(sets)) for a in range(b)
              if a // 50 == b // 50 and len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])}
    rows = [(i // 50, i, i, sorted(s)) for i, s in enumerate(sets)]
    texts = spark.createDataFrame(rows, "family long, doc_id long, component long, hashes array<long>")
    found = {(r.a, r.b) for r in candidate_links(texts, share).collect()}
    assert linked and groups_of(len(sets), found & linked) == groups_of(len(sets), linked)
    assert len(found) < 3 * 50 * 49 / 2


def test_no_texts(spark):
    none = spark.createDataFrame([], "family long, doc_id long, component long, hashes array<long>")
    assert candidate_links(none, Fraction(4, 5)).count() == 0

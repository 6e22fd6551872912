"""Exact neighbours and budgets, against plain arithmetic."""

import itertools
import random

import numpy as np
import pytest

from tickweave.llm.nearest_vectors import nearest_vectors
from tickweave.llm.source_mixing import mix_sources

VECTORS = "vec_id long, embedding array<float>"


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(300, 24)).astype(np.float32)
    rows[100:140] = rows[20]  # many equal scores
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [float("inf")] * 24)]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, VECTORS)
    found = {}
    for r in nearest_vectors(table, "vec_id % 20 = 0").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = rows.astype(float)
    assert sorted(found) == list(range(0, 300, 20))
    for query, got in found.items():
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(300), -scores))[:20]
        assert [(rank, i) for rank, i, _ in sorted(got)] == list(enumerate(best.tolist(), 1))
        assert [s for _, _, s in sorted(got)] == pytest.approx(scores[best].tolist(), rel=1e-12)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [1.0])], VECTORS)
    assert [tuple(r) for r in nearest_vectors(few, "vec_id = 0").collect()] == [(0, 1, 1, 5.0)]
    assert nearest_vectors(few.limit(0), "vec_id = 0").collect() == []


def corpus(spark, sizes):
    """Documents of ten words: `sizes` counts them by domain, language and source."""
    rows = [(i, "w " * 10, *leaf) for i, leaf in enumerate(leaf for leaf, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")


def taken(mixed):
    return {(r["domain"], r["lang"], r["source"]): r["n"] for r in mixed.groupBy("domain", "lang", "source").agg({"copies": "sum"}).withColumnRenamed("sum(copies)", "n").collect()}


LEVELS = ["domain", "lang", "source"]


def test_shortage_goes_to_siblings_first(spark):
    docs = corpus(spark, {("a", "en", "s"): 10, ("a", "en", "t"): 200, ("a", "de", "u"): 200, ("b", "en", "v"): 190})
    # Half of 600 documents: 150 for each domain, 75 for each language of a; s has 10, so t gets 65.
    found = taken(mix_sources(docs, LEVELS, budget_share=0.5, max_epochs=1))
    assert found == {("a", "en", "s"): 10, ("a", "en", "t"): 65, ("a", "de", "u"): 75, ("b", "en", "v"): 150}


def test_weights_epochs_and_exclusion(spark):
    docs = corpus(spark, {("a", "en", "s"): 10, ("b", "en", "t"): 80, ("c", "en", "u"): 10})
    mixed = mix_sources(docs, LEVELS, {("a",): 1.0, ("b",): 3.0, ("c",): 0.0}, max_epochs=3)
    assert taken(mixed) == {("a", "en", "s"): 25, ("b", "en", "t"): 75}
    assert {r["copies"] for r in mixed.filter("domain = 'a'").collect()} == {2, 3}


def plain_budgets(sizes, weights, budget, epochs, other, prefix=()):
    """Tokens by leaf: give each child its share until it is full, then share what is left among the others."""
    if len(prefix) == 3:
        return {prefix: budget}
    room = {}
    for leaf, n in sizes.items():
        if leaf[: len(prefix)] == prefix and all(weights.get(leaf[:i], other) > 0 for i in (1, 2, 3)):
            child = leaf[: len(prefix) + 1]
            room[child] = room.get(child, 0) + n * 10 * epochs
    given = dict.fromkeys(room, 0.0)
    while budget > 1e-6 and (waiting := [c for c in room if room[c] - given[c] > 1e-6]):
        total = sum(weights.get(c, other) for c in waiting)
        step = min(budget / total, *((room[c] - given[c]) / weights.get(c, other) for c in waiting), budget / total)
        for c in waiting:
            given[c] += step * weights.get(c, other)
        budget -= step * total
    return {leaf: b for c, amount in given.items() for leaf, b in plain_budgets(sizes, weights, amount, epochs, other, c).items()}


@pytest.mark.parametrize("seed", range(6))
def test_budgets_equal_plain_sharing(spark, seed):
    """Random trees, with weights of 0 on every level."""
    draw = random.Random(seed)
    sizes = {leaf: draw.choice([1, 5, 40, 90]) for leaf in itertools.product("ab", ("en", "de", "fr"), "stu") if draw.random() < 0.8}
    nodes = sorted({leaf[:i] for leaf in sizes for i in (1, 2, 3)})
    weights = {node: draw.choice([0.0, 0.5, 1.0, 3.0]) for node in draw.sample(nodes, len(nodes) // 2)} | {("a",): 2.0}
    epochs, share = draw.choice([1, 3]), draw.choice([0.4, 1.0])
    expected = plain_budgets(sizes, weights, share * 10 * sum(sizes.values()), epochs, 0.5)
    found = taken(mix_sources(corpus(spark, sizes), LEVELS, weights, share, epochs, other_weight=0.5))
    for leaf in sizes:
        assert expected.get(leaf, 0) - 10.5 < 10 * found.get(leaf, 0) <= expected.get(leaf, 0) + 0.5, leaf


def test_order_is_seeded(spark):
    docs = corpus(spark, {("a", "en", "s"): 100})

    def ids(seed):
        return {r["doc_id"] for r in mix_sources(docs, LEVELS, budget_share=0.4, seed=seed).collect()}

    assert ids(1) == ids(1) and ids(1) != ids(2) and len(ids(1)) == 40


def test_missing_values_and_empty_table(spark):
    rows = [(1, None, None, None, None), (2, "a b c", None, "en", "s"), (3, "", "a", None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string").withColumn("copies", 7 * mix_literal())
    assert [(r["doc_id"], r["copies"]) for r in mix_sources(docs, LEVELS).collect()] == [(2, 1)]
    assert mix_sources(docs.limit(0), LEVELS).collect() == []


def mix_literal():
    from pyspark.sql import functions as F

    return F.lit(1)

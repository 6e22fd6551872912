"""Mixing sources to target weights by hierarchical budgeting.

The levels (say domain, language, source) form a tree.  A token budget flows
from the root to the leaves in proportion to the children's weights.  A child
that cannot use its share, even when its documents repeat up to `max_epochs`
times, keeps what it can use, and its siblings share the rest by weight; only
what a whole family cannot use has already gone to its parent's siblings.
Every leaf then takes whole passes over its documents and a token prefix of one
more pass in seeded order.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.common import stage

#: Pattern of a token: what stands between ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"
#: The hash range of a leaf's order is cut in 2 ** BITS slices; only the slice
#: in which the prefix ends is sorted.
BITS = 12


def leaf_path(levels: list[str]) -> Column:
    """The leaf of a row as an array; a missing value is a branch `unknown`."""
    return F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in levels])


def order_keys(epoch: Column, seed: int) -> list[Column]:
    """Seeded order of the documents in one epoch."""
    return [F.xxhash64("doc_id", epoch, F.lit(seed)), F.xxhash64("doc_id", F.lit(seed + 1))]


def share_budget(nodes: DataFrame, budget: Column) -> DataFrame:
    """Water-filling: `granted` to each child of each parent.

    Children run out in the order of capacity over weight.  The level at which
    the budget is spent is the highest of (budget - capacity of the children
    before) / (weight of this one and those after).
    """
    family = Window.partitionBy("parent")
    before = family.orderBy(F.col("capacity") / F.col("weight"), "path").rowsBetween(Window.unboundedPreceding, -1)
    used, passed = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("capacity", "weight"))
    level = (budget - used) / F.greatest(F.sum("weight").over(family) - passed, F.col("weight"))
    levels = nodes.withColumn("level", level)
    return levels.withColumn("granted", F.least("capacity", F.col("weight") * F.max("level").over(family))).drop("level")


def leaf_budgets(leaves: DataFrame, depth: int, weights: dict[tuple[str, ...], float], budget_share: float, max_epochs: int, other_weight: float) -> DataFrame:
    """Tokens granted to each leaf; `leaves` holds path and tokens.

    A leaf can be used if no branch on its path weighs 0; a branch's capacity is
    that of its usable leaves.  The budget counts all leaves.
    """
    other = F.lit(float(other_weight))
    given = [x for path, w in weights.items() for x in (F.array(*map(F.lit, path)), F.lit(float(w)))]

    def weight(node: Column) -> Column:
        return F.coalesce(F.create_map(*given)[node], other) if given else other

    usable = F.lit(True)
    for i in range(1, depth + 1):
        usable &= weight(F.slice("path", 1, i)) > 0
    leaves = leaves.withColumn("capacity", F.when(usable, F.col("tokens") * max_epochs).otherwise(0).cast("double"))
    granted = None
    for i in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("path", 1, i).alias("path")).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumns({"parent": F.slice("path", 1, i - 1) if i > 1 else F.array().cast("array<string>"), "weight": weight(F.col("path"))})
        if granted is None:
            nodes = nodes.withColumn("budget", F.sum("tokens").over(Window.partitionBy("parent")) * budget_share)
        else:
            nodes = nodes.join(granted.select(F.col("path").alias("parent"), F.col("granted").alias("budget")), "parent")
        granted = share_budget(nodes.filter("capacity > 0"), F.col("budget")).select("path", "granted")
    return granted


def mixing_plan(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget_share: float, max_epochs: int, seed: int, other_weight: float) -> DataFrame:
    """One row per leaf: whole epochs, and where the prefix of the next one ends."""
    counted = stage(docs.select("doc_id", leaf_path(levels).alias("path"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN)).cast("long").alias("tokens")))
    leaves = counted.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, len(levels), weights, budget_share, max_epochs, other_weight)
    plan = leaves.join(budgets, "path").select(
        "path",
        F.floor(F.round("granted") / F.col("tokens")).cast("int").alias("epochs"),
        (F.round("granted").cast("long") % F.col("tokens")).alias("rest"),
    )
    plan = stage(plan)
    first, second = order_keys(F.col("epochs"), seed)
    ordered = counted.join(plan.filter("rest > 0"), "path").select("path", "tokens", "rest", first.alias("first"), second.alias("second"), F.shiftright(first, 64 - BITS).alias("slice"))
    slices = ordered.groupBy("path", "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy("path").orderBy("slice"))
    last = slices.withColumn("before", so_far - F.col("tokens")).filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    within = ordered.join(last.select("path", "slice", "before"), ["path", "slice"])
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("path", "slice").orderBy("first", "second"))
    cut = within.withColumn("reached", reached).filter("reached <= rest").groupBy("path").agg(F.max(F.struct("first", "second")).alias("cut"))
    ends = last.select("path", "slice").join(cut, "path", "left")
    return stage(plan.join(ends, "path", "left"))


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: dict[tuple[str, ...], float] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    other_weight: float = 1.0,
) -> DataFrame:
    """The documents of the mixture with `copies`, how often each is taken.

    `weights` maps a path such as ("crawl", "en") to its weight among its
    siblings; others weigh `other_weight`, and 0 leaves a branch out.  The budget is
    `budget_share` times the tokens of `docs`.  A leaf never exceeds its
    budget, and falls short of it by less than one document.

    Texts that are null or hold no token count 0 and go with their place in the
    order.  Repeated rows share one decision.  An empty table gives an empty
    mixture.  A column `copies` in `docs` is replaced, all others stay.
    """
    plan = mixing_plan(docs, levels, weights or {}, budget_share, max_epochs, seed, other_weight)
    plan = plan.select(F.struct("epochs", "slice", "cut").alias("__plan"), F.col("path").alias("__path"))
    leaf = docs.withColumn("__path", leaf_path(levels)).join(plan, "__path")
    p = F.col("__plan")
    first, second = order_keys(p["epochs"], seed)
    here = F.shiftright(first, 64 - BITS)
    inside = (here < p["slice"]) | ((here == p["slice"]) & (F.struct(first.alias("first"), second.alias("second")) <= p["cut"]))
    copies = p["epochs"] + F.coalesce(inside, F.lit(False)).cast("int")
    return leaf.withColumn("copies", copies).filter("copies > 0").select(*[c for c in docs.columns if c != "copies"], "copies")

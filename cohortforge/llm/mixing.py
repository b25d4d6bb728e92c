"""Mix sources to target weights: hierarchical budgets over a tree of domain, language and source.

Budgets flow from the root to the leaves. A node whose subtree cannot use its share
leaves the shortage to its siblings, in proportion to their weights; only what no
sibling can use reaches the siblings of the parent, since a parent is offered no
more than its whole subtree can hold. A leaf spends its budget on whole seeded
epochs and then on a prefix of one more. Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortforge.llm.common import Scratch

SHIFTS = (52, 40)  # a leaf's cut is sought among 4,096 ranges of its seeded order, then among 4,096 parts of one


def shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget``: each parent's ``offer`` by ``weight`` among its children, none above its ``capacity``.

    Children are filled in order of capacity to weight. What the full ones leave, by
    weight, is the level of the others; the true level is the highest of those found
    along that order.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "weight", "node")
    level = ((F.col("offer") - (F.sum("capacity").over(order) - F.col("capacity")))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (nodes.withColumn("level", level)
            .withColumn("level", F.max("level").over(siblings))
            .withColumn("budget", F.least("capacity", F.col("weight") * F.greatest("level", F.lit(0.0))))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 total: Column, max_epochs: int, temperature: float) -> DataFrame:
    """Budgets of the leaves, given as one row each of ``levels`` and ``tokens``.

    ``weights[level][value]`` is a child's weight among its siblings. One that is not
    listed has the weight tokens ** temperature, scaled to mean 1 among its siblings.
    """
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    offers = leaves.agg(total.cast("double").alias("budget"))
    for depth, level in enumerate(levels, 1):
        parent, path = levels[:depth - 1], levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        offers = offers.select(*[F.col(c).alias(f"of_{c}") for c in parent], F.col("budget").alias("offer"))
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in parent]
        nodes = nodes.join(offers, same or F.lit(True)).drop(*[f"of_{c}" for c in parent])
        natural = F.pow(F.col("tokens"), F.lit(temperature))
        natural = natural / F.avg(natural).over(Window.partitionBy(*(parent or [F.lit(0)])))
        stated = F.lit(None).cast("double")
        for value, weight in weights.get(level, {}).items():
            stated = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(stated)
        nodes = nodes.withColumn("weight", F.coalesce(stated, natural)).where("weight > 0 AND capacity > 0")
        offers = shared_out(nodes.withColumn("node", F.col(level)), parent)
    return offers.select(*levels, "tokens", "budget")


def mix_sources(docs: DataFrame, levels: dict[str, Column], tokens: Column,
                weights: dict[str, dict[str, float]] | None = None, budget_ratio: float = 1.0,
                max_epochs: int = 4, temperature: float = 0.7, seed: int = 0) -> DataFrame:
    """Select documents so that the leaves of a source tree get their token budgets.

    ``levels`` names the tree's columns from the top, with their expressions over
    ``docs``; ``tokens`` counts a document's tokens. The whole budget is
    ``budget_ratio`` times the tokens of all documents. Returns the columns of
    ``docs`` and ``epoch``, from 1: a document that its leaf uses several times has a
    row for each. The last epoch of a leaf is cut, in its seeded order, after the last
    document that lies with at least half of its tokens within the budget.

    Null levels are a value of their own. Documents without tokens are in every whole
    epoch of a leaf that has tokens, and go with leaves that have none. Repeated rows
    are used alike. Columns of ``docs`` may have any names.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    names = [f"mix_level_{i}" for i in range(len(levels))]
    tree = dict(zip(names, levels.values(), strict=True))
    weights = {name: (weights or {}).get(level, {}) for name, level in zip(names, levels, strict=True)}
    slim = scratch.save(docs.select(
        "doc_id", tokens.cast("long").alias("tokens"), *[c.cast("string").alias(n) for n, c in tree.items()]), "slim")
    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, weights, F.sum("tokens") * F.lit(budget_ratio), max_epochs, temperature)
    budgets = scratch.save(budgets.select(
        *names, F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("mix_whole"),
        F.greatest(F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-9) * F.col("tokens"),
                   F.lit(0.0)).alias("rest")), "budgets")

    def with_leaf(rows: DataFrame, leaf: DataFrame) -> DataFrame:
        leaf = leaf.select(*[F.col(n).alias(f"of_{n}") for n in names], *[c for c in leaf.columns if c not in names])
        joined = rows.join(leaf, [F.col(n).eqNullSafe(F.col(f"of_{n}")) for n in names])
        return joined.drop(*[f"of_{n}" for n in names])

    place = F.xxhash64("doc_id", F.lit(seed), F.col("mix_whole"))
    rows = with_leaf(slim, budgets).withColumns({"place": place, "before": F.lit(0).cast("long")})
    earlier = Window.partitionBy(*names).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    for shift in SHIFTS:
        rows = rows.withColumn("cell", F.shiftright("place", shift))
        cut = (rows.groupBy(*names, "cell", "rest", "before").agg(F.sum("tokens").alias("held"))
               .withColumn("before", F.col("before") + F.coalesce(F.sum("held").over(earlier), F.lit(0)))
               .where("before < rest AND before + held >= rest").groupBy(*names)
               .agg(F.min_by("before", "cell").alias("before"), F.min("cell").alias("cut_cell")))
        rows = with_leaf(rows.drop("before"), cut).where("cell = cut_cell").drop("cut_cell")
    running = (Window.partitionBy(*names).orderBy("place", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    ends = (rows.withColumn("ahead", F.col("before") + F.coalesce(F.sum("tokens").over(running), F.lit(0)))
            .groupBy(*names).agg(F.coalesce(F.max(F.when(F.expr("ahead + tokens / 2 <= rest"), F.col("place"))),
                                            F.min("place") - 1).alias("mix_end")))
    left = ends.select(*[F.col(n).alias(f"of_{n}") for n in names], "mix_end")
    plan = scratch.save(budgets.join(left, [F.col(n).eqNullSafe(F.col(f"of_{n}")) for n in names], "left")
                        .select(*names, "mix_whole", "mix_end"), "plan")
    scratch.drop("slim", "budgets")
    copies = F.col("mix_whole") + F.when(place <= F.col("mix_end"), 1).otherwise(0)
    chosen = with_leaf(docs.withColumns({n: c.cast("string") for n, c in tree.items()}), plan)
    return (chosen.withColumn("mix_copies", copies).where("mix_copies > 0")
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("epoch")))

"""Mix sources to target weights over a tree of groups.

The corpus is a tree, for example domain, language, source.  A token budget
flows from the root to the leaves: siblings share their parent's budget by
weight.  A group that cannot use its share, since its texts may be repeated
``max_epochs`` times at most, leaves the rest to its siblings; only what all
siblings together cannot use goes back to the level above.  Every leaf then
takes whole epochs and, from one more epoch in seeded order, the documents that
fit into the rest of its budget.

All of it is DataFrame operations.  The seeded order is cut by prefix sums over
hash ranges, so a leaf with a third of the corpus is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import materialize

RANGE_BITS = 12
BROADCAST_LEAVES = 20_000


def word_count(text_col: str = "text") -> Column:
    """Number of runs of non-blank characters, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float,
                 max_epochs: int) -> DataFrame:
    """Add ``allotted`` tokens to leaves that have ``tokens``.

    ``weights[level][value]`` is a group's weight among its siblings; groups
    that are not named weigh 1.
    """
    nodes = {len(levels): leaves.withColumn("room", F.col("tokens") * float(max_epochs))}
    for depth in range(len(levels) - 1, 0, -1):
        nodes[depth] = nodes[depth + 1].groupBy(levels[:depth]).agg(F.sum("room").alias("room"))
    shares = nodes[1].withColumn("given", F.lit(float(budget)))
    for depth, level in enumerate(levels, 1):
        if depth > 1:
            shares = nodes[depth].join(shares.select(*levels[:depth - 1], F.col("allotted").alias("given")), levels[:depth - 1])
        named = weights.get(level, {})
        weight = F.lit(1.0)
        if named:
            table = F.create_map(*(F.lit(x) for x in chain.from_iterable((k, float(v)) for k, v in named.items())))
            weight = F.coalesce(F.try_element_at(table, F.col(level)), weight)
        shares = _fill(shares.withColumn("weight", weight), levels[:depth - 1], level)
    return shares.select(*levels, "tokens", "allotted")


def _fill(siblings: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Share ``given`` by ``weight``, none above its ``room``.

    Ordered by room per weight, the groups that fill up come first.  What the
    ones before leave, divided by the weight that is left, is the level up to
    which a group would be filled; it fills up if its room lies below that.
    The first that does not fill up has the level that holds for the rest.
    """
    everyone = Window.partitionBy(*parent)
    before = (everyone.orderBy(F.col("room") / F.col("weight"), level)
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.greatest(F.lit(0.0), F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = (siblings.where("weight > 0").withColumn("height", left / F.greatest(weight_left, F.col("weight")))
              .withColumn("full", F.col("room") <= F.col("height") * F.col("weight")))
    rest = F.max(F.when(~F.col("full"), F.col("height"))).over(everyone)
    return filled.withColumn("allotted", F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight")))


def mix(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[str, Mapping[str, float]] | None = None,
        share: float = 0.8, max_epochs: int = 2, seed: int = 17, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """Return the chosen rows of ``docs`` with ``epochs``, how often each is used.

    ``levels`` names the tree's levels from the root down with an SQL
    expression for each; NULL groups are named ''.  ``share`` is the budget as a part of
    the corpus's words.  Rows without words are left out, a group of weight 0
    is too.  A leaf never exceeds its budget, so one whose budget is smaller
    than its first document gives nothing.  Repeated rows count one by one.
    An existing column ``epochs`` is replaced.
    """
    names = [f"_mix_{name}" for name in levels]
    groups = {f"_mix_{name}": F.coalesce(F.expr(value).cast("string"), F.lit("")) for name, value in levels.items()}
    rows = materialize(docs.select(F.col(id_col).alias("id"), *(v.alias(k) for k, v in groups.items()),
                                   word_count(text_col).alias("tokens")).where("tokens > 0"))
    leaves = materialize(rows.groupBy(names).agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens"), F.count("*")).first()
    plan = leaf_budgets(leaves, names, {f"_mix_{k}": v for k, v in (weights or {}).items()}, share * (total[0] or 0), max_epochs)
    plan = plan.withColumn("whole", F.floor(F.col("allotted") / F.col("tokens") + 1e-9).cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("allotted") - F.col("whole") * F.col("tokens"))).drop("tokens", "allotted")
    plan = materialize(plan)
    small = total[1] <= BROADCAST_LEAVES

    def with_leaf(frame: DataFrame, leaf: DataFrame) -> DataFrame:
        return frame.join(F.broadcast(leaf) if small else leaf, names)

    def order(identity: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("whole"), F.col(identity))

    ordered = with_leaf(rows, plan).select(*names, "rest", "tokens", order("id").alias("place"))
    part = F.shiftright("place", 64 - RANGE_BITS)
    ranges = ordered.groupBy(*names, "rest", part.alias("part")).agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    border = (ranges.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
              .where("before <= rest AND before + tokens > rest").select(*names, "part", "before"))
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    cut = (with_leaf(ordered.withColumn("part", part), border.withColumnRenamed("part", "border"))
           .where("part = border").withColumn("reached", F.col("before") + running)
           .groupBy(names).agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("place"))).alias("last"),
                               F.min(F.shiftleft(F.col("part"), 64 - RANGE_BITS)).alias("start")))
    cut = cut.select(*names, F.coalesce("last", F.try_subtract("start", F.lit(1))).alias("last"), F.lit(True).alias("cut"))
    plan = materialize(plan.join(cut, names, "left"))

    taken = F.when(F.col("cut") & (order(id_col) <= F.col("last")), 1).otherwise(0)
    chosen = with_leaf(docs.withColumns(groups), plan.drop("rest")).where(word_count(text_col) > 0)
    return chosen.withColumn("epochs", F.col("whole") + taken).where("epochs > 0").select(
        *(c for c in docs.columns if c != "epochs"), "epochs")

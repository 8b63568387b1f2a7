"""Exact interpolated quantiles and the operators built on them.

``exact_quantiles`` returns the same numbers as SQL ``PERCENTILE_CONT`` (and
pandas ``quantile``): for a probability p over n sorted values it takes rank
``p * (n - 1)`` and interpolates linearly between its two neighbours.

Two exact methods exist:

* ``local`` -- count each distinct value per group first (a partial
  aggregate and one shuffle), then Spark's ``percentile`` aggregate with
  those counts as frequencies.  After the shuffle every distinct value sits
  in exactly one task, so the final merge of a group receives each of its
  distinct values once -- memory grows with a group's distinct values, not
  with its rows or with the number of map tasks.
* ``distributed`` -- never gathers a group in one place:

  1. count each distinct value (a partial aggregate, so a value repeated a
     billion times is one row);
  2. file each value in a bucket of values less than 0.3 % apart, and add up
     the counts per bucket: this small table tells which buckets hold the
     wanted ranks, and how many values come before;
  3. number the values of those buckets only, and interpolate between the two
     at the neighbouring ranks.

The distributed method is the default.  The local one is for columns with a
small fixed range of values, such as ratings or room counts; the caller knows
that from the column, not from the size of the data.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.keys import join_on_keys


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is not None:
        if len(names) != len(probs):
            raise ValueError("names and probs differ in length")
        return list(names)
    return [f"q{i}" for i in range(len(probs))]


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None,
                    method: str = "distributed", buckets: int = 256,
                    weight: str | None = None) -> DataFrame:
    """Exact continuous quantiles of ``value`` per ``by`` group.

    NULL values are ignored.  Returns one row per group that has at least one
    value (one row in all cases when ``by`` is empty), with the columns
    ``by``, ``n`` (non-NULL count) and one double column per probability.
    ``method`` is ``local`` or ``distributed`` (see the module notes), which
    has ``buckets`` buckets from each power of two to the next.
    ``weight`` names a column that tells how often a row's value counts.
    """
    by = list(by)
    out = _names(probs, names)
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")
    if method not in ("local", "distributed"):
        raise ValueError(f"unknown method {method!r}")
    v = F.col(value) if isinstance(value, str) else value
    count = F.sum(weight) if weight else F.count("*")
    counts = df.where(v.isNotNull()).groupBy(*by, v.cast("double").alias("_v")).agg(count.alias("_c"))

    if method == "local":
        res = counts.groupBy(*by).agg(
            F.sum("_c").alias("n"),
            F.percentile("_v", F.array(*[F.lit(float(p)) for p in probs]), F.col("_c"))
            .alias("_qs"))
        res = res.select(*by, F.col("n").cast("bigint").alias("n"),
                         *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(out)])
        return res if by else _one_row(df, res, out)

    # buckets follow from the value alone, so Spark may compute them more than once
    size = F.floor(F.log2(F.least(F.abs("_v"), F.lit(sys.float_info.max))) * buckets).cast("int")
    lowest = -1100 * buckets  # below the size of every number but zero
    counts = counts.withColumn("_bucket", F.when(F.col("_v") > 0, size - lowest).when(F.col("_v") < 0, lowest - size).otherwise(0))
    group = Window.partitionBy(*by)
    filled = (counts.groupBy(*by, "_bucket").agg(F.sum("_c").alias("_here"))
              .withColumn("n", F.sum("_here").over(group))
              .withColumn("_before", F.sum("_here").over(group.orderBy("_bucket")) - F.col("_here")))
    at = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = [rank(pos).cast("bigint") for pos in at for rank in (F.floor, F.ceil)]
    wanted = filled.where(reduce(or_, [(r >= F.col("_before")) & (r < F.col("_before") + F.col("_here")) for r in ranks]))

    last = F.sum("_c").over(Window.partitionBy(*by, "_bucket").orderBy("_v")) + F.col("_before")
    values = join_on_keys(counts, wanted.drop("_here"), [*by, "_bucket"]).withColumn("_last", last)
    held = [F.max(F.when((r < F.col("_last")) & (r >= F.col("_last") - F.col("_c")), F.col("_v"))).alias(f"_{i}")
            for i, r in enumerate(ranks)]
    found = values.groupBy(*by).agg(F.max("n").alias("n"), *held)
    res = found.select(*by, "n", *[
        (F.col(f"_{2 * i}") + (at[i] - F.floor(at[i])) * (F.col(f"_{2 * i + 1}") - F.col(f"_{2 * i}"))).alias(nm)
        for i, nm in enumerate(out)])
    return res if by else _one_row(df, res, out)


def value_profile(df: DataFrame, value: str | Column, probs: Sequence[float] = (0.25, 0.5, 0.75),
                  by: Sequence[str] = (), names: Sequence[str] | None = None,
                  stddev: bool = True, method: str = "distributed") -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quantiles in one read.

    The input is reduced once to the table of distinct values per group with
    their multiplicities; every figure is an aggregate of that table, and
    the quantiles use the multiplicities as frequencies (the ``local``
    method above).  Groups whose values are all NULL keep a row with count
    0 and NULL figures; without ``by`` there is always exactly one row.  The
    deviation is centred on the group mean, taken in a second pass over the
    value table, whose shuffle Spark reuses.

    ``method`` is ``local`` (the percentile aggregate over the value table,
    one task per group), ``distributed`` (quartiles from the distributed
    method of ``exact_quantiles``, joined on the group keys).
    """
    by = list(by)
    out = _names(probs, names)
    v = F.col(value) if isinstance(value, str) else value
    vc = df.groupBy(*by, v.cast("double").alias("_v")).agg(F.count("*").alias("_c"))
    has = F.col("_v").isNotNull()
    if method not in ("local", "distributed"):
        raise ValueError(f"unknown method {method!r}")
    w = F.when(has, F.col("_c"))
    aggs = [F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("count"),
            F.try_divide(F.sum(F.col("_v") * F.col("_c")), F.sum(w).cast("double")).alias("mean"),
            F.min("_v").alias("min"), F.max("_v").alias("max")]
    if method == "local":
        aggs.append(F.percentile("_v", F.array(*[F.lit(float(p)) for p in probs]), F.col("_c"))
                    .alias("_qs"))
        stats = vc.groupBy(*by).agg(*aggs).select(
            *by, "count", "mean", "min", "max",
            *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(out)])
    else:
        q = exact_quantiles(df.select(*by, v.alias("_x")), "_x", probs, by=by, names=out,
                            method="distributed").drop("n")
        base = vc.groupBy(*by).agg(*aggs)
        stats = (join_on_keys(base, q, by, "left") if by else base.crossJoin(q)).select(
            *by, "count", "mean", "min", "max", *out)
    if stddev:
        dev = (join_on_keys(vc.where(has), stats.select(*by, "mean"), by) if by
               else vc.where(has).crossJoin(F.broadcast(stats.select("mean"))))
        sq = dev.groupBy(*by).agg(
            F.sum(F.col("_c") * (F.col("_v") - F.col("mean")) ** 2).alias("_ss"))
        stats = join_on_keys(stats, sq, by, "left") if by else stats.crossJoin(sq)
        stats = stats.withColumn("stddev", F.when(F.col("count") > 1, F.col("_ss") / (
            F.col("count") - 1)).cast("double")).withColumn("stddev", F.sqrt("stddev")).drop("_ss")
    return stats


def _one_row(df: DataFrame, res: DataFrame, out: Sequence[str]) -> DataFrame:
    """An ungrouped result always has one row (NULL quantiles when empty)."""
    one = df.sparkSession.range(1).select(F.lit(0).alias("_k"))
    res = one.join(F.broadcast(res.withColumn("_k", F.lit(0))), "_k", "left")
    return res.select(F.coalesce(F.col("n"), F.lit(0)).alias("n"), *out)


def quantile_table(df: DataFrame, specs: dict[str, tuple[str, float]],
                   by: Sequence[str] = (), method: str = "distributed") -> DataFrame:
    """Several quantiles of several columns per group, as one table.

    ``specs`` maps output column -> (value column, probability).  With the
    local method every column shares one aggregate (one stage); otherwise
    each value column is computed on its own and the results are joined on
    the (NULL-safe) group keys.
    """
    by = list(by)
    per_col: dict[str, list[tuple[str, float]]] = {}
    for name, (col, p) in specs.items():
        per_col.setdefault(col, []).append((name, p))
    if method == "local":
        aggs = []
        for col, items in per_col.items():
            qs = F.percentile(F.col(col).cast("double"),
                              F.array(*[F.lit(float(p)) for _, p in items]))
            aggs.append(qs.alias(f"_qs_{col}"))
        res = df.groupBy(*by).agg(*aggs)
        cols = [F.col(f"_qs_{col}")[i].alias(name)
                for col, items in per_col.items() for i, (name, _) in enumerate(items)]
        return res.select(*by, *cols)
    out = None
    for col, items in per_col.items():
        q = exact_quantiles(df, col, [p for _, p in items], by=by,
                            names=[n for n, _ in items], method="distributed").drop("n")
        out = q if out is None else (join_on_keys(out, q, by, "full") if by
                                     else out.crossJoin(q))
    return out


def quartiles(df: DataFrame, value: str, by: Sequence[str] = (), **kw) -> DataFrame:
    """``q1``, ``median`` and ``q3`` of ``value`` per group."""
    return exact_quantiles(df, value, [0.25, 0.5, 0.75], by=by,
                           names=["q1", "median", "q3"], **kw)


def median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median",
           **kw) -> DataFrame:
    """Continuous median of ``value`` per group."""
    return exact_quantiles(df, value, [0.5], by=by, names=[name], **kw)


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group statistics back to the rows; a one-row table is broadcast."""
    if by:
        return join_on_keys(df, stats, by, "left")
    return df.crossJoin(F.broadcast(stats))


def trim_quantile(df: DataFrame, limits: dict[str, float], population: DataFrame | None = None,
                  fill_null: dict[str, float] | None = None) -> DataFrame:
    """Keep rows at or below the ``p`` quantile of each listed column.

    ``limits`` maps column to probability.  Quantiles are taken over
    ``population`` (default: ``df`` itself).  ``fill_null`` replaces NULLs
    of a column by a constant both when taking its quantile and when
    comparing; otherwise a NULL value fails the test and the row drops.
    """
    population = df if population is None else population
    fill_null = fill_null or {}

    def val(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(fill_null[c])) if c in fill_null else F.col(c)

    # one read of the population serves all columns
    cells = F.array(*[F.struct(F.lit(c).alias("_k"), val(c).cast("double").alias("_x")) for c in limits])
    cells = population.select(F.inline(cells))
    found = exact_quantiles(cells, "_x", sorted(set(limits.values())), by=["_k"],
                            names=[f"_p{i}" for i in range(len(set(limits.values())))])
    place = {p: f"_p{i}" for i, p in enumerate(sorted(set(limits.values())))}
    row = found.agg(*[F.max(F.when(F.col("_k") == c, F.col(place[p]))).alias(f"_lim_{c}") for c, p in limits.items()])
    kept = df.crossJoin(F.broadcast(row))
    for c in limits:
        kept = kept.where(val(c) <= F.col(f"_lim_{c}"))
    return kept.drop(*[f"_lim_{c}" for c in limits])


def iqr_fences(df: DataFrame, value: str, k: float = 1.5, by: Sequence[str] = (),
               **kw) -> DataFrame:
    """Quartiles and the fences ``q1 - k*IQR`` and ``q3 + k*IQR`` per group."""
    q = quartiles(df, value, by=by, **kw)
    iqr = F.col("q3") - F.col("q1")
    return (q.withColumn("lower", F.col("q1") - F.lit(k) * iqr)
            .withColumn("upper", F.col("q3") + F.lit(k) * iqr))


def iqr_outliers(df: DataFrame, value: str, k: float = 1.5, sides: str = "both",
                 by: Sequence[str] = (), flag: str = "is_outlier", **kw) -> DataFrame:
    """Rows of ``df`` with a flag for values strictly beyond k x IQR.

    ``sides`` is ``"both"``, ``"upper"`` or ``"lower"``.  The fence columns
    ``q1``, ``median``, ``q3``, ``lower`` and ``upper`` are attached.
    """
    f = iqr_fences(df, value, k=k, by=by, **kw).drop("n")
    x = F.col(value)
    hi, lo = x > F.col("upper"), x < F.col("lower")
    cond = {"both": hi | lo, "upper": hi, "lower": lo}[sides]
    return _attach(df, f, by).withColumn(flag, F.coalesce(cond, F.lit(False)))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5,
              **kw) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers and outlier count.

    Whiskers are the furthest values still inside the fences; outliers are
    values strictly outside them.  NULL values are ignored.  All numbers come
    from the distinct values and how often each occurs.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_x")).agg(
        F.count("*").alias("_n"))
    f = iqr_fences(counts, "_x", k=k, by=by, weight="_n", **kw).drop("n")
    x = F.col("_x")
    inside = (x >= F.col("lower")) & (x <= F.col("upper"))
    agg = _attach(counts, f, by).groupBy(*by).agg(
        F.min(F.when(inside, x)).alias("whisker_low"),
        F.max(F.when(inside, x)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("_n"))), F.lit(0)).alias("outliers"))
    res = join_on_keys(f, agg, by) if by else f.crossJoin(agg)
    return res.select(*by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def impute(df: DataFrame, fills: dict[str, object], method: str = "distributed") -> DataFrame:
    """Fill NULLs column by column with a constant or ``"median"``.

    The median is exact (``method`` as in ``exact_quantiles``) and computed
    once per column over the non-NULL values, then broadcast as a one-row
    table; a median-filled column becomes a double.
    """
    out = df
    for c, how in fills.items():
        if how == "median":
            m = median(df, c, name=f"_m_{c}", method=method).drop("n")
            out = out.crossJoin(F.broadcast(m)).withColumn(
                c, F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}"))).drop(f"_m_{c}")
        else:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(how)))
    return out


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum.

    Bin i covers ``[lo, hi)``; the last bin also holds the maximum.  Every
    bin appears, empty ones with count 0.  When all values are equal every
    bin has zero width and all values fall in bin 0.  NULL values are
    ignored; an empty input gives no rows.
    """
    x = F.col(value).cast("double")
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    rng = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    idx = F.coalesce(F.try_divide(F.col("_x") - F.col("_lo"), width), F.lit(0.0))
    idx = F.floor(idx).cast("int")
    # a quotient can round across an edge; the edges as reported decide
    idx = (idx + (F.col("_x") >= F.col("_lo") + (idx + 1) * width).cast("int")
           - (F.col("_x") < F.col("_lo") + idx * width).cast("int"))
    idx = F.when(width == 0, 0).otherwise(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)))
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(idx.alias("bin")).agg(
        F.count("*").alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = grid.crossJoin(F.broadcast(rng)).where(F.col("_lo").isNotNull())
    grid = grid.select(
        "bin", (F.col("_lo") + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lo", "hi",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))

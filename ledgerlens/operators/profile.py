"""Data-quality audits and profiles: sizes, key checks, NULLs, cardinality,
rule violations, descriptive statistics, date coverage and frequencies.

Each audit over one table is a single aggregate (one scan, partial
aggregation before the shuffle) that is reshaped afterwards; none of them
unions several scans of the same table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_mean, pct
from ledgerlens.operators.keys import join_on_keys


def _long_format(row_df: DataFrame, names: Sequence[str], key: str, value: str,
                 value_type: str) -> DataFrame:
    """Turn a one-row frame of named columns into ``(key, value)`` rows."""
    cols = [F.struct(F.lit(n).alias(key), F.col(n).cast(value_type).alias(value))
            for n in names]
    return row_df.select(F.explode(F.array(*cols)).alias("_kv")).select("_kv.*")


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """Row count of each named table, repeated rows included."""
    parts = [df.agg(F.count("*").alias(count_col)).select(
        F.lit(name).alias(name_col), F.col(count_col)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_audit(tables: Mapping[str, tuple[DataFrame, str]], name_col: str = "pk_name",
              value_col: str = "duplicates") -> DataFrame:
    """Rows minus distinct non-NULL key values, per ``label -> (table, key)``.

    Every NULL key and every repeat beyond the first counts: keys 1, 1, 2,
    NULL give 2.
    """
    parts = [df.agg((F.count("*") - F.count_distinct(F.col(key))).alias(value_col)).select(
        F.lit(label).alias(name_col), F.col(value_col).cast("bigint"))
        for label, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """One row of NULL counts: output name -> column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(name) for name, c in cols.items()])


def null_profile(df: DataFrame, cols: Sequence[str] | None = None,
                 name_col: str = "column_name", count_col: str = "missing",
                 pct_col: str = "pct") -> DataFrame:
    """Missing values per column: count and share of all rows, in one scan.

    ``pct`` is unrounded; callers apply their rounding rule.
    """
    cols = list(cols or df.columns)
    row = df.agg(F.count("*").alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    cells = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("bigint").alias(count_col))
             for c in cols]
    return (row.select(F.col("_n"), F.explode(F.array(*cells)).alias("_kv"))
            .select("_kv.*", pct(f"_kv.{count_col}", "_n").alias(pct_col)))


def cardinality(df: DataFrame, cols: Mapping[str, str], name_col: str = "category",
                value_col: str = "unique_values") -> DataFrame:
    """Exact number of distinct non-NULL values per column, as long rows.

    ``cols`` maps output label -> column.  All counts come from one
    aggregate over ``df``.
    """
    row = df.agg(*[F.count_distinct(F.col(c)).alias(label) for label, c in cols.items()])
    return _long_format(row, list(cols), name_col, value_col, "bigint")


def rule_audit(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row: rows violating each named rule.  A rule that evaluates to
    NULL (a comparison with a missing value) is not a violation."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name).cast("bigint")
                    for name, cond in rules.items()])


def describe(df: DataFrame, col: str, by: Sequence[str] = (), quantiles: bool = True,
             method: str = "distributed") -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of ``col``.

    NULL values are ignored.  The quartiles are exact (see
    ``exact_quantiles``); the mean sums exactly before dividing.  With the
    ``local`` method everything comes from one read of the input
    (``value_profile``); min and max are then doubles.
    """
    from ledgerlens.operators.quantiles import quartiles, value_profile

    if quantiles and method == "local":
        prof = value_profile(df, col, [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"],
                             method="local")
        return prof.select(*by, "count", "mean", "stddev", "min", "q1", "median", "q3", "max")
    x = F.col(col)
    base = df.groupBy(*by).agg(
        F.count(x).alias("count"), exact_mean(x).alias("mean"),
        F.stddev_samp(x.cast("double")).alias("stddev"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    if not quantiles:
        return base
    q = quartiles(df, col, by=by, method=method).drop("n")
    res = join_on_keys(base, q, by, "left") if by else base.crossJoin(q)
    return res.select(*by, "count", "mean", "stddev", "min", "q1", "median", "q3", "max")


def date_coverage(df: DataFrame, col: str) -> DataFrame:
    """First and last date, days between them and calendar months present."""
    d = F.col(col)
    return df.where(d.isNotNull()).agg(
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.datediff(F.max(d), F.min(d)).alias("range_days"),
        F.count_distinct(F.trunc(d, "month")).alias("months"))


def frequencies(df: DataFrame, by: str | Column, name: str | None = None,
                count_col: str = "count", keep_null: bool = True,
                order: str = "count_desc", weight: str | None = None) -> DataFrame:
    """Frequency table of one column or expression.

    ``weight`` names a column with the number of rows that each row stands for.

    ``keep_null`` keeps a NULL group (SQL behaviour); ``False`` drops it
    (pandas ``value_counts``).  ``order`` is ``count_desc``, ``count_asc``,
    ``key_asc`` or ``none``.  Count ties sort by key so output is stable.
    """
    key = F.col(by) if isinstance(by, str) else by
    name = name or (by if isinstance(by, str) else "value")
    src = df.select(key.alias(name), *([F.col(weight).alias("_weight")] if weight else []))
    if not keep_null:
        src = src.where(F.col(name).isNotNull())
    out = src.groupBy(name).agg((F.sum("_weight") if weight else F.count("*")).alias(count_col))
    k, c = F.col(name), F.col(count_col)
    if order == "count_desc":
        out = out.orderBy(c.desc(), k.asc_nulls_last())
    elif order == "count_asc":
        out = out.orderBy(c.asc(), k.asc_nulls_last())
    elif order == "key_asc":
        out = out.orderBy(k.asc_nulls_last())
    return out


def schema_table(tables: Mapping[str, DataFrame], name_col: str = "table_name",
                 rows_col: str = "rows", column_col: str = "column_name",
                 type_col: str = "type") -> DataFrame:
    """Row count and column types of each table, one row per column.

    Column names and types come from each frame's schema; the row counts
    are one aggregate per table.
    """
    parts = []
    for name, df in tables.items():
        fields = [F.struct(F.lit(f.name).alias(column_col),
                           F.lit(f.dataType.simpleString()).alias(type_col))
                  for f in df.schema.fields]
        parts.append(df.agg(F.count("*").alias(rows_col)).select(
            F.lit(name).alias(name_col), F.col(rows_col),
            F.explode(F.array(*fields)).alias("_f")).select(
            name_col, rows_col, "_f.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Association between mixed-type columns: the phi_K coefficient.

phi_K (Baak, Koopman, Snoek and Klous, "A new correlation coefficient between
categorical, ordinal and interval variables with Pearson characteristics",
2018) reads a contingency table as a binned bivariate normal distribution and
reports the correlation that would produce the table's chi-square.

The data work runs in Spark:

1. interval columns are cut into equal-width bins between their minimum and
   maximum (a one-row aggregate, broadcast);
2. every row is expanded into its column pairs and the cells
   ``(pair, a, b)`` are counted in one shuffle with map-side aggregation --
   the output has one row per non-empty cell, whatever the input size;
3. Pearson's chi-square per pair, ``N * (sum O^2 / (row * col) - 1)``, is
   an aggregate over the cells joined to their row and column totals.

Only step 4 -- turning ``(chi2, N, r, k)`` into a correlation -- is Python:
a vectorised pandas UDF that integrates a standard bivariate normal over an
``r x k`` grid on ``[-5, 5]^2`` with NumPy and solves for the correlation by
bisection.  It sees one row per column pair.

Conventions: NULLs are dropped pair by pair; a pair in which either column
has a single value gets NULL; chi-square at or below the noise pedestal
``(r - 1)(k - 1)`` gives 0, at or above ``N * min(r - 1, k - 1)`` gives 1.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

from ledgerlens.functions.columns import band

# The solve runs in Python workers.  Shipping this module's functions by
# value lets those workers run it without the package being installed on
# every executor; it needs only NumPy and pandas there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Strength scale for phi_K values; each cut belongs to the band below it.
STRENGTH_BANDS = [(0.1, "very weak"), (0.2, "weak"), (0.3, "moderate"), (0.5, "strong")]
STRENGTH_TOP = "very strong"

_GRID_LIMIT = 5.0
_STEPS_PER_BIN = 64
_BISECTIONS = 40


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF via the Abramowitz-Stegun erf (error < 1.5e-7)."""
    z = np.abs(x) / np.sqrt(2.0)
    t = 1.0 / (1.0 + 0.3275911 * z)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741
                + t * (-1.453152027 + t * 1.061405429))))
    erf = 1.0 - poly * np.exp(-z * z)
    return 0.5 * (1.0 + np.sign(x) * erf)


def bivariate_cells(rho: float, r: int, k: int) -> np.ndarray:
    """Probabilities of an ``r x k`` equal-width grid on ``[-5, 5]^2`` under a
    standard bivariate normal with correlation ``rho``.

    P(cell i, j) = integral over x in bin i of phi(x) * [Phi((y_j+1 - rho x)/s)
    - Phi((y_j - rho x)/s)] with s = sqrt(1 - rho^2), by the midpoint rule.
    """
    ex = np.linspace(-_GRID_LIMIT, _GRID_LIMIT, r + 1)
    ey = np.linspace(-_GRID_LIMIT, _GRID_LIMIT, k + 1)
    h = (ex[1] - ex[0]) / _STEPS_PER_BIN
    offs = (np.arange(_STEPS_PER_BIN) + 0.5) * h
    xs = (ex[:-1, None] + offs[None, :]).ravel()
    s = max(np.sqrt(max(1.0 - rho * rho, 0.0)), 1e-12)
    cdf = _norm_cdf((ey[None, :] - rho * xs[:, None]) / s)
    strip = np.diff(cdf, axis=1) * (np.exp(-0.5 * xs * xs) / np.sqrt(2 * np.pi) * h)[:, None]
    return strip.reshape(r, _STEPS_PER_BIN, k).sum(axis=1)


def phik_from_chi2(chi2: float, n: float, r: int, k: int) -> float:
    """Correlation whose binned bivariate normal gives ``chi2`` (see module notes)."""
    if n is None or r is None or k is None or chi2 is None or np.isnan(chi2):
        return float("nan")
    r, k = int(r), int(k)
    if r < 2 or k < 2 or n <= 0:
        return float("nan")
    pedestal = float((r - 1) * (k - 1))
    chi2_max = float(n) * min(r - 1, k - 1)
    if chi2 <= pedestal:
        return 0.0
    if chi2 >= chi2_max:
        return 1.0
    p0 = bivariate_cells(0.0, r, k)
    ok = p0 > 0

    def spread(rho: float) -> float:
        d = bivariate_cells(rho, r, k) - p0
        return float(n) * float(np.sum(d[ok] ** 2 / p0[ok]))

    one = spread(1.0)
    if one <= 0:
        return float("nan")
    scale = (chi2_max - pedestal) / one
    lo, hi = 0.0, 1.0
    for _ in range(_BISECTIONS):
        mid = 0.5 * (lo + hi)
        if scale * spread(mid) + pedestal < chi2:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@pandas_udf(T.DoubleType())
def _phik_udf(chi2: pd.Series, n: pd.Series, r: pd.Series, k: pd.Series) -> pd.Series:
    return pd.Series([phik_from_chi2(a, b, c, d) for a, b, c, d in zip(chi2, n, r, k)],
                     dtype="float64")


def binned(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str],
           bins: int = 10) -> DataFrame:
    """Each column as a text code: interval columns become their equal-width
    bin number, the others their value as text.  NULL stays NULL."""
    interval_cols = [c for c in cols if c in set(interval_cols)]
    out = df
    if interval_cols:
        rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in interval_cols],
                     *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in interval_cols])
        out = out.crossJoin(F.broadcast(rng))
    codes = []
    for c in cols:
        if c in interval_cols:
            lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
            width = (hi - lo) / F.lit(float(bins))
            idx = F.coalesce(F.floor(F.try_divide(F.col(c).cast("double") - lo, width)),
                             F.lit(0))
            idx = F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1))
            codes.append(F.when(F.col(c).isNotNull(), idx.cast("string")).alias(c))
        else:
            codes.append(F.col(c).cast("string").alias(c))
    return out.select(*codes)


def contingency_cells(codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cell counts ``(col_a, col_b, a, b, n)`` for every unordered column pair,
    NULLs dropped pair by pair.  One shuffle, aggregated map-side."""
    pairs = list(combinations(cols, 2))
    cells = F.array(*[F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"),
                               F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs])
    return (codes.select(F.explode(cells).alias("_c")).select("_c.*")
            .where(F.col("a").isNotNull() & F.col("b").isNotNull())
            .groupBy("col_a", "col_b", "a", "b").agg(F.count("*").alias("n")))


def pair_chi2(cells: DataFrame) -> DataFrame:
    """Pearson chi-square, size and table shape per column pair."""
    pair = ["col_a", "col_b"]
    rows = cells.groupBy(*pair, "a").agg(F.sum("n").alias("_row"))
    cols = cells.groupBy(*pair, "b").agg(F.sum("n").alias("_col"))
    full = cells.join(rows, pair + ["a"]).join(cols, pair + ["b"])
    return full.groupBy(*pair).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n").cast("double") * F.col("n")
              / (F.col("_row").cast("double") * F.col("_col")))
        .alias("_s"),
        F.count_distinct("a").alias("r"), F.count_distinct("b").alias("k"),
    ).select(*pair, "n", "r", "k", (F.col("n") * (F.col("_s") - 1.0)).alias("chi2"))


def phik_matrix(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str] = (),
                bins: int = 10) -> DataFrame:
    """phi_K for every ordered pair of ``cols`` as long rows
    ``(col_a, col_b, phik, chi2, n)``.  The diagonal is 1 by definition,
    with NULL chi2 and n."""
    cols = list(cols)
    codes = binned(df, cols, interval_cols, bins)
    stats = pair_chi2(contingency_cells(codes, cols))
    solved = stats.select("col_a", "col_b", "chi2", "n",
                          F.nanvl(_phik_udf("chi2", "n", "r", "k"), F.lit(None))
                          .alias("phik"))
    # each solved pair gives both orders, so the solve runs once per pair
    both = F.array(
        F.struct(F.col("col_a").alias("x"), F.col("col_b").alias("y")),
        F.struct(F.col("col_b").alias("x"), F.col("col_a").alias("y")))
    pairs = solved.select(F.explode(both).alias("_p"), "phik", "chi2", "n").select(
        F.col("_p.x").alias("col_a"), F.col("_p.y").alias("col_b"), "phik", "chi2", "n")
    diag = df.sparkSession.createDataFrame([(c,) for c in cols], "col_a string").select(
        "col_a", F.col("col_a").alias("col_b"), F.lit(1.0).alias("phik"),
        F.lit(None).cast("double").alias("chi2"), F.lit(None).cast("bigint").alias("n"))
    return pairs.unionByName(diag)


def strength(value) -> F.Column:
    """Verbal strength of an association value on the scale in ``STRENGTH_BANDS``."""
    v = F.col(value) if isinstance(value, str) else value
    return band([(label, v <= cut) for cut, label in STRENGTH_BANDS], STRENGTH_TOP)


def rank_associations(matrix: DataFrame, target: str, k: int | None = None) -> DataFrame:
    """Features ranked by association with ``target``: feature, phik, strength."""
    out = (matrix.where((F.col("col_a") == target) & (F.col("col_b") != target))
           .select(F.col("col_b").alias("feature"), "phik")
           .withColumn("strength", F.when(F.col("phik").isNotNull(), strength("phik")))
           .orderBy(F.col("phik").desc_nulls_last(), "feature"))
    return out.limit(k) if k else out

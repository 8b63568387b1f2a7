"""Density clusters of places (DBSCAN: Ester et al., 1996) over a grid of cubes.

Cubes are so small that all places in one are near each other.  That settles
most of the work without comparing places: a cube with enough rows holds core
places only, and the core places of a cube always share a cluster.  Places are
compared across cubes in two cases: those of thinly filled cubes, to count the
rows around them, and core places of adjoining cubes, to see whether the two
cubes are linked.  Clusters are the connected components of linked cubes, so
they cross any border, and a crowded one is never gathered in one task.

Rows at one point count as one place with a weight.  The comparisons of two
adjoining cubes grow with the product of their distinct points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.places import cube, distance_m
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize


def density_clusters(rows: DataFrame, within_m: float, least: int) -> DataFrame:
    """``(lat, lng, is_core, cluster, cluster_rows)``, one row per distinct point.

    ``rows`` has ``id, lat, lng``, all within the globe.  A point is core if at
    least ``least`` rows are at most ``within_m`` away, its own included.  Core
    points near each other share a cluster; another point joins the nearest core
    point within reach, of equally near ones that with the smallest ``id``.
    ``cluster`` is the smallest ``id`` among its core rows, NULL for points apart.
    """
    # the diagonal of a cube is a little shorter than the distance
    points = materialize(rows.groupBy("lat", "lng").agg(F.count("*").alias("n"), F.min("id").alias("id"))
                         .withColumn("cell", cube(F.col("lat"), F.col("lng"), within_m / 1.7321)))
    cells = points.groupBy("cell").agg(F.sum("n").alias("rows"))
    around = cells.select("cell", *[F.col("cell")[axis].alias(axis) for axis in "xyz"])
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in range(-2, 3)])))
    pairs = materialize(around.select("cell", F.struct("x", "y", "z").alias("other"))
                        .join(cells.select(F.col("cell").alias("other")), "other"))

    thin = points.join(cells.where(F.col("rows") < least).select("cell"), "cell")
    counted = _near(thin, pairs, points, within_m).groupBy("lat", "lng").agg(F.sum("other_n").alias("near"))
    points = materialize(points.join(counted, ["lat", "lng"], "left")
                         .withColumn("is_core", F.coalesce(F.col("near") >= least, F.lit(True))).drop("near"))
    core = points.where("is_core")

    links = _near(core, pairs.where("cell < other"), core, within_m).select("cell", "other").distinct()
    linked = connected_components(links, "cell", "other").select(F.col("node").alias("cell"), "component")
    joined = _near(points.where("NOT is_core"), pairs, core, within_m).groupBy("lat", "lng", "n").agg(
        F.min_by("other", F.struct("metres", "other_id")).alias("cell"))
    members = materialize(core.select("lat", "lng", "n", "cell", "id").unionByName(joined, allowMissingColumns=True)
                          .join(linked, "cell", "left").withColumn("component", F.coalesce("component", "cell")))
    clusters = members.groupBy("component").agg(F.min("id").alias("cluster"), F.sum("n").alias("cluster_rows"))
    found = members.join(clusters, "component").select("lat", "lng", "cluster", "cluster_rows")
    return points.select("lat", "lng", "is_core").join(found, ["lat", "lng"], "left")


def _near(points: DataFrame, pairs: DataFrame, others: DataFrame, within_m: float) -> DataFrame:
    """``points`` with each of ``others`` in reach, as ``other_n, other_id`` and the ``metres`` between."""
    others = others.select(F.col("cell").alias("other"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"),
                           F.col("n").alias("other_n"), F.col("id").alias("other_id"))
    metres = distance_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
    return points.join(pairs, "cell").join(others, "other").withColumn("metres", metres).where(F.col("metres") <= within_m)

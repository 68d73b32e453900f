"""Choosing a grid resolution for a set of zone polygons.

A finer grid makes smaller chips (cheaper exact tests per trip) but many more
of them (a larger index and more tessellation work); each resolution step
multiplies the cell count by about seven.  These jobs profile that trade-off
on a sample of polygons:

* :func:`resolution_metrics` - for a fixed number of sampled polygons, the
  number of cells each would span (area over cell area) at every resolution;
* :func:`optimal_resolution` - on a fractional sample, the coarsest resolution
  at which the median polygon spans at least ``min_cells`` cells; erring
  coarse keeps the index small when in doubt;
* :func:`tessellation_profile` - per zone, chips and core share that
  tessellation actually makes at a few resolutions.

Samples are chosen by ``md5`` of the feature key, so they are reproducible
across runs and engines.  The 16 resolutions are generated per polygon with
``explode(sequence(0, 15))``; the statistics are one ``groupBy``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.functions import grid
from geozone.operators import tessellate as T


def _key() -> F.Column:
    return F.md5(F.concat_ws("|", F.col("file_name"), F.col("feature_index").cast("string")))


def _cell_area(res: F.Column) -> F.Column:
    s = F.lit(0.002) * F.pow(F.lit(7.0), (F.lit(9) - res) / 2.0)
    return F.lit(1.5 * math.sqrt(3.0)) * s * s


def _metrics(sample: DataFrame) -> DataFrame:
    per = (sample.select(G.polygon_area(F.col("geom")).alias("area"))
           .withColumn("resolution", F.explode(F.sequence(F.lit(grid.MIN_RES), F.lit(grid.MAX_RES))))
           .withColumn("cell_area", _cell_area(F.col("resolution")))
           .withColumn("cells", F.col("area") / F.col("cell_area")))
    q = F.percentile("cells", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (per.groupBy("resolution", "cell_area")
            .agg(F.count(F.lit(1)).alias("n_sampled"), F.avg("cells").alias("mean_cells"), q.alias("q"))
            .select(F.col("resolution").cast("int"), "cell_area", "n_sampled", "mean_cells",
                    F.col("q")[0].alias("p25_cells"), F.col("q")[1].alias("p50_cells"), F.col("q")[2].alias("p75_cells"))
            .orderBy("resolution"))


def resolution_metrics(zones: DataFrame, sample_rows: int = 150) -> DataFrame:
    """Cell-count statistics of ``sample_rows`` polygons at resolutions 0..15."""
    sample = zones.withColumn("__k", _key()).orderBy("__k").limit(sample_rows)
    return _metrics(sample)


def fraction_sample(zones: DataFrame, fraction: float) -> DataFrame:
    """Polygons whose key hash falls below ``fraction`` of the hash range."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("sample fraction must be in (0, 1]")
    threshold = format(min(int(fraction * 16 ** 8), 16 ** 8 - 1) if fraction < 1 else 16 ** 8 - 1, "08x")
    cond = F.substring(_key(), 1, 8) < F.lit(threshold) if fraction < 1 else F.lit(True)
    return zones.where(cond)


def optimal_resolution(zones: DataFrame, sample_fraction: float = 0.75, min_cells: float = 10.0) -> DataFrame:
    """One row: the coarsest resolution whose median sampled polygon spans at
    least ``min_cells`` cells (15 if none does), with the evidence.  Raises
    ValueError if the sample has no polygon."""
    m = _metrics(fraction_sample(zones, sample_fraction))
    if m.isEmpty():
        raise ValueError("no polygon in the sample to choose a resolution from")
    ok = m.where(F.col("p50_cells") >= min_cells)
    best = ok.agg(F.min("resolution").alias("resolution"))
    return (best.join(m, "resolution", "left")
            .select(F.coalesce(F.col("resolution"), F.lit(grid.MAX_RES)).cast("int").alias("resolution"),
                    "cell_area", "n_sampled", "p50_cells", F.lit(sample_fraction).alias("sample_fraction")))


def tessellation_profile(zones: DataFrame, resolutions=(7, 8, 9, 10)) -> DataFrame:
    """Per zone and resolution: chips made by tessellation and their core share.

    Border chips are cells an edge touches (the join's chips, before
    clipping), so a cell touched only along its rim counts as a chip here.
    """
    keys = ["feature_id", "file_name", "feature_index", "zone"]
    cells = F.col("last") - F.col("first") + 1
    profiles = [T.cover(zones, res, keys).groupBy(*keys).agg(F.sum(cells).alias("chips"), F.sum(F.when(F.col("is_core"), cells).otherwise(0)).alias("core_chips"))
                .withColumn("resolution", F.lit(res)) for res in resolutions]
    return reduce(DataFrame.unionByName, profiles).select(
        "file_name", F.col("feature_index").cast("int"), "zone", "resolution", "chips", "core_chips",
        (F.col("core_chips") / F.col("chips")).alias("core_share"))

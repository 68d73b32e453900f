import math

import pytest
from pyspark.sql import functions as F

from geozone.functions import grid


def test_known_cells(spark):
    df = spark.createDataFrame([(-73.964319, 40.655483), (0.0, 0.0)], "x double, y double")
    q, r = grid.axial(F.col("x"), F.col("y"), 9)
    rows = df.select(q.alias("q"), r.alias("r"), grid.point_cell("x", "y", 9).alias("c")).collect()
    assert (rows[0]["q"], rows[0]["r"]) == (-28128, 13552)
    assert rows[0]["c"] == 684539592942040304
    assert rows[1]["c"] == 684547143494533120


@pytest.mark.parametrize("res", [-1, 16, 9.0, True])
def test_resolution_rejected_before_any_job(res):
    with pytest.raises(ValueError):
        grid.point_cell("x", "y", res)


def test_null_out_of_range_and_non_finite(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (181.0, 1.0), (1.0, -90.5), (float("inf"), 0.0)],
                               "x double, y double")
    assert all(r[0] is None for r in df.select(grid.point_cell("x", "y", 9)).collect())


def test_points_lie_in_their_cell_and_ids_differ_by_resolution(spark):
    import random
    rnd = random.Random(7)
    pts = [(rnd.uniform(-74.3, -73.7), rnd.uniform(40.4, 41.0)) for _ in range(2000)]
    df = spark.createDataFrame(pts, "x double, y double")
    for res in (0, 7, 9, 12, 15):
        s = grid.edge_length(res)
        q, r = grid.axial(F.col("x"), F.col("y"), res)
        cx, cy = grid.cell_centre(q, r, res)
        rows = df.select("x", "y", cx.alias("cx"), cy.alias("cy"), grid.point_cell("x", "y", res).alias("c"),
                         grid.cell_resolution(grid.point_cell("x", "y", res)).alias("res")).collect()
        for row in rows:
            # inside the hexagon: distance to centre at most the edge length,
            # and within the inner radius across the vertical faces
            assert math.hypot(row["x"] - row["cx"], row["y"] - row["cy"]) <= s * (1 + 1e-9)
            assert abs(row["x"] - row["cx"]) <= s * math.sqrt(3) / 2 * (1 + 1e-9)
            assert row["res"] == res

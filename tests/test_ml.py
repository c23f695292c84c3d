"""Models and metrics: exact split quotas, AUC against brute force, planted signal and outliers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bookingpulse import jobs
from bookingpulse.ml import  isolation_forest


def test_isolation_forest_flags_planted_outliers(spark):
    rng = random.Random(11)
    cols = isolation_forest.IFOREST_FEATURES
    normal = [tuple(float(rng.gauss(0, 1)) for _ in cols) for _ in range(3000)]
    outliers = [tuple(12.0 + rng.random() for _ in cols) for _ in range(20)]
    schema = ", ".join(f"{c} double" for c in cols) + ", booking_complete int"
    df = spark.createDataFrame([r + (0,) for r in normal] + [r + (1,) for r in outliers], schema)
    scored = isolation_forest.isolation_forest(df, n_trees=50).cache()
    flagged = scored.filter(F.col("anomaly_flag") == -1)
    assert flagged.count() <= math.ceil(0.02 * 3020)
    worst = scored.orderBy("anomaly_score").limit(20).agg(F.sum("booking_complete")).first()[0]
    assert worst == 20


def test_anomaly_summaries_on_fixed_scores(spark):
    # A scored table made up for the test: flags and scores are given, not learned.
    rows = [("Internet", "RoundTrip", -1, -0.30, 1), ("Internet", "OneWay", 1, 0.10, 0),
            ("Mobile", "RoundTrip", -1, -0.10, 0), ("Mobile", "RoundTrip", 1, 0.20, None),
            (None, "RoundTrip", 1, 0.05, 1), ("Internet", None, -1, -0.20, 0)]
    df = spark.createDataFrame(
        [(c, t, f, s, y, "R", "O", 10, 5.0, 1) for c, t, f, s, y in rows],
        "sales_channel string, trip_type string, anomaly_flag int, anomaly_score double, booking_complete int, "
        "route string, booking_origin string, purchase_lead int, flight_duration double, total_extras_selected int")
    s = isolation_forest.anomaly_summary(df).first()
    assert (s.total_rows, s.flagged) == (6, 3)
    assert s.flagged_share == 0.5
    assert s.flagged_conversion == pytest.approx(1 / 3)
    assert s.normal_conversion == pytest.approx(1 / 2)
    seg = {(r.dimension, r.value): (r.rows, r.flagged_share)
           for r in isolation_forest.anomaly_rate_by_segment(df).collect()}
    assert seg[("sales_channel", "Internet")] == (3, pytest.approx(2 / 3))
    assert seg[("sales_channel", "Mobile")] == (2, 0.5)
    assert seg[("trip_type", "RoundTrip")] == (4, 0.5)
    assert ("sales_channel", None) not in seg
    worst = isolation_forest.worst_anomalies(df, n=2).collect()
    assert [w.anomaly_score for w in worst] == [-0.30, -0.20]


def test_scoring_walks_each_tree_to_its_leaf():
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(700, 5)), 1)
    x[::50, 2] = np.nan
    columns = isolation_forest.NODE_SCHEMA.names
    trees = [isolation_forest._grow_tree(x[rng.choice(700, size)], rng, 6) for size in (1, 2, 60, 64)]
    nodes = [Row(**dict(zip(columns, (tree, *node)))) for tree, grown in enumerate(trees) for node in grown]

    def length(row, grown):
        node = grown[0]
        while node[1] >= 0:
            node = grown[node[3] if row[node[1]] < node[2] else node[4]]
        return node[6] + isolation_forest.average_path_length([node[5]])[0]

    found = isolation_forest._mean_paths(x, *isolation_forest._forest_levels(nodes))
    assert found == pytest.approx([sum(length(row, grown) for grown in trees) / len(trees) for row in x])


def test_anomaly_cut_reads_only_the_scores(spark, small_dir):
    scored = jobs.isolation_forest_scores(spark, small_dir, n_trees=5)
    assert scored.select("anomaly_score").inputFiles()
    plan = scored.select("anomaly_score")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<raw_score:double>" in plan

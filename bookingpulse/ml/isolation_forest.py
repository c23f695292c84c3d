"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

1. Sampling. Each tree grows on ``m = min(256, N)`` rows drawn without
   replacement. A seeded hash first keeps a uniform pool of about
   ``2 * trees * m`` rows (all rows when the table is smaller); each tree then
   keeps the ``m`` pool rows with the smallest hash of (seed, tree, row). A
   uniform subset of a uniform subset is uniform, and the fact table is never
   multiplied by the number of trees: only the bounded pool is.
2. Growing. ``groupBy("tree_id").applyInPandas`` grows one tree per group on
   its ``m`` rows with NumPy, seeded by (seed, tree): a random feature among
   those not constant in the node, a uniform split point, depth limit
   ``ceil(log2 m)``. A tree has at most ``2m - 1`` nodes.
3. Scoring. The forest (trees x nodes, bounded by the parameters, not by the
   data) is broadcast and every row is scored in Arrow batches with
   ``mapInPandas``: path length is depth plus ``c(leaf size)``, and
   ``raw = -2^(-mean path / c(m))``.
4. The cut. ``anomaly_score = raw - percentile(raw, contamination)``, the
   exact percentile with linear interpolation, found by histogram refinement
   rather than in one aggregation buffer; rows below 0 are flagged -1, the
   rest 1.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookingpulse.functions.quantile import exact_quantile
from bookingpulse.session import written

# The tree-growing and scoring functions run in Python workers; ship them by
# value so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IFOREST_FEATURES = [
    "num_passengers",
    "length_of_stay",
    "flight_hour",
    "wants_extra_baggage",
    "wants_preferred_seat",
    "wants_in_flight_meals",
    "flight_duration",
    "is_weekend_flight",
    "total_extras_selected",
    "is_long_haul",
]

_EULER_GAMMA = 0.5772156649

#: Rows that walk through all trees at once.
ROWS_AT_ONCE = 256

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path_length(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node_id, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
        if parent is not None:
            nodes[parent][3 if side == "left" else 4] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        part = x[idx]
        with np.errstate(invalid="ignore"):
            lo, hi = np.nanmin(part, axis=0), np.nanmax(part, axis=0)
        usable = np.flatnonzero(np.isfinite(lo) & np.isfinite(hi) & (hi > lo))
        if usable.size == 0:
            continue
        feature = int(rng.choice(usable))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = part[:, feature] < threshold
        nodes[node_id][1], nodes[node_id][2] = feature, threshold
        stack.append((idx[~go_left], depth + 1, node_id, "right"))
        stack.append((idx[go_left], depth + 1, node_id, "left"))
    return [tuple(n) for n in nodes]


def _unit(*cols) -> F.Column:
    """A seeded pseudo-random number in [0, 1) from a hash of ``cols``."""
    return (F.abs(F.xxhash64(*cols)) % F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_for_trees(rows: DataFrame, features: list[str], n_trees: int, sample_size: int, seed: int,
                     total_rows: int) -> DataFrame:
    """(tree_id, features...) with ``min(sample_size, N)`` rows per tree, drawn without replacement.

    Only the pool (about ``2 * trees * m`` rows) is expanded per tree, and only
    about ``3m`` candidates per tree survive the hash filter before the shuffle
    that ranks them.
    """
    m = min(sample_size, total_rows)
    key = F.xxhash64(*[F.col(c) for c in rows.columns])
    pool_fraction = min(1.0, 2.0 * n_trees * m / max(total_rows, 1))
    pool_rows = pool_fraction * total_rows
    keep_fraction = min(1.0, 3.0 * m / max(pool_rows, 1.0))
    pool = rows.select(*features, key.alias("_key"))
    if pool_fraction < 1.0:
        pool = pool.filter(_unit(F.lit(seed), F.col("_key")) < F.lit(pool_fraction))
    per_tree = pool.withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    per_tree = per_tree.withColumn("_draw", _unit(F.lit(seed + 1), F.col("tree_id"), F.col("_key")))
    if keep_fraction < 1.0:
        per_tree = per_tree.filter(F.col("_draw") < F.lit(keep_fraction))
    order = Window.partitionBy("tree_id").orderBy("_draw", "_key")
    ranked = per_tree.withColumn("_r", F.row_number().over(order))
    return ranked.filter(F.col("_r") <= m).select("tree_id", *features)


def fit_forest(rows: DataFrame, features: list[str] | None = None, n_trees: int = 200, sample_size: int = 256,
               seed: int = 42) -> tuple[DataFrame, int]:
    """Grow the forest on the executors; returns the node table and m."""
    features = features or IFOREST_FEATURES
    total = rows.count()
    m = min(sample_size, total)
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    sample = sample_for_trees(rows, features, n_trees, sample_size, seed, total)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        x = pdf[features].to_numpy(dtype="float64", na_value=np.nan)
        rng = np.random.default_rng([seed, tree_id])
        nodes = _grow_tree(x, rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node_id", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32", "left": "int32",
                           "right": "int32", "size": "int32", "depth": "int32"})

    nodes = sample.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    return nodes, m


def _forest_levels(node_rows) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Pack the node table for vectorised scoring: the tests of each level of all trees, and the path lengths below the last.

    Level ``d`` has ``2**d`` places for each tree. A row at place ``k`` goes on to place
    ``2 * k + 1`` if its feature is below the threshold, else to ``2 * k``. A leaf above
    the last level fills all places under it with its path length, so every row can take
    the same number of steps without testing for leaves.
    """
    pdf = pd.DataFrame([r.asDict() for r in node_rows])
    trees, width, steps = int(pdf["tree_id"].max()) + 1, int(pdf["node_id"].max()) + 1, int(pdf["depth"].max())
    place = np.zeros(trees * width, dtype=np.int64)
    place[::width] = np.arange(trees)
    path = np.zeros(trees << steps)
    levels = []
    for depth in range(steps + 1):
        part = pdf[pdf["depth"] == depth]
        first = part["tree_id"].to_numpy() * width
        at = place[first + part["node_id"].to_numpy()]
        leaf = part["feature"].to_numpy() < 0
        path.reshape(trees << depth, -1)[at[leaf]] = (depth + average_path_length(part["size"].to_numpy()[leaf]))[:, None]
        feature, threshold = np.zeros(trees << depth, dtype=np.int64), np.zeros(trees << depth)
        inner, at, first = part[~leaf], at[~leaf], first[~leaf]
        feature[at], threshold[at] = inner["feature"], inner["threshold"]
        place[first + inner["left"].to_numpy()] = 2 * at + 1
        place[first + inner["right"].to_numpy()] = 2 * at
        levels.append((feature, threshold))
    return levels[:steps], path


def _mean_paths(x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], path: np.ndarray) -> np.ndarray:
    """Each row's path length, averaged over the trees; a few rows at a time, so that the work stays in the cache."""
    found = np.empty(len(x))
    trees = np.arange(len(path) >> len(levels))
    for start in range(0, len(x), ROWS_AT_ONCE):
        part = x[start: start + ROWS_AT_ONCE]
        values, offsets = part.ravel(), (np.arange(len(part)) * x.shape[1])[:, None]
        node = np.broadcast_to(trees, (len(part), len(trees)))
        for feature, threshold in levels:
            below = values.take(feature.take(node) + offsets) < threshold.take(node)
            node = 2 * node
            node += below
        found[start: start + ROWS_AT_ONCE] = path.take(node).mean(axis=1)
    return found


def score_rows(rows: DataFrame, nodes: DataFrame, m: int, features: list[str] | None = None) -> DataFrame:
    """Add ``raw_score`` = -2^(-mean path length / c(m)) to every row.

    The node table is bounded by trees x (2m - 1) rows; it is collected once and
    broadcast to the scoring tasks.
    """
    features = features or IFOREST_FEATURES
    spark = rows.sparkSession
    forest = spark.sparkContext.broadcast(_forest_levels(nodes.collect()))
    c_m = float(average_path_length([m])[0]) or 1.0

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            x = np.stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in columns], axis=1)
            yield pd.Series(-np.power(2.0, -_mean_paths(x, *forest.value) / c_m))

    return rows.withColumn("raw_score", score(*[F.col(c).cast("double") for c in features]))


def isolation_forest(rows: DataFrame, features: list[str] | None = None, n_trees: int = 200,
                     sample_size: int = 256, contamination: float = 0.02, seed: int = 42) -> DataFrame:
    """Add ``anomaly_flag`` (-1 anomalous, 1 normal) and ``anomaly_score`` (lower is worse)."""
    features = features or IFOREST_FEATURES
    nodes, m = fit_forest(rows, features, n_trees, sample_size, seed)
    # Scored once and stored: the cut below scans the scores a few times, and only
    # that column of the Parquet files.
    scored = written(score_rows(rows, nodes, m, features), "anomaly-scores")
    cut = exact_quantile(scored, "raw_score", contamination)
    return scored.withColumn("anomaly_score", F.col("raw_score") - F.lit(cut)).select(
        *rows.columns,
        F.when(F.col("anomaly_score") < 0, F.lit(-1)).otherwise(F.lit(1)).alias("anomaly_flag"),
        "anomaly_score",
    )


def anomaly_summary(scored: DataFrame) -> DataFrame:
    """Rows, flagged rows and share, conversion of flagged and of normal rows."""
    flagged = F.col("anomaly_flag") == -1
    return scored.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(flagged).alias("flagged"),
        F.avg(F.when(flagged, F.col("booking_complete"))).alias("flagged_conversion"),
        F.avg(F.when(F.col("anomaly_flag") == 1, F.col("booking_complete"))).alias("normal_conversion"),
    ).select("total_rows", "flagged", F.try_divide(F.col("flagged").cast("double"), F.col("total_rows"))
             .alias("flagged_share"), "flagged_conversion", "normal_conversion")


def anomaly_rate_by_segment(scored: DataFrame, dimensions: tuple[str, ...] = ("sales_channel", "trip_type")
                            ) -> DataFrame:
    """Rows and flagged share per non-null value of each dimension."""
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                        for d in dimensions])
    return (
        scored.select(F.inline(entries), "anomaly_flag")
        .filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.avg((F.col("anomaly_flag") == -1).cast("double")).alias("flagged_share"))
    )


WORST_COLUMNS = ["route", "booking_origin", "sales_channel", "purchase_lead", "flight_duration",
                 "total_extras_selected", "booking_complete", "anomaly_score"]


def worst_anomalies(scored: DataFrame, n: int = 10) -> DataFrame:
    """The n flagged rows with the lowest score, lowest first."""
    return scored.filter(F.col("anomaly_flag") == -1).orderBy("anomaly_score").limit(n).select(*WORST_COLUMNS)

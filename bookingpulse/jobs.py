"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **params)``. ``data_dir`` is
the folder holding ``booking_attempts.parquet`` and the other tables. Jobs that
write (the warehouse, CSV staging, the incident log, streaming sinks) write
under the shared folder named by ``spark.checkpoint.dir`` unless given an
explicit location.

Jobs on bookings deduplicate the raw attempts. With ``warehouse_dir``, a folder
that ``load_bookings_warehouse`` filled, they scan the stored table instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.ml import backtest, classifier, effects, encoding, split, stored_classifier
from bookingpulse.ml import isolation_forest as iforest
from bookingpulse.ml import metrics as ml_metrics
from bookingpulse.operators import conversion, fares, feed, features, health, incidents, quality, routes, segments, significance, weekly
from bookingpulse.operators.dedupe import deduplication_counts, distinct_bookings
from bookingpulse.plans import monitoring, report
from bookingpulse.schema import BUSINESS_COLUMNS, MIN_BOOKINGS
from bookingpulse.session import checkpointed, new_run_folder, written
from bookingpulse.sources import extracts, warehouse
from bookingpulse.sources.tables import (
    read_attempts,
    read_business_rows,
    read_extract_lines,
    read_fare_quotes,
    read_incident_log,
    read_watchlist,
    table_path,
    watchlist_routes,
)
from bookingpulse.streaming import attempts as attempts_stream
from bookingpulse.streaming import incident_monitor, refresh


def bookings(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Deduplicated bookings (B): distinct rows of the 14 business columns, or the stored ones."""
    if warehouse_dir:
        return warehouse.read_bookings_table(spark, warehouse_dir).select(*BUSINESS_COLUMNS)
    return distinct_bookings(read_attempts(spark, data_dir))


def featured_bookings(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Deduplicated bookings with their five features, or the stored ones."""
    if warehouse_dir:
        return warehouse.read_bookings_table(spark, warehouse_dir)
    return features.engineer_features(distinct_bookings(read_attempts(spark, data_dir)))


def shared_cells(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The conversion cells of the deduplicated bookings, computed once and checkpointed.

    Route diagnostics read this small aggregate in several branches; the eager
    checkpoint (to the shared checkpoint folder) makes them share one
    deduplication and cuts the lineage, so a lost executor does not redo it.
    """
    return checkpointed(conversion.conversion_cells(bookings(spark, data_dir, warehouse_dir)))


# Conversion KPIs --------------------------------------------------------------------------

def conversion_cells(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return conversion.conversion_cells(bookings(spark, data_dir, warehouse_dir))


def overall_conversion(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return conversion.overall_conversion(bookings(spark, data_dir, warehouse_dir))


def conversion_by_channel(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return conversion.conversion_by_channel(bookings(spark, data_dir, warehouse_dir))


def conversion_by_trip_type(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return conversion.conversion_by_trip_type(bookings(spark, data_dir, warehouse_dir))


def conversion_by_route(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                        warehouse_dir: str | None = None) -> DataFrame:
    return conversion.conversion_by_route(bookings(spark, data_dir, warehouse_dir), min_bookings)


def conversion_by_lead(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return conversion.conversion_by_lead(bookings(spark, data_dir, warehouse_dir))


def monitored_routes(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                     warehouse_dir: str | None = None) -> DataFrame:
    return conversion.monitored_routes(bookings(spark, data_dir, warehouse_dir), min_bookings)


def top_routes(spark: SparkSession, data_dir: str, k: int = 10, min_bookings: int = MIN_BOOKINGS,
               warehouse_dir: str | None = None) -> DataFrame:
    return conversion.top_routes(bookings(spark, data_dir, warehouse_dir), k, min_bookings)


def bottom_routes(spark: SparkSession, data_dir: str, k: int = 10, min_bookings: int = MIN_BOOKINGS,
                  warehouse_dir: str | None = None) -> DataFrame:
    return conversion.bottom_routes(bookings(spark, data_dir, warehouse_dir), k, min_bookings)


def route_search(spark: SparkSession, data_dir: str, term: str = "", min_bookings: int = MIN_BOOKINGS,
                 warehouse_dir: str | None = None) -> DataFrame:
    return conversion.route_search(bookings(spark, data_dir, warehouse_dir), term, min_bookings)


# Route drill-downs ------------------------------------------------------------------------

def dominant_origin(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return routes.dominant_origin(bookings(spark, data_dir, warehouse_dir))


def dominant_origin_cell(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return routes.dominant_origin_cell(bookings(spark, data_dir, warehouse_dir))


def origin_baseline(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return routes.origin_baseline(bookings(spark, data_dir, warehouse_dir))


def channel_mix(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return routes.channel_mix(bookings(spark, data_dir, warehouse_dir))


def route_averages(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return routes.route_averages(bookings(spark, data_dir, warehouse_dir))


def route_slice(spark: SparkSession, data_dir: str, list_name: str = "zero_conversion_review",
                warehouse_dir: str | None = None) -> DataFrame:
    chosen = watchlist_routes(read_watchlist(spark, data_dir), list_name)
    return routes.route_slice(bookings(spark, data_dir, warehouse_dir), chosen)


def peer_origin_conversion(spark: SparkSession, data_dir: str,
                           list_name: str = "zero_conversion_review", warehouse_dir: str | None = None) -> DataFrame:
    chosen = watchlist_routes(read_watchlist(spark, data_dir), list_name)
    return routes.peer_origin_conversion(shared_cells(spark, data_dir, warehouse_dir), chosen)


def zero_conversion_drilldown(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                              warehouse_dir: str | None = None) -> DataFrame:
    return routes.zero_conversion_drilldown(bookings(spark, data_dir, warehouse_dir), min_bookings)


# Significance and impact ------------------------------------------------------------------

def segment_binomial_test(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return significance.segment_binomial_test(shared_cells(spark, data_dir, warehouse_dir))


def route_significance(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                       warehouse_dir: str | None = None) -> DataFrame:
    return significance.route_significance(shared_cells(spark, data_dir, warehouse_dir), min_bookings)


def route_impact(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                 warehouse_dir: str | None = None) -> DataFrame:
    return significance.route_impact(shared_cells(spark, data_dir, warehouse_dir), min_bookings)


def significant_drops(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                      warehouse_dir: str | None = None) -> DataFrame:
    return significance.significant_drops(significance.route_impact(shared_cells(spark, data_dir, warehouse_dir), min_bookings))


def top_incidents(spark: SparkSession, data_dir: str, k: int = 5, min_bookings: int = MIN_BOOKINGS,
                  warehouse_dir: str | None = None) -> DataFrame:
    return significance.top_incidents(significance.route_impact(shared_cells(spark, data_dir, warehouse_dir), min_bookings), k)


def impact_summary(spark: SparkSession, data_dir: str, list_name: str = "impact_review",
                   warehouse_dir: str | None = None) -> DataFrame:
    chosen = watchlist_routes(read_watchlist(spark, data_dir), list_name)
    return significance.impact_summary(shared_cells(spark, data_dir, warehouse_dir), chosen)


def route_significance_adjusted(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                                warehouse_dir: str | None = None) -> DataFrame:
    return significance.adjust_bonferroni(significance.route_impact(shared_cells(spark, data_dir, warehouse_dir), min_bookings))


def origin_significance(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return significance.origin_significance(shared_cells(spark, data_dir, warehouse_dir))


def route_root_cause(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                     warehouse_dir: str | None = None) -> DataFrame:
    return significance.route_root_cause(shared_cells(spark, data_dir, warehouse_dir), min_bookings)


def channel_gap(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return significance.channel_gap(conversion.conversion_cells(bookings(spark, data_dir, warehouse_dir)))


def _with_outcome(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return bookings(spark, data_dir, warehouse_dir).where(F.col("booking_complete").isin(0, 1))


def abandonment_hotspots(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return segments.abandonment_hotspots(_with_outcome(spark, data_dir, warehouse_dir))


def conversion_effects(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return effects.conversion_effects(_with_outcome(spark, data_dir, warehouse_dir))


# Capture weeks and fares ------------------------------------------------------------------

def route_health_trend(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    return weekly.health_trend(read_attempts(spark, data_dir), min_bookings)


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.change_drivers(read_attempts(spark, data_dir))


def route_lost_revenue(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    return fares.lost_revenue(route_impact(spark, data_dir, min_bookings), read_attempts(spark, data_dir),
                              read_fare_quotes(spark, data_dir))


def price_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.price_curve(read_attempts(spark, data_dir), read_fare_quotes(spark, data_dir))


# Raw-data quality ------------------------------------------------------------------------

def profile_bookings(spark: SparkSession, data_dir: str, sample_dir: str | None = None) -> DataFrame:
    """Profile of the raw business rows; the first five rows, in file order, are
    written to ``sample_dir`` (default: a fresh folder under the checkpoint folder)."""
    raw = read_business_rows(spark, data_dir)
    quality.first_rows(raw, 5, quality.FILE_ORDER).write.mode("overwrite").parquet(sample_dir or new_run_folder(spark, "profile-sample"))
    return quality.profile(raw)


def negative_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_value_counts(read_business_rows(spark, data_dir))


def invalid_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_category_values(read_business_rows(spark, data_dir))


def invalid_binary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_binary_values(read_business_rows(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_count(read_business_rows(spark, data_dir))


def validate_bookings(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The validation report; it and its issue total are also written to ``report_dir``
    (default: a fresh folder under the checkpoint folder). Nothing is removed."""
    report = checkpointed(quality.validation_report(read_business_rows(spark, data_dir)))
    report_dir = report_dir or new_run_folder(spark, "validation")
    report.write.mode("overwrite").parquet(f"{report_dir}/report")
    quality.issue_total(report).write.mode("overwrite").parquet(f"{report_dir}/issue_total")
    return report


def deduplicate_bookings(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Distinct business rows; the rows before, after and removed are written as a
    one-row report to ``report_dir`` (default: a fresh folder under the checkpoint folder)."""
    raw = read_business_rows(spark, data_dir)
    report_dir = report_dir or new_run_folder(spark, "dedupe-report")
    deduplication_counts(raw).write.mode("overwrite").parquet(report_dir)
    return distinct_bookings(raw)


def featurize_bookings(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return featured_bookings(spark, data_dir, warehouse_dir)


def feed_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.delivery_quality(read_attempts(spark, data_dir))


# Extracts, warehouse and staging -----------------------------------------------------------

def extract_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.parse_errors_by_file(extracts.classify_lines(read_extract_lines(spark, data_dir)))


def ingest_booking_extracts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the extracts, write the parsed rows and the quarantine, return the parsed rows."""
    return _parsed_extracts(spark, read_extract_lines(spark, data_dir), output_dir or new_run_folder(spark, "extracts"))


def _parsed_extracts(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the parsed rows and the quarantine of raw lines under ``output_dir``; return the parsed rows."""
    classified = extracts.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    extracts.quarantine(classified).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    extracts.parsed_rows(classified).write.mode("overwrite").parquet(f"{output_dir}/raw_bookings")
    classified.unpersist()
    return spark.read.parquet(f"{output_dir}/raw_bookings")


def monitor_extract_files(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """From a folder of raw CSV extract files to the monitoring summary.

    The files' lines are parsed, malformed ones quarantined with file, line number and text,
    and the rows validated, deduplicated and stored as the bookings table of ``warehouse_dir``
    (default: a fresh folder under the checkpoint folder), which they replace in full. The
    summary is computed from that table.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    lines = extracts.read_extract_files(spark, data_dir, f"{warehouse_dir}/landed_lines")
    warehouse.load_bookings(spark, _parsed_extracts(spark, lines, warehouse_dir), warehouse_dir)
    return monitoring.monitoring_summary(bookings(spark, data_dir, warehouse_dir))


def load_bookings_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    return warehouse.load_bookings(spark, read_attempts(spark, data_dir), warehouse_dir)


def verify_warehouse_load(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    warehouse.load_bookings(spark, read_attempts(spark, data_dir), warehouse_dir)
    return warehouse.verify_load(spark, warehouse_dir)


def export_bookings_csv(spark: SparkSession, data_dir: str, path: str | None = None,
                        warehouse_dir: str | None = None) -> DataFrame:
    path = path or new_run_folder(spark, "bookings-csv")
    warehouse.write_csv_stage(featured_bookings(spark, data_dir, warehouse_dir), path)
    return warehouse.read_csv_stage(spark, path)


# Incident log ------------------------------------------------------------------------------

def log_incidents(spark: SparkSession, data_dir: str, log_path: str | None = None,
                  min_bookings: int = MIN_BOOKINGS, warehouse_dir: str | None = None) -> DataFrame:
    """Append new incidents to a log seeded from the given incident_log; return the added rows.

    Without ``log_path`` the log is a fresh copy under the checkpoint folder, so
    the given table is never modified.
    """
    log_path = log_path or new_run_folder(spark, "incident-log")
    incidents.ensure_log(spark, log_path, read_incident_log(spark, data_dir))
    impact = significance.route_impact(shared_cells(spark, data_dir, warehouse_dir), min_bookings)
    _, added = incidents.log_incidents(spark, impact, log_path)
    return added


def monitor_booking_feed(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each significant drop of the attempt feed, logged on the day it first shows."""
    return incident_monitor.monitor_feed(read_attempts(spark, data_dir), state_dir or new_run_folder(spark, "feed-monitor"))


def incident_reconciliation(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Logged incidents beside their routes' current impact, with closing candidates."""
    log = read_incident_log(spark, data_dir)
    impact = significance.impact_summary(shared_cells(spark, data_dir, warehouse_dir), log.select("route"))
    return incidents.reconcile_incidents(log, impact)


def incident_timeline(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return incidents.incident_timeline(read_incident_log(spark, data_dir), limit)


def incident_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_kpis(read_incident_log(spark, data_dir))


def incident_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_facets(read_incident_log(spark, data_dir))


def incident_filter(spark: SparkSession, data_dir: str, severities=None, statuses=None) -> DataFrame:
    return incidents.filter_incidents(read_incident_log(spark, data_dir), severities, statuses).select(
        "id", "route", "severity", "status", "estimated_lost_bookings")


def export_incidents(spark: SparkSession, data_dir: str, path: str | None = None, severities=None,
                     statuses=None) -> DataFrame:
    path = path or new_run_folder(spark, "incidents-csv")
    return incidents.export_incidents(read_incident_log(spark, data_dir), path, severities, statuses)


# Health, report and monitoring views -------------------------------------------------------

def health_score(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                 warehouse_dir: str | None = None) -> DataFrame:
    cells = shared_cells(spark, data_dir, warehouse_dir)
    return health.health_score(conversion.overall_from_cells(cells), significance.route_impact(cells, min_bookings),
                               significance.channel_gap(cells))


def recommendations(spark: SparkSession, data_dir: str, min_bookings: int = MIN_BOOKINGS,
                    warehouse_dir: str | None = None) -> DataFrame:
    cells = shared_cells(spark, data_dir, warehouse_dir)
    impact = checkpointed(significance.route_impact(cells, min_bookings))
    score = health.health_score(conversion.overall_from_cells(cells), impact, significance.channel_gap(cells))
    return health.recommendations(score, significance.significant_drops(impact))


def monitoring_summary(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return monitoring.monitoring_summary(bookings(spark, data_dir, warehouse_dir))


def route_intelligence_view(spark: SparkSession, data_dir: str, term: str = "", min_bookings: int = MIN_BOOKINGS,
                            k: int = 15, warehouse_dir: str | None = None) -> DataFrame:
    return monitoring.route_intelligence_view(bookings(spark, data_dir, warehouse_dir), term, min_bookings, k)


def executive_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     warehouse_dir: str | None = None) -> DataFrame:
    """The report lines; also saved as a timestamped text file under ``output_dir``."""
    import datetime

    lines = report.executive_report(shared_cells(spark, data_dir, warehouse_dir))
    stamp = datetime.datetime.now().strftime("%Y%m%d_%H%M")
    report.save_report(lines, output_dir or new_run_folder(spark, "reports"), stamp)
    return lines


# Models --------------------------------------------------------------------------------------

def _stand_in_scores(b: DataFrame) -> DataFrame:
    """Rows scored by their origin's baseline, labelled by the outcome, predicted at the mean label."""
    baseline = routes.origin_baseline(b).select("booking_origin", F.col("baseline_rate").alias("score"))
    rows = b.filter(F.col("booking_complete").isin(0, 1) & F.col("booking_origin").isNotNull())
    scored = rows.join(baseline, "booking_origin").select(F.col("booking_complete").alias("label"), "score")
    mean_label = scored.agg(F.avg("label")).scalar()
    return scored.withColumn("prediction", F.when(F.col("score") >= mean_label, F.lit(1)).otherwise(F.lit(0)))


def classification_metrics(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return ml_metrics.classification_report(_stand_in_scores(bookings(spark, data_dir, warehouse_dir)))


def roc_auc(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return ml_metrics.roc_auc(_stand_in_scores(bookings(spark, data_dir, warehouse_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return ml_metrics.approx_roc_auc(_stand_in_scores(bookings(spark, data_dir, warehouse_dir)))


def encode_features(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    encoded, _ = encoding.encode_features(featured_bookings(spark, data_dir, warehouse_dir))
    return encoded


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42,
                     warehouse_dir: str | None = None) -> DataFrame:
    return split.stratified_split(checkpointed(featured_bookings(spark, data_dir, warehouse_dir)), test_share=test_share,
                                  seed=seed)


def _trained(spark: SparkSession, data_dir: str, num_trees: int, max_depth: int, seed: int,
             warehouse_dir: str | None = None):
    featured = checkpointed(featured_bookings(spark, data_dir, warehouse_dir))
    spec = encoding.fit_feature_spec(featured)
    parted = spec.with_vectors(split.stratified_split(featured, seed=seed))
    model = classifier.train_forest(parted.filter(F.col("split") == "train"), num_trees, max_depth, seed)
    return model, spec, parted


def _test_predictions(spark: SparkSession, data_dir: str, num_trees: int, max_depth: int, seed: int,
                      warehouse_dir: str | None = None) -> DataFrame:
    from bookingpulse.schema import FEATURED_COLUMNS

    model, _, parted = _trained(spark, data_dir, num_trees, max_depth, seed, warehouse_dir)
    return checkpointed(classifier.score(model, parted.filter(F.col("split") == "test"), FEATURED_COLUMNS))


def train_conversion_classifier(spark: SparkSession, data_dir: str, num_trees: int = 300, max_depth: int = 10,
                                seed: int = 42, report_dir: str | None = None,
                                warehouse_dir: str | None = None) -> DataFrame:
    """Forest trained on the train split; probability and prediction for every test row.

    Accuracy, ROC AUC and the per-class report of the test predictions are
    written as Parquet to ``report_dir`` (default: a fresh folder under the
    checkpoint folder).
    """
    predictions = _test_predictions(spark, data_dir, num_trees, max_depth, seed, warehouse_dir)
    report_dir = report_dir or new_run_folder(spark, "classifier-report")
    classifier.evaluation_report(predictions).write.mode("overwrite").parquet(report_dir)
    return predictions


def conversion_model_report(spark: SparkSession, data_dir: str, num_trees: int = 300, max_depth: int = 10,
                            seed: int = 42, warehouse_dir: str | None = None) -> DataFrame:
    """The trained forest's per-class report on the test split, with its ROC AUC."""
    return classifier.evaluation_report(_test_predictions(spark, data_dir, num_trees, max_depth, seed, warehouse_dir))


def conversion_model_backtest(spark: SparkSession, data_dir: str, num_trees: int = 300, max_depth: int = 10,
                              seed: int = 42) -> DataFrame:
    """How well a forest trained on earlier capture weeks ranks the bookings of each later week."""
    return backtest.weekly_backtest(read_attempts(spark, data_dir), num_trees, max_depth, seed)


def score_extract_bookings(spark: SparkSession, data_dir: str, num_trees: int = 300, max_depth: int = 10, seed: int = 42,
                           output_dir: str | None = None) -> DataFrame:
    """Train the classifier on the whole feed, store it, and score the bookings of the extracts with the stored model.

    The model, the parsed rows and the quarantine of malformed lines stay under ``output_dir``
    (default: a fresh folder under the checkpoint folder).
    """
    output_dir = output_dir or new_run_folder(spark, "extract-scores")
    stored_classifier.train_and_store(_with_outcome(spark, data_dir), f"{output_dir}/model", num_trees, max_depth, seed)
    extracted = ingest_booking_extracts(spark, data_dir, f"{output_dir}/extracts")
    return stored_classifier.score_with_stored(extracted, f"{output_dir}/model", ["file_name", "line_no", "booking_complete"])


def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 15, num_trees: int = 300,
                       max_depth: int = 10, seed: int = 42, warehouse_dir: str | None = None) -> DataFrame:
    model, spec, _ = _trained(spark, data_dir, num_trees, max_depth, seed, warehouse_dir)
    return classifier.feature_importance(model, spec.names, top_n, spark)


def isolation_forest_scores(spark: SparkSession, data_dir: str, n_trees: int = 200, seed: int = 42,
                            warehouse_dir: str | None = None) -> DataFrame:
    featured = written(featured_bookings(spark, data_dir, warehouse_dir), "featured-bookings")
    return iforest.isolation_forest(featured, n_trees=n_trees, seed=seed)


def anomaly_summary(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return iforest.anomaly_summary(isolation_forest_scores(spark, data_dir, warehouse_dir=warehouse_dir))


def anomaly_rate_by_segment(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return iforest.anomaly_rate_by_segment(isolation_forest_scores(spark, data_dir, warehouse_dir=warehouse_dir))


def worst_anomalies(spark: SparkSession, data_dir: str, n: int = 10, warehouse_dir: str | None = None) -> DataFrame:
    return iforest.worst_anomalies(isolation_forest_scores(spark, data_dir, warehouse_dir=warehouse_dir), n)


# Streams -------------------------------------------------------------------------------------

def stream_booking_attempts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the attempt feed into a deduplicated raw attempts table; return the table."""
    output_dir = output_dir or new_run_folder(spark, "attempts-stream")
    attempts_stream.ingest_attempts(spark, table_path(data_dir, "booking_attempts"), f"{output_dir}/table",
                                    f"{output_dir}/checkpoint")
    return attempts_stream.read_ingested(spark, f"{output_dir}/table")


def daily_conversion_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    output_dir = output_dir or new_run_folder(spark, "daily-stream")
    attempts_stream.run_daily_conversion(spark, table_path(data_dir, "booking_attempts"), f"{output_dir}/table",
                                         f"{output_dir}/checkpoint")
    return spark.read.parquet(f"{output_dir}/table")


def bookings_incremental_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state_dir = state_dir or new_run_folder(spark, "bookings-refresh")
    return refresh.refresh_bookings(spark, read_attempts(spark, data_dir), state_dir)

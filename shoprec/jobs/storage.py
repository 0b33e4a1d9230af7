"""Jobs that read and write files: manifests, storage listings, sinks and the monthly and training runs.

Outputs go to a fresh folder under the cluster's shared checkpoint folder; each job
returns what it wrote, read back, so the result is what a downstream reader sees.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoprec import tables
from shoprec.operators.ids import purchase_offsets
from shoprec.operators.summary import distinct_days
from shoprec.plans import daily, monthly, training
from shoprec.schemas import MONTHLY_RATING_SCHEMA, RATING_HISTORY_SCHEMA
from shoprec.session import apply_job_conf, output_dir
from shoprec.sources import catalog, delimited, manifest

log = logging.getLogger(__name__)


def _prepare(spark: SparkSession) -> None:
    apply_job_conf(spark)


def file_catalog(spark: SparkSession, data_dir: str, pattern: str = catalog.LOG_FILE_PATTERN) -> DataFrame:
    """Stored files whose whole path matches the log-file pattern."""
    _prepare(spark)
    return catalog.matching_files(tables.stored_files(spark, data_dir), pattern)


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the months the manifest names; names with no data are logged."""
    _prepare(spark)
    events = tables.shop_events(spark, data_dir)
    names = manifest.manifest_names(tables.month_manifest(spark, data_dir))
    missing = [r["source"] for r in manifest.names_without_data(events, names).collect()]
    if missing:
        log.warning("manifest names with no data: %s", missing)
    return manifest.select_sources(events, names)


def sink_per_source(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each month's ratings written to its own folder (twice: a rewrite replaces), read back."""
    _prepare(spark)
    events = tables.shop_events(spark, data_dir)
    path = output_dir(spark, "ratings-by-source", out_root)
    ratings = monthly.monthly_ratings(events)
    delimited.write_by_source(ratings, path)
    delimited.write_by_source(ratings, path)
    return delimited.read_by_source(spark, path, MONTHLY_RATING_SCHEMA)


def sink_merged(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Prepared ratings written as one merged table with one header (twice, overwriting), read back."""
    _prepare(spark)
    ratings = tables.rating_history(spark, data_dir)
    path = output_dir(spark, "merged-ratings", out_root)
    delimited.write_merged(ratings, path)
    delimited.write_merged(ratings, path)
    return delimited.read_merged(spark, path, RATING_HISTORY_SCHEMA)


def sink_day_list(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The days that have ratings, written one ISO date per line, read back as dates."""
    _prepare(spark)
    days = distinct_days(tables.rating_history(spark, data_dir)).select("day")
    path = output_dir(spark, "day-list", out_root)
    delimited.write_lines(days, "day", path)
    return spark.read.text(path).selectExpr("cast(value as date) as day")


def monthly_preprocess(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The monthly job for every manifest month: per-month files, merged table and day list."""
    _prepare(spark)
    merged, missing = monthly.monthly_preprocess(
        spark,
        tables.shop_events(spark, data_dir),
        tables.month_manifest(spark, data_dir),
        output_dir(spark, "monthly", out_root),
    )
    if missing:
        log.warning("manifest names with no data: %s", missing)
    return merged


def merge_sources(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The manifest's months written one folder each, then merged into one table with a single header."""
    _prepare(spark)
    events = tables.shop_events(spark, data_dir)
    names = manifest.manifest_names(tables.month_manifest(spark, data_dir))
    root = output_dir(spark, "merge-sources", out_root)
    delimited.write_by_source(monthly.monthly_ratings(manifest.select_sources(events, names)), f"{root}/by_source")
    return monthly.merge_sources(spark, f"{root}/by_source", names, f"{root}/merged")


def upsert_month_ratings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the manifest's months into the merged table twice; each load replaces its months."""
    _prepare(spark)
    events = tables.shop_events(spark, data_dir)
    months = tables.month_manifest(spark, data_dir)
    table = output_dir(spark, "merged-by-month", out_root)
    monthly.upsert_month_ratings(events, months, table)
    monthly.upsert_month_ratings(events, months, table)
    return monthly.read_month_table(spark, table)


def exports_to_ratings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The month files in ``exports/`` of the data folder to one ratings table whose ids mean the same in every month."""
    _prepare(spark)
    root = output_dir(spark, "merged-exports", out_root)
    merged, missing = monthly.exports_to_ratings(spark, f"{data_dir.rstrip('/')}/exports", tables.month_manifest(spark, data_dir), root)
    if missing:
        log.warning("manifest names without a file: %s", missing)
    return merged


def daily_models_from_events(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int = daily.DAY_SETTINGS.blocks) -> DataFrame:
    """Rate and merge the listed months, then train a fresh model on each day's ratings."""
    _prepare(spark)
    root = output_dir(spark, "daily-from-events", out_root)
    events, names = tables.shop_events(spark, data_dir), manifest.manifest_names(tables.month_manifest(spark, data_dir))
    merged = monthly.merge_with_common_ids(spark, events, names, root)
    return daily.daily_training_backfill(spark, merged, root, replace(daily.DAY_SETTINGS, blocks=blocks))


def restore_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings with their shifted ids mapped back to raw ids through the month minima."""
    _prepare(spark)
    events = tables.shop_events(spark, data_dir)
    names = manifest.manifest_names(tables.month_manifest(spark, data_dir))
    listed = manifest.select_sources(events, names)
    offsets = purchase_offsets(listed, monthly.ID_COLUMNS, by=["source"])
    return monthly.restore_raw_ids(monthly.monthly_ratings(listed), offsets)


def prepare_training_ratings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Training ratings from the whole log, written as tab-separated text, read back."""
    _prepare(spark)
    path = output_dir(spark, "training-ratings", out_root)
    return training.prepare_training_ratings(tables.shop_events(spark, data_dir), path)


def events_to_model(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Raw log to training ratings to a tuned, saved model with its validation error."""
    _prepare(spark)
    root = output_dir(spark, "events-to-model", out_root)
    prepared = training.prepare_training_ratings(tables.shop_events(spark, data_dir), f"{root}/ratings")
    return training.train_and_store(spark, prepared, f"{root}/models")


def ingest_monthly_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest month: its raw log path and whether to ingest it, or it is landed or missing."""
    _prepare(spark)
    return catalog.plan_ingest(tables.stored_files(spark, data_dir), tables.month_manifest(spark, data_dir))



# Answer SQL (DuckDB, tables as views under their names) stating what each job returns.

LOG_FILES_SQL = r"SELECT * FROM stored_files WHERE regexp_full_match(path, '.*\.csv(\.gz)?')"

MANIFEST_NAMES_SQL = "SELECT DISTINCT trim(source, ' ' || chr(9) || chr(10) || chr(13)) AS source FROM month_manifest"

MANIFEST_EVENTS_SQL = f"SELECT * FROM shop_events WHERE source IN ({MANIFEST_NAMES_SQL})"

MONTHLY_RATINGS_SQL = """
WITH p AS (SELECT * FROM shop_events WHERE event_type = 'purchase'),
v AS (SELECT source, user_id, product_id, COUNT(*) AS n FROM shop_events
      WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY source, user_id, product_id),
m AS (SELECT source, MIN(product_id) AS mp, MIN(category_id) AS mc, MIN(user_id) AS mu FROM p GROUP BY source)
SELECT p.source, p.event_time, p.product_id - m.mp AS product_id, p.category_id - m.mc AS category_id,
       p.user_id - m.mu AS user_id, CAST(COALESCE(v.n, 0) AS INTEGER) AS rating
FROM p
LEFT JOIN v ON p.source = v.source AND p.user_id = v.user_id AND p.product_id = v.product_id
JOIN m ON p.source = m.source
"""

MANIFEST_MONTHLY_RATINGS_SQL = f"SELECT * FROM ({MONTHLY_RATINGS_SQL}) r WHERE source IN ({MANIFEST_NAMES_SQL})"

ALL_RATING_HISTORY_SQL = "SELECT * FROM rating_history"

RATING_DAY_LIST_SQL = """
SELECT DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM rating_history WHERE event_time IS NOT NULL
"""

TRAINING_RATINGS_SQL = """
WITH v AS (SELECT user_id, product_id, COUNT(*) AS n FROM shop_events
           WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY user_id, product_id)
SELECT p.event_time,
       CAST(p.user_id - (SELECT MIN(user_id) FROM shop_events) AS INTEGER) AS user_id,
       CAST(p.product_id - (SELECT MIN(product_id) FROM shop_events) AS INTEGER) AS product_id,
       CAST(COALESCE(v.n, 0) AS INTEGER) AS rating
FROM shop_events p LEFT JOIN v ON p.user_id = v.user_id AND p.product_id = v.product_id
WHERE p.event_type = 'purchase'
"""

INGEST_PLAN_SQL = f"""
SELECT n.source, r.path AS raw_path,
       CASE WHEN l.path IS NOT NULL THEN 'landed' WHEN r.path IS NOT NULL THEN 'ingest' ELSE 'missing' END AS action
FROM ({MANIFEST_NAMES_SQL}) n
LEFT JOIN stored_files r ON r.path = 'raw/' || n.source || '.csv.gz'
LEFT JOIN stored_files l ON l.path = 'landed/' || n.source || '.csv'
"""

RAW_ID_MONTHLY_RATINGS_SQL = f"""
WITH p AS (SELECT * FROM shop_events WHERE event_type = 'purchase' AND source IN ({MANIFEST_NAMES_SQL})),
v AS (SELECT source, user_id, product_id, COUNT(*) AS n FROM shop_events
      WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY source, user_id, product_id)
SELECT p.source, p.event_time, p.product_id, p.category_id, p.user_id, CAST(COALESCE(v.n, 0) AS INTEGER) AS rating
FROM p LEFT JOIN v ON p.source = v.source AND p.user_id = v.user_id AND p.product_id = v.product_id
"""

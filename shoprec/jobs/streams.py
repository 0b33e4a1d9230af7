"""Streaming jobs over the raw event log, run until all present input is processed.

Each job starts its checkpointed queries with an ``availableNow`` trigger, waits for
them, and returns the resulting table read back as a batch DataFrame.  Run with a
processing-time trigger instead, the same queries keep the tables current.  A job that is
run again with the same ``out_root`` goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprec import tables
from shoprec.session import apply_job_conf, output_dir
from shoprec.streaming import counts, landing
from shoprec.streaming.daily_training import DailyRetrainer
from shoprec.streaming.ratings import StreamingRatings
from shoprec.streaming.trending import HourlyViews


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return tables.table_stream(spark, data_dir, tables.SHOP_EVENTS)


def stream_view_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Running view counts per user and product."""
    root = output_dir(spark, "stream-view-counts", out_root)
    query = counts.start_running_count(
        counts.view_stream(_stream(spark, data_dir)),
        ["user_id", "product_id"],
        f"{root}/changelog",
        f"{root}/checkpoint",
        "views",
    )
    query.awaitTermination()
    return counts.latest_counts(
        spark, f"{root}/changelog", ["user_id", "product_id"], "views", "user_id bigint, product_id bigint, views bigint, batch_id bigint"
    )


def stream_daily_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Events per UTC day and raw event type, late rows included."""
    root = output_dir(spark, "stream-daily-counts", out_root)
    query = counts.start_running_count(
        counts.day_type_stream(_stream(spark, data_dir)),
        ["day", "event_type"],
        f"{root}/changelog",
        f"{root}/checkpoint",
        "n_rows",
    )
    query.awaitTermination()
    return counts.latest_counts(
        spark, f"{root}/changelog", ["day", "event_type"], "n_rows", "day date, event_type string, n_rows bigint, batch_id bigint"
    )


def stream_ratings_from_events(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """View-count ratings of all purchases, kept current as events arrive."""
    live = StreamingRatings(spark, output_dir(spark, "stream-ratings", out_root))
    live.start(_stream(spark, data_dir)).awaitTermination()
    return live.ratings()


def stream_view_counts_windowed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Views per hour and product, late ones included, with running state for recent hours only."""
    counted = HourlyViews(spark, output_dir(spark, "stream-hourly-views", out_root))
    counted.start(_stream(spark, data_dir)).awaitTermination()
    return counted.views()


def retrain_touched_days(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """A fresh model for every day that new files of the stored ratings touch, and the report of all days."""
    apply_job_conf(spark)
    trainer = DailyRetrainer(spark, output_dir(spark, "daily-training", out_root))
    trainer.process(tables.table_stream(spark, data_dir, tables.RATING_HISTORY))
    return trainer.read_report()


def stream_month_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Arriving raw events landed, exactly once, into a table partitioned by month source."""
    root = output_dir(spark, "stream-month-ingest", out_root)
    events = _stream(spark, data_dir)
    query = landing.start_month_landing(events, f"{root}/landed", f"{root}/checkpoint")
    query.awaitTermination()
    return landing.read_landed_months(spark, f"{root}/landed", events.schema)


# Answer SQL (DuckDB, tables as views under their names): the final state of each stream.

FINAL_VIEW_COUNTS_SQL = """
SELECT user_id, product_id, COUNT(*) AS views FROM shop_events
WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""

FINAL_HOURLY_VIEWS_SQL = """
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, product_id, COUNT(*) AS views
FROM shop_events WHERE event_type = 'view' AND event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""

FINAL_DAILY_COUNTS_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, event_type, COUNT(*) AS n_rows
FROM shop_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

FINAL_RATINGS_SQL = f"""
SELECT p.event_time, p.user_id, p.product_id, CAST(COALESCE(v.views, 0) AS INTEGER) AS rating
FROM shop_events p LEFT JOIN ({FINAL_VIEW_COUNTS_SQL}) v ON p.user_id = v.user_id AND p.product_id = v.product_id
WHERE p.event_type = 'purchase'
"""

LANDED_EVENTS_SQL = "SELECT * FROM shop_events"

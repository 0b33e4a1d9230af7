"""Jobs over prepared ratings (``rating_history``): splits, summaries, audits and evaluation aids."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoprec import tables
from shoprec.operators import approx, evaluation, split, summary
from shoprec.session import apply_job_conf

log = logging.getLogger(__name__)

# Ratings before this UTC date train the model; later ones are scored ("later ratings").
TIME_CUT = (2029, 12, 21)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return tables.rating_history(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating once, labelled 'train' (about 80%) or 'test', repeatably (seed 42)."""
    return split.train_test_split(_ratings(spark, data_dir), 0.8, 42)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the 80/20 split."""
    return summary.split_sizes(split.train_test_split(_ratings(spark, data_dir), 0.8, 42))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four ratings in a repeatable order; the schema is logged."""
    ratings = _ratings(spark, data_dir)
    log.info("rating_history schema: %s", ratings.schema.simpleString())
    return summary.preview(ratings, 4)


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating's UTC calendar day."""
    return summary.with_day(_ratings(spark, data_dir).select("event_time"))


def day_slice(spark: SparkSession, data_dir: str, day: date = date(2029, 12, 2)) -> DataFrame:
    """One day's ratings, whichever day file brought them."""
    return summary.day_slice(_ratings(spark, data_dir), day)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with no null (or NaN) in any column."""
    return _ratings(spark, data_dir).na.drop(how="any")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users and distinct items."""
    return summary.dataset_summary(_ratings(spark, data_dir))


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days with their row counts, in date order."""
    return summary.distinct_days(_ratings(spark, data_dir))


def daily_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: ratings, users, items, rating sum and arriving files."""
    return summary.daily_rating_summary(_ratings(spark, data_dir))


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day file: rows, days covered and landing lag."""
    return summary.history_file_audit(_ratings(spark, data_dir))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rating count with approximate distinct users and items."""
    return approx.approx_dataset_summary(_ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentile of the rating values."""
    return approx.approx_quantiles(_ratings(spark, data_dir), "rating")


def time_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable ratings before the cut (train) and from the cut on (test)."""
    return split.before_and_after(split.usable(_ratings(spark, data_dir)), *TIME_CUT)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later ratings whose user or product never appears in earlier ones."""
    train, test = time_sides(spark, data_dir)
    return evaluation.cold_start_report(train, test)


def pair_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later ratings repeating a user-product pair already seen earlier."""
    train, test = time_sides(spark, data_dir)
    return evaluation.pair_leakage_report(train, test)


def mean_rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each product's mean earlier rating for later ratings."""
    train, test = time_sides(spark, data_dir)
    return evaluation.mean_rating_baseline(train, test)



# Answer SQL (DuckDB, tables as views under their names) stating what each job returns.

UTC_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"

FIRST_FOUR_RATINGS_SQL = """
SELECT * FROM rating_history
ORDER BY event_time NULLS LAST, user_id NULLS LAST, product_id NULLS LAST, rating NULLS LAST,
         category_id NULLS LAST, batch_file NULLS LAST, landed_at NULLS LAST
LIMIT 4
"""

RATING_DAYS_SQL = f"SELECT event_time, {UTC_DAY} AS day FROM rating_history"

DAY_SLICE_SQL = f"SELECT * FROM rating_history WHERE {UTC_DAY} = DATE '2029-12-02'"

COMPLETE_RATINGS_SQL = """
SELECT * FROM rating_history
WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
  AND rating IS NOT NULL AND batch_file IS NOT NULL AND landed_at IS NOT NULL
"""

DATASET_SUMMARY_SQL = """
SELECT COUNT(*) AS ratings,
       COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
       COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS items
FROM rating_history
"""

DAY_COUNTS_SQL = f"""
SELECT {UTC_DAY} AS day, COUNT(*) AS n_rows FROM rating_history
WHERE event_time IS NOT NULL GROUP BY day ORDER BY day
"""

DAILY_RATING_SUMMARY_SQL = f"""
SELECT {UTC_DAY} AS day, COUNT(*) AS ratings, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT product_id) AS items, CAST(COALESCE(SUM(rating), 0) AS BIGINT) AS rating_sum,
       COUNT(DISTINCT batch_file) AS files
FROM rating_history WHERE event_time IS NOT NULL GROUP BY day
"""

HISTORY_FILE_AUDIT_SQL = f"""
SELECT batch_file, COUNT(*) AS n_rows, MIN(day) AS first_day, MAX(day) AS last_day,
       COUNT(DISTINCT day) AS days, MAX(landed_at) AS landed_at,
       (epoch_us(MAX(landed_at)) - (CAST(MAX(day) - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000)
         / CAST(3600000000 AS DOUBLE) AS lag_hours
FROM (SELECT *, {UTC_DAY} AS day FROM rating_history) r
GROUP BY batch_file
"""

TIME_SIDES_SQL = """
WITH usable AS (SELECT * FROM rating_history
                WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL AND event_time IS NOT NULL),
tr AS (SELECT * FROM usable WHERE event_time < TIMESTAMPTZ '2029-12-21 00:00:00+00:00'),
te AS (SELECT * FROM usable WHERE event_time >= TIMESTAMPTZ '2029-12-21 00:00:00+00:00')
"""

COLD_START_REPORT_SQL = f"""
{TIME_SIDES_SQL}
SELECT COUNT(*) AS test_rows,
       COUNT(*) FILTER (WHERE u.user_id IS NULL) AS cold_user_rows,
       COUNT(*) FILTER (WHERE p.product_id IS NULL) AS cold_item_rows,
       COUNT(*) FILTER (WHERE u.user_id IS NULL OR p.product_id IS NULL) AS cold_rows
FROM te
LEFT JOIN (SELECT DISTINCT user_id FROM tr) u ON te.user_id = u.user_id
LEFT JOIN (SELECT DISTINCT product_id FROM tr) p ON te.product_id = p.product_id
"""

PAIR_LEAKAGE_REPORT_SQL = f"""
{TIME_SIDES_SQL}
SELECT COUNT(*) AS test_rows,
       COUNT(*) FILTER (WHERE s.user_id IS NOT NULL) AS leaked_rows,
       COUNT(DISTINCT CASE WHEN s.user_id IS NOT NULL THEN (te.user_id, te.product_id) END) AS leaked_pairs
FROM te
LEFT JOIN (SELECT DISTINCT user_id, product_id FROM tr) s ON te.user_id = s.user_id AND te.product_id = s.product_id
"""

MEAN_RATING_BASELINE_SQL = f"""
{TIME_SIDES_SQL},
g AS (SELECT AVG(rating) AS global_mean FROM tr),
pm AS (SELECT product_id, AVG(rating) AS m FROM tr GROUP BY product_id)
SELECT COUNT(*) AS scored, (SELECT global_mean FROM g) AS global_mean,
       SQRT(AVG(POWER(te.rating - COALESCE(pm.m, (SELECT global_mean FROM g)), 2))) AS rmse
FROM te LEFT JOIN pm ON te.product_id = pm.product_id
"""

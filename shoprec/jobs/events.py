"""Jobs over the raw event log (``shop_events``): ratings, projections, reports and checks.

Each job takes ``(spark, data_dir)``, reads the stored tables from ``data_dir`` and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec import tables
from shoprec.operators import active_users, approx, quality, ratings
from shoprec.operators.repeats import without_repeats
from shoprec.session import apply_job_conf, output_dir
from shoprec.sources.user_log import UserLog

log = logging.getLogger(__name__)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return tables.shop_events(spark, data_dir)


def ratings_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase rated by how often its buyer viewed that product, over the whole log."""
    return ratings.ratings_from_views(_events(spark, data_dir))


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four event columns the rating job reads; the scan reads only these."""
    return _events(spark, data_dir).select("event_time", "user_id", "event_type", "product_id")


def filter_event_type(spark: SparkSession, data_dir: str, value: str = "purchase") -> DataFrame:
    """Events of one type, by exact match (the filter is pushed into the Parquet scan)."""
    return ratings.filter_event_type(_events(spark, data_dir), value)


def purchaser_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of users who bought anything."""
    return ratings.purchaser_events(_events(spark, data_dir))


def attach_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its buyer's view count of the product (0 when never viewed)."""
    rated = ratings.attach_view_counts(_events(spark, data_dir))
    return rated.select("event_time", "user_id", "product_id", "category_id", "source", "views")


def view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per user and product."""
    return ratings.view_counts(_events(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per view-count rating over the whole log."""
    return ratings.rating_distribution(_events(spark, data_dir))


def repeat_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-product pairs bought more than once, with their shared rating."""
    return ratings.repeat_purchase_pairs(_events(spark, data_dir))


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most viewed products with view and viewer counts."""
    return ratings.top_viewed_products(_events(spark, data_dir), 20)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: purchases, buyers and mean view-count rating."""
    return ratings.category_summary(_events(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month source: events, purchases, buyers, products and rating spread."""
    return ratings.source_summary(_events(spark, data_dir))


def validate_events(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Check raw events: write clean and quarantined rows, return the quarantined ones with reasons."""
    root = output_dir(spark, "validated-events", out_root)
    quality.write_checked(_events(spark, data_dir), root)
    checked = quality.read_clean(spark, root).withColumn("reason", F.lit(None).cast("string")).unionByName(
        quality.read_quarantine(spark, root)
    )
    per_reason = {r["reason"]: r["n_rows"] for r in quality.reason_counts(checked).collect()}
    log.info("rows per check result: %s", per_reason)
    return quality.read_quarantine(spark, root)


def event_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and raw event type, exposing unknown and misspelt types."""
    return quality.event_type_profile(_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month file: rows timed before or after the month it stands for."""
    return quality.late_event_report(_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month file: rows logged more than once."""
    return quality.duplicate_event_report(_events(spark, data_dir))


def approx_view_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of all views, with their view counts."""
    return approx.view_heavy_hitters(_events(spark, data_dir), 0.01)


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per UTC day."""
    return approx.approx_distinct_per_day(_events(spark, data_dir), "user_id")


def remove_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without events that were logged twice, even where the repeat lost some values."""
    return without_repeats(_events(spark, data_dir))


def event_log_by_user(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The log stored by user, month by month and the last one twice, read back with the part of every row."""
    events = _events(spark, data_dir)
    stored = UserLog(spark, output_dir(spark, "events-by-user", out_root))
    months = sorted(r["source"] for r in events.select("source").distinct().collect())
    for month in [*months, *months[-1:]]:
        stored.load(events, month)
    return stored.events_with_part()


def rolling_active_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per day, about how many users were active in the last 7 and 30 days, from stored day summaries."""
    path = output_dir(spark, "active-users", out_root)
    active_users.write_summaries(active_users.day_summaries(_events(spark, data_dir)), path)
    return active_users.rolling_active_users(active_users.read_summaries(spark, path))


# Answer SQL (DuckDB, tables as views under their names) stating what each job returns.

VIEWS_PER_PAIR_SQL = """
SELECT user_id, product_id, COUNT(*) AS views FROM shop_events
WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""

RATED_PURCHASES_SQL = f"""
SELECT p.*, COALESCE(v.views, 0) AS views
FROM shop_events p
LEFT JOIN ({VIEWS_PER_PAIR_SQL}) v ON p.user_id = v.user_id AND p.product_id = v.product_id
WHERE p.event_type = 'purchase'
"""

RATINGS_FROM_VIEWS_SQL = f"""
SELECT event_time, user_id, product_id, CAST(views AS INTEGER) AS rating FROM ({RATED_PURCHASES_SQL}) r
"""

PROJECT_EVENTS_SQL = "SELECT event_time, user_id, event_type, product_id FROM shop_events"

PURCHASE_EVENTS_SQL = "SELECT * FROM shop_events WHERE event_type = 'purchase'"

PURCHASER_EVENTS_SQL = """
SELECT * FROM shop_events
WHERE user_id IN (SELECT user_id FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL)
"""

PURCHASES_WITH_VIEWS_SQL = f"""
SELECT event_time, user_id, product_id, category_id, source, CAST(views AS BIGINT) AS views
FROM ({RATED_PURCHASES_SQL}) r
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating, COUNT(*) AS purchases FROM ({RATINGS_FROM_VIEWS_SQL}) r GROUP BY rating
"""

REPEAT_PURCHASE_PAIRS_SQL = f"""
SELECT b.user_id, b.product_id, b.purchases, CAST(COALESCE(v.views, 0) AS BIGINT) AS views
FROM (SELECT user_id, product_id, COUNT(*) AS purchases FROM shop_events
      WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY user_id, product_id HAVING COUNT(*) >= 2) b
LEFT JOIN ({VIEWS_PER_PAIR_SQL}) v ON b.user_id = v.user_id AND b.product_id = v.product_id
"""

TOP_VIEWED_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views, viewers
FROM (SELECT product_id, COUNT(*) AS views, COUNT(DISTINCT user_id) AS viewers FROM shop_events
      WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY product_id) p
QUALIFY rank <= 20
"""

CATEGORY_SUMMARY_SQL = f"""
SELECT category_id, COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers, AVG(views) AS mean_rating
FROM ({RATED_PURCHASES_SQL}) r WHERE category_id IS NOT NULL GROUP BY category_id
"""

SOURCE_SUMMARY_SQL = """
WITH v AS (SELECT source, user_id, product_id, COUNT(*) AS n FROM shop_events
           WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY source, user_id, product_id),
r AS (SELECT p.source, p.user_id, p.product_id, COALESCE(v.n, 0) AS rating FROM shop_events p
      LEFT JOIN v ON p.source = v.source AND p.user_id = v.user_id AND p.product_id = v.product_id
      WHERE p.event_type = 'purchase'),
s AS (SELECT source, COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers,
             COUNT(DISTINCT product_id) AS products, COUNT(*) FILTER (WHERE rating = 0) AS zero_rated,
             SUM(rating) AS rating_sum FROM r GROUP BY source),
t AS (SELECT source, COUNT(*) AS events FROM shop_events GROUP BY source)
SELECT t.source, t.events, CAST(COALESCE(s.purchases, 0) AS BIGINT) AS purchases,
       CAST(COALESCE(s.buyers, 0) AS BIGINT) AS buyers, CAST(COALESCE(s.products, 0) AS BIGINT) AS products,
       CAST(COALESCE(s.zero_rated, 0) AS BIGINT) AS zero_rated, CAST(COALESCE(s.rating_sum, 0) AS BIGINT) AS rating_sum
FROM t LEFT JOIN s ON t.source = s.source
"""

QUARANTINED_EVENTS_SQL = """
SELECT *, CASE WHEN event_time IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user'
               WHEN product_id IS NULL THEN 'no_product' ELSE 'bad_type' END AS reason
FROM shop_events
WHERE event_time IS NULL OR user_id IS NULL OR product_id IS NULL OR event_type IS NULL
   OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')
"""

EVENT_TYPE_PROFILE_SQL = "SELECT source, event_type, COUNT(*) AS n_rows FROM shop_events GROUP BY source, event_type"

LATE_EVENT_REPORT_SQL = """
WITH m AS (SELECT * FROM (VALUES ('Jan', 1), ('Feb', 2), ('Mar', 3), ('Apr', 4), ('May', 5), ('Jun', 6),
                                 ('Jul', 7), ('Aug', 8), ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dec', 12)) t(label, month)),
b AS (SELECT e.source, e.event_time,
             make_timestamptz(2030, m.month, 1, 0, 0, 0, 'UTC') AS month_start,
             make_timestamptz(CASE WHEN m.month = 12 THEN 2031 ELSE 2030 END,
                              CASE WHEN m.month = 12 THEN 1 ELSE m.month + 1 END, 1, 0, 0, 0, 'UTC') AS month_end
      FROM shop_events e LEFT JOIN m ON e.source = m.label)
SELECT source, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE event_time < month_start) AS before_month,
       COUNT(*) FILTER (WHERE event_time >= month_end) AS after_month,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS null_time
FROM b GROUP BY source
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT source, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows
FROM (SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
             user_session, source, COUNT(*) AS n
      FROM shop_events GROUP BY ALL) d
GROUP BY source
"""

VIEW_HEAVY_HITTERS_SQL = """
SELECT product_id, COUNT(*) AS views FROM shop_events
WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY product_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM shop_events WHERE event_type = 'view' AND product_id IS NOT NULL)
"""

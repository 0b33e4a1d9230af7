"""Jobs that compact, check and restore ids from the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprec import tables
from shoprec.operators import ids
from shoprec.session import apply_job_conf


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return tables.shop_events(spark, data_dir)


def id_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month source, the minimum product, category and user id over its purchases."""
    return ids.purchase_offsets(_events(spark, data_dir), ["product_id", "category_id", "user_id"], by=["source"])


def offset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with user and product ids shifted by their minimum over the whole log."""
    events = _events(spark, data_dir).select("event_time", "event_type", "user_id", "product_id")
    return ids.shift_by_global_min(events, ["user_id", "product_id"])


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's user and product ids as 32-bit ints; an out-of-range id fails the job."""
    events = _events(spark, data_dir).select("event_time", "user_id", "product_id")
    return ids.cast_ids(events, ["user_id", "product_id"])


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct user id numbered 1..n by first appearance in time."""
    return ids.dense_ids_by_first_seen(_events(spark, data_dir), "user_id")


def dense_ids_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct user id numbered 1..n by its first row in file order."""
    return ids.dense_ids_by_file_order(_events(spark, data_dir), "user_id")


def source_user_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, raw user id to the shifted id the monthly job gives it."""
    return ids.source_user_id_map(_events(spark, data_dir))


def id_collisions_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted user ids shared by different raw users of different months."""
    return ids.id_collisions_across_sources(_events(spark, data_dir))


def id_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, nulls and 32-bit fit of each id column."""
    return ids.id_range_check(_events(spark, data_dir))


# Answer SQL (DuckDB, tables as views under their names) stating what each job returns.

PURCHASE_MINIMA_SQL = """
SELECT source, MIN(product_id) AS min_product_id, MIN(category_id) AS min_category_id, MIN(user_id) AS min_user_id
FROM shop_events WHERE event_type = 'purchase' GROUP BY source
"""

SHIFTED_EVENT_IDS_SQL = """
SELECT event_time, event_type,
       user_id - (SELECT MIN(user_id) FROM shop_events) AS user_id,
       product_id - (SELECT MIN(product_id) FROM shop_events) AS product_id
FROM shop_events
"""

NARROWED_EVENT_IDS_SQL = """
SELECT event_time, CAST(user_id AS INTEGER) AS user_id, CAST(product_id AS INTEGER) AS product_id FROM shop_events
"""

FIRST_SEEN_USER_NUMBERS_SQL = """
SELECT user_id, CAST(ROW_NUMBER() OVER (ORDER BY first_seen ASC NULLS LAST, user_id) AS INTEGER) AS dense_id
FROM (SELECT user_id, MIN(event_time) AS first_seen FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id) u
"""

SOURCE_USER_ID_MAP_SQL = """
SELECT p.source, p.user_id, p.user_id - m.min_user AS shifted_user_id
FROM (SELECT DISTINCT source, user_id FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL) p
JOIN (SELECT source, MIN(user_id) AS min_user FROM shop_events WHERE event_type = 'purchase' GROUP BY source) m
  ON p.source = m.source
"""

ID_COLLISIONS_SQL = f"""
SELECT shifted_user_id, COUNT(DISTINCT user_id) AS raw_users, COUNT(DISTINCT source) AS sources
FROM ({SOURCE_USER_ID_MAP_SQL}) m GROUP BY shifted_user_id HAVING COUNT(DISTINCT user_id) >= 2
"""

ID_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, MIN({c}) AS min_value, MAX({c}) AS max_value,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count,
       COALESCE(CAST(MAX({c}) AS HUGEINT) - CAST(MIN({c}) AS HUGEINT) <= 2147483647, false) AS fits_int
FROM shop_events"""
    for c in ("user_id", "product_id", "category_id")
)

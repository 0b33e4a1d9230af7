"""Small hand-made inputs with known answers."""

from datetime import datetime, timezone

from shoprec.schemas import EVENT_SCHEMA


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


# event_id, source, event_time, event_type, product_id, category_id, user_id
EDGE_ROWS = [
    (1, "Oct", "2019-10-01 10:00:00", "view", 1005, 9000000002, 502),
    (2, "Oct", "2019-10-01 10:01:00", "view", 1005, 9000000002, 502),
    (3, "Oct", "2019-10-01 10:02:00", "cart", 1005, 9000000002, 502),
    (4, "Oct", "2019-10-01 10:03:00", "purchase", 1005, 9000000002, 502),
    (5, "Oct", "2019-10-02 09:00:00", "view", 1005, 9000000002, 502),
    (6, "Oct", "2019-10-02 09:30:00", "view", 1001, 9000000000, 500),
    (7, "Oct", "2019-10-03 08:00:00", "purchase", 1005, 9000000002, 502),
    (8, "Oct", "2019-10-31 23:59:59", "purchase", 1003, 9000000001, 507),
    (9, "Nov", "2019-11-01 00:00:00", "view", 1003, 9000000001, 507),
    (10, "Nov", "2019-11-01 00:05:00", "view", 1009, 9000000005, 507),
    (11, "Nov", "2019-11-01 00:06:00", "purchase", 1009, 9000000005, 507),
    (12, "Nov", "2019-11-02 12:00:00", "purchase", 1005, 9000000002, 509),
]


def edge_events(spark):
    """The edge log as shop events; ``price`` carries the event id so rows can be told apart."""
    rows = [
        (ts(t), et, p, c, None, None, float(eid), u, None, src) for eid, src, t, et, p, c, u in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def events_from(spark, rows):
    """Shop events from (event_time text or None, event_type, product_id, user_id, source) tuples."""
    data = [(ts(t) if t else None, et, p, None, None, None, None, u, None, src) for t, et, p, u, src in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)

"""The rating rule against a brute-force count on random small logs."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoprec.operators import ratings
from tests.fixtures import events_from

TYPES = ["view", "purchase", "cart", "View", " purchase", "", None]
event = st.tuples(
    st.sampled_from(TYPES),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.integers(1, 3)),
    st.sampled_from(["Jan", "Feb"]),
)


def brute_force(rows, by_source):
    views = Counter(
        ((s if by_source else None), u, p) for t, p, u, s in rows if t == "view" and u is not None and p is not None
    )
    out = Counter()
    for t, p, u, s in rows:
        if t == "purchase":
            n = views[((s if by_source else None), u, p)] if u is not None and p is not None else 0
            out[(s if by_source else None, u, p, n)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, max_size=25), st.booleans())
def test_ratings_match_brute_force(spark, rows, by_source):
    df = events_from(spark, [("2030-01-01 00:00:00", t, p, u, s) for t, p, u, s in rows])
    by = ["source"] if by_source else []
    got = Counter(
        ((r["source"] if by_source else None), r["user_id"], r["product_id"], r["rating"])
        for r in ratings.ratings_from_views(df, by=by, keep=("user_id", "product_id")).collect()
    )
    assert got == brute_force(rows, by_source)

"""Repeated events against comparing all pairs, and what makes a new model replace the stored one."""

import os
import random
import re

import numpy as np
import pytest

from shoprec.jobs import events as event_jobs
from shoprec.jobs import models
from shoprec.operators.model import fit_als, load_model, save_model
from shoprec.operators.repeats import without_repeats
from tests.fixtures import ts

COLUMNS = "event_time timestamp, event_type string, product_id long, price double, source string"


def by_pairs(rows):
    timed, kept = set(r for r in rows if r[0] is not None), []
    full = lambda r: sum(v is not None for v in r)
    for a in timed:
        repeats = any(full(b) > full(a) and all(x is None or x == y for x, y in zip(a, b)) for b in timed)
        kept += [] if repeats else [a]
    return sorted(map(repr, kept + [r for r in rows if r[0] is None]))


def test_repeats_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    pick = lambda *values: rng.choice(values)
    rows = [(pick(None, *map(ts, ("2030-01-01 10:00:00", "2030-01-01 10:00:01"))), pick("view", " view", None), pick(1, 2, None), pick(1.5, None), pick("Jan", "Feb")) for _ in range(150)]
    found = without_repeats(spark.createDataFrame(rows, COLUMNS))
    normal = lambda r: (None if r[0] is None else r[0].astimezone(rows_zone), *tuple(r)[1:])
    rows_zone = ts("2030-01-01 10:00:00").tzinfo
    assert sorted(repr(normal(r)) for r in found.collect()) == by_pairs([normal(r) for r in rows])
    assert without_repeats(spark.createDataFrame([], COLUMNS)).count() == 0


def test_events_move_once_to_find_their_repeats(spark, capsys):
    without_repeats(spark.createDataFrame([], COLUMNS)).explain()
    moved = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    assert {re.sub(r"#\d+", "", keys) for keys in moved} == {"event_time"}


def test_removing_repeats_twice_changes_nothing(spark, data_root):
    once = event_jobs.remove_repeated_events(spark, os.path.join(data_root, "odd")).persist()
    again = without_repeats(once)
    assert 0 < once.count() < event_jobs.project_events(spark, os.path.join(data_root, "odd")).count()
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def ratings(spark, rating_of, users=30, products=20):
    rng = np.random.default_rng(1)
    rows = [(u, p, int(rating_of(u, p))) for u in range(users) for p in range(products) if rng.random() < 0.6]
    return spark.createDataFrame(rows, "user_id long, product_id long, rating int")


def test_windows_share_their_test_rows(spark, data_root):
    found = {r["training_window"]: r for r in models.training_window_comparison(spark, os.path.join(data_root, "sf0.001")).collect()}
    sizes = [found[w]["train_rows"] for w in ("1", "7", "28", "all")]
    assert sizes == sorted(sizes) and len({r["test_rows"] for r in found.values()}) == len({1})
    assert found["all"]["known_rows"] >= found["1"]["known_rows"]

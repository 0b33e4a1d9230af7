"""Every job runs to completion on empty tables."""

import os

import pytest

from shoprec.__main__ import available_jobs
from shoprec.schemas import EVENT_SCHEMA, MANIFEST_SCHEMA, RATING_HISTORY_SCHEMA, STORED_FILES_SCHEMA

ONE_ROW_REPORTS = {
    "dataset_summary",
    "approx_dataset_summary",
    "cold_start_report",
    "pair_leakage_report",
    "mean_rating_baseline",
    "ranking_quality",
    "rmse",
    "model_store",
    "pair_split_rmse",
    "grid_search_with_test_split",
    "train_and_store_model",
    "events_to_model",
}

# Reports with the same rows for any input: a model, a training window or a trial each.
FIXED_ROWS = {"model_promotion": 2, "training_window_comparison": 4, "als_grid_search": 12, "grid_trial_timings": 12}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in [
        ("shop_events", EVENT_SCHEMA),
        ("rating_history", RATING_HISTORY_SCHEMA),
        ("month_manifest", MANIFEST_SCHEMA),
        ("stored_files", STORED_FILES_SCHEMA),
    ]:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = available_jobs()[name](spark, empty_dir).collect()
    if name in ONE_ROW_REPORTS:
        assert len(rows) == 1
    elif name in FIXED_ROWS:
        assert len(rows) == FIXED_ROWS[name]
    elif name not in ("id_range_check", "split_sizes"):
        assert rows == []

import os

from shoprec.__main__ import available_jobs, main


def test_every_job_is_reachable_and_one_runs(spark, data_root, scratch):
    jobs = available_jobs()
    assert {"ratings_from_views", "monthly_preprocess", "train_and_store_model", "stream_view_counts"} <= set(jobs)
    out = os.path.join(scratch, "ratings")
    main(["view_counts", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).columns == ["user_id", "product_id", "views"]

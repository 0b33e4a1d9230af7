"""Run one job from the command line and write its result.

    python -m shoprec ratings_from_views /data/shop /data/out/ratings
    spark-submit --py-files shoprec.zip shoprec/__main__.py monthly_preprocess /data/shop /data/out/monthly --format csv

The job reads the stored tables under the data folder; the result is written to the
output folder (Parquet by default).  Jobs that keep their own outputs (models, landed
data, stream checkpoints) write them under ``--out-root``, where the next run replaces or
continues them; without it, to a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from shoprec.jobs import events, history, ids, models, recommendations, storage, streams
from shoprec.session import ensure_checkpoint_dir

JOB_MODULES = [events, ids, history, models, recommendations, storage, streams]


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` job function in :mod:`shoprec.jobs`."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                signature = inspect.signature(fn)
                returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
                if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="shoprec", description="Run a shoprec job and write its result.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--out-root", help="folder for the models, tables and checkpoints that the job keeps")
    parser.add_argument("--blocks", type=int, help="tasks that share the fit of a recommender; more for larger ratings")
    args = parser.parse_args(argv)
    job = jobs[args.job]
    kept = {}
    if args.out_root:
        if "out_root" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no outputs of its own, so --out-root has no use")
        kept["out_root"] = args.out_root
    if args.blocks:
        if "blocks" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} fits no recommender, so --blocks has no use")
        kept["blocks"] = args.blocks
    spark = SparkSession.builder.appName(f"shoprec-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    result = job(spark, args.data_dir, **kept)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()

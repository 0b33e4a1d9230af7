"""Per-day retraining as day files of prepared ratings arrive.

A micro-batch is not a day: it may hold part of a day, several days, or late rows of
an old day.  Every batch is first landed by day (see :mod:`shoprec.streaming.landing`);
then each day it touched is refitted from *all* of that day's landed rows, its model
replaces the day's earlier model, and its report row replaces the day's earlier row
(dynamic partition overwrite on ``day``).  Nothing carries over between days, so a
replayed batch simply refits the same days again.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoprec.sources.missing import raise_unless_missing
from shoprec.operators.model import AlsSettings
from shoprec.plans.daily import DAY_SETTINGS, REPORT_SCHEMA, day_counts, fit_days, report, side_counts, split_by_day, write_split_table
from shoprec.streaming.landing import file_stream, read_landed_days, start_day_landing
from shoprec.schemas import RATING_HISTORY_SCHEMA


log = logging.getLogger(__name__)


class DailyRetrainer:
    """Refits touched days from the landed table and keeps a per-day report table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: AlsSettings = DAY_SETTINGS,
        train_fraction: float = 0.8,
        parallelism: int = 16,
    ):
        self.spark = spark
        root = root.rstrip("/")
        self.landed = f"{root}/landed"
        self.touched_log = f"{root}/touched"
        self.checkpoint = f"{root}/checkpoint"
        self.models = f"{root}/models"
        self.reports = f"{root}/reports"
        self.split_table = f"{root}/split"
        self.settings = settings
        self.train_fraction = train_fraction
        self.parallelism = parallelism

    def refit(self, batch_id: int, days: list) -> None:
        """Refit every touched day from all of its landed rows and replace its report row.

        The touched days' labelled rows are first written to a day-partitioned split
        table (replacing those days), so each day's fit reads only its own partition,
        exactly as the backfill does.
        """
        days = sorted({d for d in days if d is not None})
        if not days:
            return
        ratings = read_landed_days(self.spark, self.landed).where(F.col("day").isin(days)).drop("day")
        split = split_by_day(ratings, self.train_fraction, self.settings.seed)
        write_split_table(split, self.split_table)
        fits = fit_days(self.spark, self.split_table, split.schema, days, self.models, self.settings, self.parallelism)
        written = self.spark.read.schema(split.schema).parquet(self.split_table).where(F.col("day").isin(days))
        rows = report(day_counts(ratings), side_counts(written), fits)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.reports)
        )
        log.info("batch %s: refitted days %s", batch_id, [d.isoformat() for d in days])

    def run_available(self, files: str, files_per_batch: int = 1) -> None:
        """Process every file now present under ``files`` (oldest first), then stop."""
        self.process(file_stream(self.spark, files, RATING_HISTORY_SCHEMA, files_per_batch))

    def process(self, arriving: DataFrame) -> None:
        """Process what the stream of ratings ``arriving`` holds now and no earlier run has seen, then stop."""
        query = start_day_landing(arriving, self.landed, self.touched_log, self.checkpoint, on_days=self.refit)
        query.awaitTermination()

    def start(self, files: str, every: str = "10 minutes", files_per_batch: int = 10) -> StreamingQuery:
        """Keep watching ``files``: every ``every``, land what arrived and refit the days it touched."""
        stream = file_stream(self.spark, files, RATING_HISTORY_SCHEMA, files_per_batch)
        return start_day_landing(
            stream, self.landed, self.touched_log, self.checkpoint, on_days=self.refit, processing_time=every
        )

    def read_report(self) -> DataFrame:
        """One row per day refitted so far (empty before the first batch)."""
        try:
            df = self.spark.read.parquet(self.reports)
        except AnalysisException as error:
            raise_unless_missing(error)
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        cols = [c.split(" ")[0] for c in REPORT_SCHEMA.split(", ")]
        return df.select(*cols)

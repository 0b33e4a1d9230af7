"""Tables that micro-batches change, exactly once.

A batch first writes its data to folders named after it, and then a small commit that lists
what is current from now on.  Readers follow the newest commit, so a half-written batch is
never seen; Spark repeats a batch that failed under the same id, and then only earlier
commits count, so nothing is added twice.  Nothing is deleted: old versions can go by the
storage's own retention rules as soon as no reader uses their commit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.sources.missing import raise_unless_missing

COMMIT_SCHEMA = "part int, version long"


def last_commit(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed batch id, of those under ``before`` if that is given."""
    folder = f"{root}/commits"
    spark.catalog.refreshByPath(folder)
    try:
        # Only the folder names are read.
        batches = spark.read.format("binaryFile").load(folder).select(F.col("batch").cast("long"))
    except AnalysisException as error:
        raise_unless_missing(error)
        return None
    return batches.where(F.lit(True) if before is None else F.col("batch") < before).select(F.max("batch")).first()[0]


def versions_at(spark: SparkSession, root: str, batch: int | None) -> dict[int, int]:
    """Part numbers and the batch that wrote each part's current version."""
    if batch is None:
        return {}
    return {r["part"]: r["version"] for r in spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits/batch={batch}").collect()}


def commit(spark: SparkSession, root: str, batch: int, versions: dict[int, int]) -> None:
    """Make batch ``batch`` and the given versions current.  The commit is one file, so it is there in full or not at all."""
    rows = spark.createDataFrame(sorted(versions.items()), COMMIT_SCHEMA).coalesce(1)
    rows.write.mode("overwrite").json(f"{root}/commits/batch={batch}")


def write_parts(rows: DataFrame, table: str, batch: int) -> None:
    """Write new versions of all parts in ``rows``, which has a column ``part``."""
    rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{table}/version={batch}")


def read_parts(spark: SparkSession, table: str, schema: str, versions: dict[int, int]) -> DataFrame:
    """The given versions of the given parts; no other folder is listed or read."""
    paths = [f"{table}/version={version}/part={part}" for part, version in sorted(versions.items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*paths)

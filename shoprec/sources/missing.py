"""Telling a table that has no data yet from one that can't be read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

NO_DATA = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def raise_unless_missing(error: AnalysisException) -> None:
    """Return if ``error`` says that the path is missing or holds no data; else raise it."""
    # A stream's output folder without a committed file has an error of its own, known by its text.
    if error.getCondition() not in NO_DATA and not str(error).startswith("Unable to infer schema"):
        raise error


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in whatever store; no file is read."""
    spark.catalog.refreshByPath(path)
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise_unless_missing(error)
        return False
    return True

"""Row keys and removals that leave most rows where they are."""

from pyspark.sql import functions as F

from shoprec.llm.storage import with_row_key, without_rows


def test_removal_is_exact(spark):
    rows = spark.range(50_000).select("id", F.lit("x").alias("_bits"))
    removed = rows.where("id % 7 = 0").select("id")
    left = without_rows(rows, removed.union(removed), "id")
    assert left.columns == rows.columns
    assert left.count() == rows.where("id % 7 != 0").count() and left.where("id % 7 = 0").isEmpty()
    assert without_rows(rows, removed.limit(0), "id").count() == 50_000


def test_every_row_has_a_lasting_key(spark, scratch):
    rows = spark.range(1000).select((F.col("id") % 3).alias("doc_id"), F.lit(5).alias("row"))
    rows.repartition(7).write.parquet(f"{scratch}/t")
    for table in (rows, spark.read.parquet(f"{scratch}/t")):
        keyed = with_row_key(table, "row")
        assert keyed.columns == ["doc_id", "row"] and keyed.select("row").distinct().count() == 1000
    assert keyed.exceptAll(with_row_key(spark.read.parquet(f"{scratch}/t").repartition(3), "row")).isEmpty()
    assert with_row_key(rows.limit(0), "row").count() == 0

"""Tasks grow in number with the data, not in size."""

from pyspark.sql import functions as F

from starforge.operators.spread import clustered, in_ranges
from starforge.sources.files import read_log_files
from starforge.specs import LOG_SCHEMA


def test_rows_of_a_key_share_a_task_of_bounded_size(spark):
    rows = spark.range(4000).withColumn("key", F.col("id") % 1000)
    told = clustered(rows, "key", rows_per_task=100).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("rows"), F.count_distinct("key").alias("keys")).collect()
    assert len(told) > 30 and max(r["rows"] for r in told) < 400
    assert sum(r["keys"] for r in told) == 1000


def test_ranges_of_keys_have_a_bounded_size(spark):
    # One key has nearly all rows.
    rows = spark.range(20_000).select(F.when(F.col("id") < 100, F.col("id")).otherwise(-1).alias("key"), "id")
    told = in_ranges(rows, "key", "id", rows_per_task=500).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in told) == 20_000 and max(r["count"] for r in told) < 2_500


def test_compressed_log_files_are_read(spark, tmp_out):
    # A made-up event.
    spark.createDataFrame([{"page": "Home", "sessionId": 1}], LOG_SCHEMA).write.json(f"{tmp_out}/log", compression="gzip")
    assert [r["page"] for r in read_log_files(spark, f"{tmp_out}/log").collect()] == ["Home"]

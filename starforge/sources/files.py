"""Readers for the raw activity-log and song-catalogue files.

Both are JSON: the log has one event per line in daily files, the catalogue
one song object per file. Files are found at any depth under a root folder
and read with an explicit schema; no inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.specs import CATALOGUE_SCHEMA, LOG_SCHEMA


def read_json_tree(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every ``*.json`` or ``*.json.gz`` file below ``root``, at any depth, with ``schema``."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{json,json.gz}")
        .option("mode", "PERMISSIVE")
        .json(root)
    )


def read_log_files(spark: SparkSession, root: str, with_file: bool = True) -> DataFrame:
    """Activity-log events from the daily JSON files under ``root``.

    ``source_file`` names the file each row came from, relative to the root
    when possible, so later steps can order or audit by file.
    """
    df = read_json_tree(spark, root, LOG_SCHEMA)
    if with_file:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def read_catalogue_files(spark: SparkSession, root: str) -> DataFrame:
    """Song catalogue records from the JSON song files under ``root``."""
    return read_json_tree(spark, root, CATALOGUE_SCHEMA)

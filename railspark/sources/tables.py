"""Parquet tables registered for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def scan_parquet(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Read a Parquet table and, when ``view`` is given, register it under that name for SQL."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def describe_columns(df: DataFrame) -> DataFrame:
    """The table's columns in order: ``ordinal`` (1-based), ``name`` and ``data_type`` (SQL type name).

    Built from the schema alone; no data is read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = StructType(
        [
            StructField("ordinal", IntegerType()),
            StructField("name", StringType()),
            StructField("data_type", StringType()),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)

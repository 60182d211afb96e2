"""Reading and writing stored tables by location.

Tables live under a base folder as ``<base>/<name>.parquet`` (landing data) or
``<base>/<layer>/<name>`` (tables this library writes).  Paths are always
arguments; nothing here knows where a deployment keeps its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed resource table, one JSON document per row.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_json", T.StringType()),
        T.StructField("resource_id", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("resource_type", T.StringType()),
    ]
)

BUNDLE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landing table ``<base>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(source_path(base, name))


def read_raw(spark: SparkSession, base: str) -> DataFrame:
    """The raw resource table with its declared column order."""
    return read_source(spark, base, "raw_resources").select(*RAW_SCHEMA.fieldNames())


def read_bundle_files(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, "bundle_files").select(*BUNDLE_FILE_SCHEMA.fieldNames())


def table_path(warehouse: str, layer: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{name}"


def read_table(spark: SparkSession, warehouse: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(warehouse, layer, name))


def overwrite_table(df: DataFrame, warehouse: str, layer: str, name: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> str:
    """Replace a stored table's rows and schema.

    Parquet overwrites are not atomic; every silver and gold table can be
    rebuilt from the raw layer, which is only ever appended to.
    """
    path = table_path(warehouse, layer, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Create an empty typed table at ``path`` unless one is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").format(fmt).save(path)
    return spark.read.schema(schema).format(fmt).load(path)

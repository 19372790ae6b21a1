"""Streaming reads of the raw sources.

A source table is streamed from its Parquet files with the declared schema (checked
against the files first). When the table is a folder, new files dropped into it are
picked up by later micro-batches; ``max_files_per_trigger`` bounds each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealmart.sources.schemas import LOG_SCHEMAS, SOURCE_SCHEMAS
from dealmart.sources.tables import check_schema, source_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_source(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the source ``name`` under ``root`` with its declared schema."""
    declared = (SOURCE_SCHEMAS | LOG_SCHEMAS)[name]
    path = source_path(root, name)
    check_schema(name, declared, spark.read.parquet(path).schema)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)

"""Reading and writing the observation tables as Parquet.

Tables are read with their declared types, never inferred. The raw table is
only appended to; tables that are replaced are stored in versions (see
``nimbus.sources.versions``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.functions.timeutil import epoch_ntz
from nimbus.schema import CITY_SCHEMA, LANDED_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw observation table (one row per fetch)."""
    return read_table(spark, path, RAW_SCHEMA)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed API responses, one row per line of a landed file."""
    return read_table(spark, path, LANDED_SCHEMA)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """The city dimension: name, country and coordinates."""
    return read_table(spark, path, CITY_SCHEMA)


def landed_lines(lines: DataFrame) -> DataFrame:
    """Text lines of landed files as (landed_file, line_no, landed_at, body).

    The landing time is the file's modification time in UTC; the text reader
    does not keep line numbers, so ``line_no`` is NULL.
    """
    modified = F.unix_micros(F.col("_metadata.file_modification_time"))
    return lines.select(
        F.col("_metadata.file_path").alias("landed_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.timestamp_add("MICROSECOND", modified, epoch_ntz()).alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files (one API response per line) as landed rows."""
    return landed_lines(spark.read.text(path))


def read_landed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of JSON-lines files as a stream of landed rows."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return landed_lines(reader.load(path))


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)


def append_raw(raw: DataFrame, path: str) -> None:
    """Append rows to the raw table at ``path`` in the raw schema; never updates."""
    append_table(conform(raw, RAW_SCHEMA), path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Split a table location into a directory and a file-name filter.

    A streaming file source watches a directory. A table stored as a folder of
    part files is watched itself, whatever its name; a table that is a single
    file is watched through its parent directory with a name filter.
    """
    base = os.path.basename(path.rstrip("/"))
    if base.endswith(".parquet") and not _is_folder(spark, path):
        return os.path.dirname(path.rstrip("/")), base
    return path, None


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of its files, with a declared schema."""
    directory, name_filter = stream_source(spark, path)
    reader = spark.readStream.schema(schema)
    if name_filter is not None:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(directory), schema)

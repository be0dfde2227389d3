"""Declared schemas and readers for the log and text tables.

Readers always pass a schema, so no job infers types from data and a stream
can be started on an empty folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw log events from the collectors: one access-log line per body.
LOG_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

# Lines typed into a text socket.
TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Whole text files as stored.
TEXT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_ts", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

# Employees of the relational source.
EMP_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

# Registry of log feeds.
FEEDS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("agent", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("log_path", T.StringType()),
    T.StructField("roll_dir", T.StringType()),
    T.StructField("channel_capacity", T.IntegerType()),
    T.StructField("transaction_capacity", T.IntegerType()),
    T.StructField("max_batch_size", T.IntegerType()),
])

SCHEMAS = {
    "log_events": LOG_EVENTS_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
    "emp": EMP_SCHEMA,
    "feeds": FEEDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or glob) of Parquet files of table ``name`` as a stream.

    The file source is replayable: offsets are file names logged in the
    query's checkpoint, so a restart neither loses nor rereads a file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_as_stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly one table file, usable as a stream source path.

    The file stream source wants a folder or glob, not a bare file; a one-file
    character class keeps the glob from matching the other tables.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from an explicit path, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)

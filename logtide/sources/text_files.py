"""Folders of stored text files read line by line.

Spark's text reader cuts lines at LF, CRLF and a lone CR, keeps blank lines,
and splits large files across tasks; lines are decoded here with U+FFFD for
invalid UTF-8. Paths come back relative to the folder read, with a leading
slash, so they can be joined to a file catalogue.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import decode_text


def _relative(path: Column, folder: str) -> Column:
    # Both the text and binary readers report qualified URIs (file:/..., hdfs://...);
    # keep what follows the folder's own last path component.
    # The URI is percent-encoded; decode it (a literal '+' stays a '+').
    decoded = F.url_decode(F.regexp_replace(path, "\\+", "%2B"))
    root = urlparse(folder).path if "://" in folder else folder.split(":", 1)[-1]
    root = "/" + root.strip("/") if root.startswith("/") else root.rstrip("/")
    return F.concat(F.lit("/"), F.substring_index(decoded, root + "/", -1))


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Files under ``folder`` that Spark's readers pass over, as they or a folder on the way begin with ``_`` or ``.``.

    Empty files, such as the marker of a finished job, have no lines to lose
    and are left out. Only what is hidden comes to the driver.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_of(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    level, found = "", []
    while len(files.globStatus(path_of(root, f"{level}*")) or ()):
        for status in files.globStatus(path_of(root, f"{level}{{_,.}}*")) or ():
            name = status.getPath().getName()
            if name.startswith("_") and "=" in name:  # a partition's folder, which is read
                continue
            inside = files.listFiles(status.getPath(), True)
            while inside.hasNext():
                file = inside.next()
                if file.getLen():
                    found.append(file.getPath().toString())
        level += "*/"
    return sorted(set(found))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``: ``path`` and ``value``.

    Spark cannot read hidden files. Rather than leave their lines out, the
    call fails and names them.
    """
    if hidden := hidden_files(spark, folder):
        raise ValueError(f"cannot read {len(hidden)} hidden files, rename them first: {', '.join(hidden[:10])}")
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder)
                .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    return raw.select(_relative(F.col("file_path"), folder).alias("path"),
                      decode_text(F.col("value").cast("binary")).alias("value"))


def line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file, blank lines included: the terminators plus one if bytes follow the last.

    Spark's file readers skip zero-length files, so a file without lines has
    no row here; join to a file catalogue to report it with 0 (see
    ``line_count_job``).
    """
    return (read_lines(spark, folder).groupBy("path")
                                     .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))

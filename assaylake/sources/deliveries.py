"""Shared helpers for ingesting delivered text files from a table or a directory."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.text import strip_bom
from assaylake.sources.locations import Location
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import plain_read_errors

ACCEPTED = "ok"

# Status of a file with null content, which Spark skips because its name or its directory's name starts with `_`.
UNREADABLE = "unreadable"

FILE_COLUMNS = ("file_id", "file_name", "delivered_at")


def is_accepted() -> Column:
    return F.col("status") == ACCEPTED


def get_rejected_files(validated: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their content and their status as `reason`."""
    return validated.filter(~is_accepted()).select(
        *FILE_COLUMNS, F.col("status").alias("reason"), "content"
    )


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files at or under `path` with `file_id` (in name order), `file_name`, `delivered_at`, `uri` and `n_bytes`.

    Names come directly from Spark's file listing in the JVM, because scans skip empty files and those must be
    reported too. `UNREADABLE` files come last and have null `n_bytes`. Dotfiles are excluded.
    """
    with plain_read_errors(path):
        scan = recursive_reader(spark).format("binaryFile").load(str(path))
    jvm = spark._jvm
    input_files = scan._jdf.inputFiles()
    as_java = getattr(jvm, "scala.jdk.javaapi.CollectionConverters").asJava
    uris = jvm.java.util.ArrayList(
        as_java(getattr(jvm, "scala.Predef").genericWrapArray(input_files))
    )
    uris.sort()
    for uri in _list_skipped_files(Location(spark, path)):
        uris.add(uri)
    if uris.isEmpty():
        raise ValueError(f"Input is empty: {path}")
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).coalesce(1)

    file_id = F.monotonically_increasing_id() + 1
    listing = uris_df.select(file_id.alias("file_id"), F.col("value").alias("uri"))
    file_metadata = scan.select(
        F.input_file_name().alias("uri"), "modificationTime", "length"
    )
    files = listing.join(file_metadata, "uri", "left").select(
        "file_id",
        F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        "uri",
        F.when(F.col("file_id") <= len(input_files), F.zeroifnull("length")).alias(
            "n_bytes"
        ),
    )
    return materialize(files).frame


def _list_skipped_files(root: Location) -> Iterator[str]:
    """Yield file URIs under `root` that Spark skips due to a `_` prefix, excluding empty markers like `_SUCCESS`."""
    dir_glob = Location(
        root.spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", root.path), parent=root
    )
    while root.file_system.globStatus((dir_glob / "*").hadoop_path):
        for skipped in root.file_system.globStatus((dir_glob / "_*").hadoop_path):
            files = root.file_system.listFiles(skipped.getPath(), True)
            while files.hasNext():
                if (file := files.next()).getLen():
                    yield file.getPath().toUri().toString()
        dir_glob /= "[^_.]*"


def read_text_files(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Read the `content` of files at or under `path`, one row per file or, with `by_line`, per non-blank line.

    An empty file produces one row with an empty string, and an unreadable file one row with null.
    """
    listing = list_files(spark, path)
    text_df = recursive_reader(spark).text(str(path), wholetext=not by_line)
    if by_line:
        text_df = text_df.filter(F.trim("value") != "")
    content = strip_bom(F.col("value"))
    non_empty = text_df.select(
        F.input_file_name().alias("uri"), content.alias("content")
    ).join(listing, "uri")
    empty = listing.filter(F.col("delivered_at").isNull()).withColumn(
        "content", F.when(F.col("n_bytes") == 0, "")
    )
    return non_empty.unionByName(empty).select(*FILE_COLUMNS, "content")

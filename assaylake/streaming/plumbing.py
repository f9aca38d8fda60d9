"""Sources and sinks shared by all streaming jobs.

Progress is checkpointed in the warehouse alongside the table, so a job restarted on the same
warehouse resumes where it stopped. By default a job processes the available data and then stops;
with a trigger interval such as "1 minute" it keeps running.

Samples can be staged years late and must still be included, so no job sets a watermark. State is
therefore kept in RocksDB, on disk and off-heap.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from assaylake import schemas
from assaylake.functions.text import strip_bom
from assaylake.session import (
    overridden_settings,
    task_count_for_rows,
    temporary_settings,
)
from assaylake.sources.locations import Location
from assaylake.sources.tables import table_path
from assaylake.sources.warehouse import LOAD, Table, Warehouse

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A backlog is processed in micro-batches of this many files, which also limits the rows per batch for a hot key.
FILES_PER_BATCH = 1_000

# By default Spark ignores files over a week older than the newest one, which could skip files copied from an archive.
MAX_FILE_AGE = "36500d"

# An upserted table is compacted into a single partition once it has accumulated this many batches.
BATCHES_BEFORE_COMPACTION = 16
BATCH_ID_COLUMN = "batch_id"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from `path`, which may be a directory or a single file."""
    return _read_file_stream(spark, path, "parquet", schema, files_per_batch)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files recursively from `path`, one row per delivered file. Empty files are skipped.

    `file_id` is a hash of the path, so it is stable when a batch is replayed.
    """
    text_df = _read_file_stream(
        spark,
        path,
        "text",
        None,
        files_per_batch,
        wholetext=True,
        recursiveFileLookup=True,
    )
    return text_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        strip_bom(F.col("value")).alias("content"),
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table as a stream. For a warehouse table, only the directories current at call time are monitored."""
    table = Warehouse(spark, data_dir).table(name)
    if not table.exists:
        return read_parquet_stream(
            spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
        )
    paths = table.paths or [(table.folder / LOAD).path]
    schema = table.read().schema
    parent = posixpath.commonprefix(paths).rpartition("/")[0]
    path_glob = (
        parent + "/{" + ",".join(path[len(parent) + 1 :] for path in paths) + "}"
    )
    if not table.partition_by:
        return _stream_reader(spark, FILES_PER_BATCH).load(path_glob, "parquet", schema)
    reader = _stream_reader(spark, FILES_PER_BATCH).option(
        "basePath", table.folder.path
    )
    return reader.load(
        path_glob, "parquet", schemas.struct_of(schema, **{LOAD: schemas.TEXT})
    ).to(schema)


def start_append(
    rows: DataFrame, warehouse: Warehouse, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics. Readers see only the files of committed batches."""
    table = warehouse.table(name)
    sink_dir = table.folder / "appended"
    if not table.exists:
        sink_dir.file_system.mkdirs(sink_dir.hadoop_path)
        table.link(sink_dir.path, rows.schema)
    return _start_query(
        rows.writeStream.format("parquet").option("path", sink_dir.path),
        warehouse,
        name,
        trigger_interval,
    )


def start_upsert(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    trigger_interval: str | None,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
    n_keys: int = 0,
) -> StreamingQuery:
    """Call `transform_batch` with each micro-batch and its id, and write the result with `upsert_batch`.

    A committed batch that is replayed after a failure is detected by its id and skipped. `n_keys` is the expected
    number of state keys. Spark fixes the number of state partitions when a checkpoint is first used.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(name)
        if is_batch_committed(table, batch_id):
            # The state store is updated only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            upsert_batch(table, transform_batch(batch_df, batch_id), batch_id, keys)

    return _start_query(
        rows.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
        trigger_interval,
        n_keys,
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    return table.labels.get("last_batch", -1) >= batch_id


def upsert_batch(
    table: Table, rows: DataFrame, batch_id: int, keys: Sequence[str] = ()
) -> None:
    """Upsert `rows`, replacing all stored rows with matching `keys`. Without keys, the rows are appended.

    Apart from periodic compaction, only the batch is written, so the cost does not grow with the table.
    `read_current` merges on read, keeping the latest batch for each key.
    """
    if len(table.paths) >= BATCHES_BEFORE_COMPACTION:
        compacted_df = _current(table).withColumn(
            BATCH_ID_COLUMN, F.lit(table.labels["last_batch"]).cast("long")
        )
        table.replace(compacted_df, BATCH_ID_COLUMN, table.labels)
    changes = rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))
    table.replace_partition(
        changes, BATCH_ID_COLUMN, batch_id, {"last_batch": batch_id, "keys": list(keys)}
    )


def read_current(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the current rows of a table maintained by `start_upsert`."""
    return _current(warehouse.table(name))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | None,
    files_per_batch: int,
    **options: bool,
) -> DataFrame:
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"Input not found: {path}")
    if source.file_system.getFileStatus(source.hadoop_path).isFile():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = re.sub(r"([^/]+)$", r"{\1}", source.path)
    return _stream_reader(spark, files_per_batch).load(
        str(path), file_format, schema, **options
    )


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def _current(table: Table) -> DataFrame:
    df = table.read()
    if len(table.paths) > 1 and table.labels["keys"]:
        batch_rank = F.rank().over(
            Window.partitionBy(*table.labels["keys"]).orderBy(F.desc(BATCH_ID_COLUMN))
        )
        df = df.withColumn(BATCH_ID_COLUMN, batch_rank).filter(
            F.col(BATCH_ID_COLUMN) == 1
        )
    return df.drop(BATCH_ID_COLUMN)


def _state_partition_settings(spark: SparkSession, n_keys: int) -> dict[str, str]:
    """Return config overrides that add state partitions if the session has too few shuffle partitions for `n_keys`."""
    n_partitions = task_count_for_rows(n_keys)
    if n_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        # A loaded state store retains its write buffers, so unload stores that are not in use.
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }


def _start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
    n_keys: int = 0,
) -> StreamingQuery:
    spark = warehouse.spark
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with temporary_settings(spark, STATE_SETTINGS), overridden_settings(
        spark, _state_partition_settings(spark, n_keys)
    ):
        return writer.option(
            "checkpointLocation", (warehouse.root / name / "_checkpoint").path
        ).start()

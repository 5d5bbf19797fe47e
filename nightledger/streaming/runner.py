"""Run streaming jobs that write to the warehouse with exactly-once semantics.

Each micro-batch is published as one release, which also records the batch ID. If the query stops
after publishing but before Spark commits its checkpoint, the replayed batch is detected and skipped.

Arbitrarily late data must still be processed, which rules out watermarks, and without them Spark's
state store would grow without bound. Jobs therefore keep their state in the published tables,
partitioned by day, so a batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightledger.schemas import DROP_ROWS, Table
from nightledger.site import get_drop_folder
from nightledger.sources.drop import (
    FILE_VERSION_KEY,
    FILE_VERSION_DDL,
    DropFolder,
    original_file_name,
    select_version_rows,
    scanned_file_name,
    get_file_versions,
)
from nightledger.sources.feeds import feed_name, transaction_lines, select_well_formed
from nightledger.storage.files import FileSystem
from nightledger.storage.incremental import append_batch
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Warehouse

# Cap the size of each micro-batch when processing a backlog.
_BYTES_PER_BATCH = 256 * 2**30
_FILES_PER_BATCH = 10_000
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Moving a file preserves its modification time, so a newly archived file may look very old.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamJob:
    """The definition of a streaming job.

    ``prepare`` filters and projects the input rows, ``apply`` writes one prepared micro-batch, and
    ``finish`` completes any deferred work once the stream has caught up.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Draft, DataFrame], None]
    finish: Callable[[Warehouse], None] = lambda _: None


def adapt_to_drop_rows(job: StreamJob) -> StreamJob:
    """Adapt a transaction job to raw drop rows by parsing them and skipping malformed lines."""
    return replace(
        job, prepare=lambda df: job.prepare(select_well_formed(transaction_lines(df)))
    )


def read_table_stream(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Stream ``<location>/<name>.parquet``, either a single file or a folder receiving new files."""
    if not FileSystem(spark, location).exists(
        path := f"{location}/{table.name}.parquet"
    ):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    # Spark can stream a single file only if its path is a glob pattern.
    return reader.parquet(f"{location}/{{{table.name}.parquet}}")


def _last_batch_key(job: StreamJob) -> str:
    """Return the key in ``Release.notes`` that holds the job's last published batch ID."""
    return f"stream_{job.name}"


def apply_batch_once(
    job: StreamJob, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> None:
    """Publish a micro-batch idempotently, skipping it if it has already been published."""
    batch_key = _last_batch_key(job)
    last_batch_id = warehouse.current().notes.get(batch_key, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"the checkpoint of {job.name} is older than its published tables"
        )
    if batch_id > last_batch_id:
        with warehouse.change() as draft:
            job.apply(draft, batch_df)
            draft.notes[batch_key] = batch_id


def start(
    job: StreamJob,
    stream_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job. Without a ``trigger_interval``, it stops once it has caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        job.prepare(stream_df)
        .writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch_once(
                job, warehouse, batch_df, batch_id
            )
        )
        .option("checkpointLocation", f"{warehouse.root}/streams/{job.name}")
        .trigger(**trigger)
        .start()
    )


def start_on_folder(
    job: StreamJob,
    folder: DropFolder,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a job on a drop folder, processing each file version exactly once.

    The stream lists both the drop folder and the archive, so it picks up files that were archived
    while it was down. A modified file that reuses a name is detected once a run has archived it.
    """
    processed_files_table = Table(f"files_of_{job.name}", FILE_VERSION_DDL)
    batch_files_table = Table(
        f"batch_of_{job.name}", "file_name string, after_batch bigint"
    )

    def select_feed_files(listing: DataFrame) -> DataFrame:
        files = listing.select(original_file_name("stored_name").alias("file_name"))
        return files.filter(feed_name().isNotNull())

    def record_batch_files(files: DataFrame, last_batch_id: int) -> DataFrame:
        """Store the batch's file names and return them, including those from earlier attempts.

        This is needed because Spark omits files that no longer exist when it replays a batch.
        """
        with warehouse.change() as metadata_draft:
            recorded_files = metadata_draft.read(batch_files_table).filter(
                F.col("after_batch") == last_batch_id
            )
            return metadata_draft.replace(
                batch_files_table,
                recorded_files.union(
                    files.select("*", F.lit(last_batch_id))
                ).distinct(),
            )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        files = record_batch_files(batch_df, draft.notes.get(_last_batch_key(job), -1))
        file_names = {row.file_name for row in files.collect()}
        raw_rows = folder.rows(file_names).union(folder.archived(files))
        file_versions = materialize(get_file_versions(raw_rows))
        if missing_file := files.join(file_versions, "file_name", "left_anti").first():
            raise FileNotFoundError(
                f"{missing_file.file_name} is neither in the drop nor in the archive"
            )
        new_versions = append_batch(
            draft,
            processed_files_table,
            file_versions.join(
                draft.read(processed_files_table), FILE_VERSION_KEY, "left_anti"
            ),
        )
        job.apply(draft, job.prepare(select_version_rows(raw_rows, new_versions)))

    def stream_file_names(path: str) -> DataFrame:
        reader = folder.spark.readStream.format("binaryFile").schema(_BINARY_FILE_DDL)
        configured_reader = reader.options(
            maxFilesPerTrigger=_FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE
        )
        return configured_reader.load(path).select(
            scanned_file_name().alias("stored_name")
        )

    FileSystem(folder.spark, folder.archive_path).make_folder(folder.archive_path)
    stream_df = stream_file_names(folder.path).union(
        stream_file_names(folder.archive_path)
    )
    return start(
        replace(job, prepare=select_feed_files, apply=process_batch),
        stream_df,
        warehouse,
        trigger_interval,
    )


def process_available_files(
    job: StreamJob, location: str, warehouse: Warehouse
) -> None:
    """Run a job that consumes drop rows over all files delivered to ``location``."""
    if folder := get_drop_folder(warehouse.spark, location):
        start_on_folder(job, folder, warehouse).awaitTermination()
    else:
        process_available_rows(job, location, DROP_ROWS, warehouse)


def process_available_rows(
    job: StreamJob, location: str, table: Table, warehouse: Warehouse
) -> None:
    """Run a job over the unprocessed rows of a table at ``location``."""
    start(
        job, read_table_stream(warehouse.spark, location, table), warehouse
    ).awaitTermination()
    job.finish(warehouse)

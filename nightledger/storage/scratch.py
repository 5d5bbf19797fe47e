"""Scratch tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing an intermediate result cuts its lineage, survives the loss of executors and gives the
optimizer its true size. Scratch lasts until the application ends, or until the enclosing
``scratch_scope`` does.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from nightledger.storage.files import FileSystem, ManagedFolder
from nightledger.storage.sizes import fits_broadcast

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_shipped_applications: set[str] = set()
_shipping_lock = Lock()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightledger-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "nightledger")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(spark)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    package = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        # A package that is not a directory came from an archive, which Spark already distributes.
        if sc.applicationId in _shipped_applications or not package.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        folder = _application_folder(spark)
        name = f"{package.name}-{uuid4().hex}.zip"
        FileSystem(spark, folder).create(folder, name, buffer.getvalue())
        sc.addPyFile(f"{folder}/{name}")
        _shipped_applications.add(sc.applicationId)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_current_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, compression: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so they are computed only once.

    To keep the table beyond the enclosing scope, pass an outer ``scratch_path`` as ``folder``.
    """
    spark = rows.sparkSession
    path = f"{folder or _current_folder(spark)}/table-{uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def with_size_stats(lookup: DataFrame) -> DataFrame:
    """Return ``lookup`` with size statistics good enough to choose a broadcast or shuffle join.

    Estimates after joins and selective filters are far too high, and adaptive query execution only
    corrects them after the other side has been shuffled. Materializing the lookup first is cheaper.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it doesn't accumulate in long-running jobs."""
    folder = ManagedFolder(spark, _current_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise, shuffle files from every step stay on disk until their plans are garbage collected.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous)

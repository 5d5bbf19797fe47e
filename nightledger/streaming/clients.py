"""Streaming upserts into the client dimension between the nightly runs.

Each micro-batch only appends its records to a pending table. They are merged into the dimension
once enough batches have accumulated or the stream has caught up. ``current_clients`` provides a
merge-on-read view at any time.

A client's row depends on only two records: the baseline row that the stream started from, and the
latest record that is not older than that baseline. The result is therefore independent of arrival
order, batch boundaries and merge timing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.merge import differs
from nightledger.operators.skew import lookup_join
from nightledger.plans.load.trail import store_dimension
from nightledger.schemas import CLIENTS, Table
from nightledger.site import create_dry_run_warehouse
from nightledger.storage.incremental import needs_compaction
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Release, Warehouse
from nightledger.streaming.runner import StreamJob, process_available_rows

_RECORD_TYPE = "struct<{}>".format(",".join(map(":".join, CLIENTS.table.types.items())))
PENDING_RECORDS = Table("pending_clients", CLIENTS.table.ddl)
STREAMED_CLIENTS = Table(
    "streamed_clients", f"client_id string, start {_RECORD_TYPE}, winner {_RECORD_TYPE}"
)


def _pack_records(df: DataFrame, alias: str) -> DataFrame:
    return df.select("client_id", F.struct(*CLIENTS.table.columns).alias(alias))


def _change_time(record_column: str) -> Column:
    return F.coalesce(f"{record_column}.update_dt", f"{record_column}.create_dt")


def _resolve_record() -> Column:
    baseline, latest = F.col("start"), F.col("winner")
    should_upsert = baseline.isNull() | (
        latest.isNotNull() & differs(baseline, latest, CLIENTS.attributes)
    )
    return F.when(should_upsert, latest).otherwise(baseline)


def _resolve_pending_records(release: Release) -> DataFrame:
    """Return the baseline and latest non-stale record of each client with pending records.

    They are held in the ``start`` and ``winner`` columns, respectively.
    """
    pending = _pack_records(release.read(PENDING_RECORDS), "record")
    # If another job has since modified a client, the stored row becomes the new baseline.
    is_state_current = _resolve_record().eqNullSafe(F.col("stored"))
    client_states = (
        pending.select("client_id")
        .distinct()
        .join(_pack_records(release.read(CLIENTS.table), "stored"), "client_id", "left")
        .join(release.read(STREAMED_CLIENTS), "client_id", "left")
        .select(
            "client_id",
            F.when(is_state_current, F.col("start"))
            .otherwise(F.col("stored"))
            .alias("start"),
            F.when(is_state_current, F.col("winner")).alias("record"),
        )
    )
    is_stale = _change_time("record") < _change_time("start")
    sort_key = F.when(
        ~is_stale.eqNullSafe(True), F.struct(_change_time("record"), "record")
    )
    return (
        lookup_join(pending, client_states.drop("record"), "client_id")
        .unionByName(client_states)
        .groupBy("client_id", "start")
        .agg(F.max(sort_key)["record"].alias("winner"))
    )


def _apply_resolved_records(release: Release, resolved_records: DataFrame) -> DataFrame:
    unchanged_clients = release.read(CLIENTS.table).join(
        resolved_records, "client_id", "left_anti"
    )
    return unchanged_clients.union(
        resolved_records.select(_resolve_record().alias("row")).select("row.*")
    )


def current_clients(release: Release) -> DataFrame:
    """Return the client dimension with pending records merged on read."""
    return _apply_resolved_records(
        release, materialize(_resolve_pending_records(release))
    )


def _merge_pending_records(draft: Draft) -> None:
    resolved_records = materialize(_resolve_pending_records(draft))
    unchanged_states = draft.read(STREAMED_CLIENTS).join(
        resolved_records, "client_id", "left_anti"
    )
    store_dimension(draft, CLIENTS, _apply_resolved_records(draft, resolved_records))
    draft.replace(STREAMED_CLIENTS, unchanged_states.union(resolved_records))
    draft.clear(PENDING_RECORDS)


def _append_pending_records(draft: Draft, records: DataFrame) -> None:
    draft.append(PENDING_RECORDS, records)
    if needs_compaction(draft, PENDING_RECORDS):
        _merge_pending_records(draft)


def fold_pending(warehouse: Warehouse) -> None:
    """Merge any pending records into the client dimension immediately."""
    if warehouse.current().tables.get(PENDING_RECORDS.name):
        with warehouse.change() as draft:
            _merge_pending_records(draft)


UPSERT_CLIENTS = StreamJob(
    "upsert_clients", CLIENTS.table.conform, _append_pending_records, fold_pending
)


def stream_clients_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert client records, skipping stale and unchanged ones, and return the dimension."""
    warehouse = create_dry_run_warehouse(spark, location)
    process_available_rows(UPSERT_CLIENTS, location, CLIENTS.source, warehouse)
    return warehouse.read(CLIENTS.table)

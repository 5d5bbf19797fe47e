"""Test that streaming results are independent of arrival order, batching and restarts."""

from dataclasses import replace
from itertools import permutations
from pathlib import Path
from random import Random

import pytest

from nightledger.schemas import CLIENTS, DROP_ROWS, TRANSACTIONS
from nightledger.session import create_small_df
from nightledger.site import create_scratch_warehouse, create_dry_run_warehouse
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming import clients, ingest, monitors
from nightledger.streaming.runner import (
    apply_batch_once,
    process_available_rows,
    process_available_files,
    start,
)
from tests.awkward import make_edge_case_tables
from tests.support import (
    HEADER,
    to_multiset,
    make_client_row,
    make_payment_row,
    write_location,
    write_table,
)

NUM_BATCHES = 3
CASES = {
    "stream_transactions_ingest": (
        ingest.INGEST_TRANSACTIONS,
        DROP_ROWS,
        ingest.INGESTED_TRANSACTIONS,
    ),
    "stream_blacklist_ingest": (
        ingest.INGEST_BLACKLIST,
        DROP_ROWS,
        ingest.CURRENT_BLACKLIST,
    ),
    "stream_clients_upsert": (clients.UPSERT_CLIENTS, CLIENTS.source, CLIENTS.table),
    "stream_transactions_dedup": (
        ingest.DEDUPLICATE,
        TRANSACTIONS,
        ingest.DISTINCT_TRANSACTIONS,
    ),
    "stream_terminal_hourly": (
        monitors.COUNT_TERMINAL_HOURS,
        TRANSACTIONS,
        monitors.TERMINAL_HOURS,
    ),
}


def deliver_batches(input_dir, *tables):
    """Write each table's edge-case rows in random order, yielding after each batch."""
    rows_by_table = make_edge_case_tables()
    for batch_id in range(NUM_BATCHES):
        for table in tables:
            shuffled = Random(0).sample(
                rows_by_table[table.name], len(rows_by_table[table.name])
            )
            path = f"{input_dir}/{table.name}.parquet/{batch_id}.parquet"
            write_table(path, table, shuffled[batch_id::NUM_BATCHES])
        yield


def run_job_per_batch(job, table, warehouse, input_dir):
    """Restart the job for each batch, then verify that a run with no new input is a no-op."""
    for _ in deliver_batches(input_dir, table):
        process_available_rows(job, str(input_dir), table, warehouse)
    final_release = warehouse.current()
    process_available_rows(job, str(input_dir), table, warehouse)
    assert warehouse.current() == final_release
    assert final_release.notes[f"stream_{job.name}"] == NUM_BATCHES - 1
    return final_release


def test_burst_extends_across_midnight_without_rewriting_older_partitions(spark):
    warehouse = create_scratch_warehouse(spark)
    job = monitors.TRACK_BURSTS
    batches = (["2024-03-01 12:00", "2024-03-04 23:50"], ["2024-03-05 00:10"])
    partition_dirs = []
    for batch_id, timestamps in enumerate(batches):
        failed_payments = [
            make_payment_row(1, ts, result="REJECT") for ts in timestamps
        ]
        batch_df = job.prepare(
            create_small_df(spark, failed_payments, TRANSACTIONS.ddl)
        )
        apply_batch_once(job, warehouse, batch_df, batch_id)
        partition_dirs.append(
            warehouse.current().tables[monitors.BURSTS.name]["2024-03-01"]
        )
    assert sorted(
        row.n_failures for row in warehouse.read(monitors.BURSTS).collect()
    ) == [1, 2]
    assert partition_dirs[0] == partition_dirs[1]


def test_client_upsert_is_independent_of_order_and_batching(spark, tmp_path):
    # Apply each permutation of the three records to a separate client.
    orderings = dict(enumerate(permutations([("1", 1), ("1", 3), ("2", 2)])))
    existing_rows = [
        make_client_row(str(n), phone="0", updated="2024-03-01") for n in orderings
    ]
    expected = to_multiset(
        make_client_row(str(n), phone="1", updated="2024-03-03") for n in orderings
    )
    job = clients.UPSERT_CLIENTS
    location = write_location(tmp_path, dim_clients=existing_rows)
    for batches in ([[0, 1, 2]], [[0], [1, 2]], [[0], [1], [2]]):
        warehouse = create_dry_run_warehouse(spark, location)
        for batch_id, indices in enumerate(batches):
            updates = (
                (str(n), *ordering[i])
                for n, ordering in orderings.items()
                for i in indices
            )
            records = [
                make_client_row(n, phone=phone, updated=f"2024-03-0{day}")
                for n, phone, day in updates
            ]
            apply_batch_once(
                job,
                warehouse,
                create_small_df(spark, records, CLIENTS.table.ddl),
                batch_id,
            )
            job.finish(warehouse)
        assert to_multiset(warehouse.read(CLIENTS.table)) == expected


def test_single_client_batch_does_not_rewrite_dimension(spark, tmp_path):
    existing_rows = [make_client_row("k1"), make_client_row("k2")]
    updated_row = make_client_row("k1", phone="777")
    warehouse = create_dry_run_warehouse(
        spark, write_location(tmp_path, dim_clients=existing_rows)
    )
    original_dirs = warehouse.current().tables[CLIENTS.table.name]
    apply_batch_once(
        clients.UPSERT_CLIENTS,
        warehouse,
        create_small_df(spark, [updated_row], CLIENTS.table.ddl),
        0,
    )
    assert warehouse.current().tables[CLIENTS.table.name] == original_dirs
    assert to_multiset(clients.current_clients(warehouse.current())) == to_multiset(
        [updated_row, existing_rows[1]]
    )


def test_isolated_late_failure_does_not_rewrite_later_partitions(spark):
    warehouse = create_scratch_warehouse(spark)
    job = monitors.TRACK_BURSTS
    partition_dirs = []
    for batch_id, days in enumerate(([2, 3], [1])):
        failed_payments = [
            make_payment_row(1, f"2024-03-0{day} 12:00", result="REJECT")
            for day in days
        ]
        batch_df = job.prepare(
            create_small_df(spark, failed_payments, TRANSACTIONS.ddl)
        )
        apply_batch_once(job, warehouse, batch_df, batch_id)
        partition_dirs.append(warehouse.current().tables[monitors.BURSTS.name])
    assert (
        partition_dirs[1].pop("2024-03-01") and partition_dirs[1] == partition_dirs[0]
    )


def test_files_are_ingested_exactly_once_despite_crash_after_publish(
    spark, tmp_path, monkeypatch
):
    def write_transaction_file(trans_id):
        text = (
            f"{HEADER}\n{trans_id};2024-03-01 10:00:00;1,5;;;;\na made-up broken line\n"
        )
        Path(tmp_path, "drop", f"transactions_{trans_id}.txt").write_text(text)

    def publish_then_crash(self, draft, original_publish=Warehouse.publish):
        original_publish(self, draft)
        if draft.has(ingest.INGESTED_TRANSACTIONS):
            raise InterruptedError

    (tmp_path / "drop").mkdir()
    warehouse = create_scratch_warehouse(spark)
    write_transaction_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(Warehouse, "publish", publish_then_crash)
        process_available_files(ingest.INGEST_TRANSACTIONS, str(tmp_path), warehouse)
    write_transaction_file(2)
    process_available_files(ingest.INGEST_TRANSACTIONS, str(tmp_path), warehouse)
    ingested_df = warehouse.read(ingest.INGESTED_TRANSACTIONS)
    assert to_multiset(ingested_df.select("trans_id", "row_no")) == to_multiset(
        [(1, 2), (2, 2)]
    )
    assert warehouse.read(ingest.INGEST_QUARANTINE).count() == 2


def test_batch_replay_raises_when_source_file_is_missing(spark, tmp_path):
    def simulate_crash(*_):
        raise InterruptedError

    (tmp_path / "drop").mkdir()
    (source_file := tmp_path / "drop" / "transactions_1.txt").write_text(HEADER)
    warehouse = create_scratch_warehouse(spark)
    job = ingest.INGEST_TRANSACTIONS
    with pytest.raises(Exception, match="InterruptedError"):
        process_available_files(
            replace(job, apply=simulate_crash), str(tmp_path), warehouse
        )
    source_file.unlink()
    with pytest.raises(Exception, match="neither in the drop nor in the archive"):
        process_available_files(job, str(tmp_path), warehouse)


def test_lost_checkpoint_raises_instead_of_skipping_batch(spark):
    warehouse = create_scratch_warehouse(spark)
    batch_df = create_small_df(spark, [], TRANSACTIONS.ddl)
    apply_batch_once(ingest.DEDUPLICATE, warehouse, batch_df, 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        apply_batch_once(ingest.DEDUPLICATE, warehouse, batch_df, 0)

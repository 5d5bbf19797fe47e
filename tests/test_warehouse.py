"""Test that the warehouse publishes atomically, minimizes copying and deletes only its own files."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from nightledger.schemas import Table
from nightledger.session import create_small_df
from nightledger.storage import incremental
from nightledger.storage.files import FileSystem
from nightledger.storage.scratch import materialize, scratch_scope
from nightledger.storage.warehouse import PublishConflictError, Warehouse
from tests.support import to_multiset

EVENTS = Table("events", "seen date, n int", day_of="seen")
OTHER = Table("other", EVENTS.ddl)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def events(spark):
    return lambda *rows: create_small_df(spark, rows, EVENTS.ddl)


def test_draft_is_visible_to_readers_only_after_publish(warehouse, events):
    with warehouse.change() as draft:
        draft.replace(EVENTS, events((MONDAY, 1)))
        assert draft.read(EVENTS).count() == 1
        assert warehouse.read(EVENTS).count() == 0
    snapshot_df = warehouse.read(EVENTS)
    with warehouse.change() as draft:
        draft.replace(EVENTS, events((MONDAY, 2)))
    assert to_multiset(snapshot_df) == to_multiset([(MONDAY, 1)])
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset([(MONDAY, 2)])


def test_failed_change_is_rolled_back(warehouse, events, tmp_path):
    with pytest.raises(InterruptedError), warehouse.change() as draft:
        draft.append(EVENTS, events((MONDAY, 1)))
        raise InterruptedError
    assert warehouse.current().number == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_concurrent_jobs_conflict_only_on_the_same_table(warehouse, events):
    drafts = [warehouse.draft() for _ in range(3)]
    for draft, table in zip(drafts, (EVENTS, OTHER, EVENTS)):
        draft.append(table, events((MONDAY, 1)))
    warehouse.publish(drafts[0])
    warehouse.publish(drafts[1])
    with pytest.raises(PublishConflictError, match="events"):
        warehouse.publish(drafts[2])
    assert (warehouse.read(EVENTS).count(), warehouse.read(OTHER).count()) == (1, 1)


def test_replace_days_preserves_other_partitions(warehouse, events):
    with warehouse.change() as first_draft:
        first_draft.replace(EVENTS, events((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    with warehouse.change() as second_draft:
        second_draft.replace_days(
            EVENTS, events((TUESDAY, 4), (MONDAY, 5)), [TUESDAY, None]
        )
    before = first_draft.tables["events"]
    after = second_draft.tables["events"]
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(
        [(MONDAY, 1), (TUESDAY, 4)]
    )
    assert after[str(MONDAY)] == before[str(MONDAY)]
    assert len(warehouse.read(EVENTS, [MONDAY]).inputFiles()) == 1
    assert warehouse.unused_folders(keep=2) == []
    assert warehouse.unused_folders(keep=1) == before[str(TUESDAY)] + before["none"]


def test_read_prunes_partitions_after_many_small_appends(warehouse, events):
    with warehouse.change() as draft:
        for n in range(8):
            draft.append(EVENTS, events((MONDAY + timedelta(n), n)))
    assert len(warehouse.read(EVENTS, [TUESDAY]).inputFiles()) == 1


def test_current_release_is_found_without_listing_old_releases(
    spark, warehouse, monkeypatch
):
    for number in range(1, 38):
        warehouse.note("number", number)
    with monkeypatch.context() as patch:
        patch.delattr(FileSystem, "last_match")
        assert Warehouse(spark, warehouse.root).current().notes == {"number": 37}
    Path(warehouse.root.removeprefix("file:"), "releases", "0000000001.json").unlink()
    assert Warehouse(spark, warehouse.root).current().number == 37


def test_small_batch_stays_unpartitioned_until_partition_overwrite(warehouse, events):
    with warehouse.change() as draft:
        incremental.append_batch(
            draft, EVENTS, events((MONDAY, 1), (TUESDAY, 2), (None, 3))
        )
        assert not draft.is_divided(EVENTS)
        assert to_multiset(draft.read(EVENTS, [TUESDAY, None])) == to_multiset(
            [(TUESDAY, 2), (None, 3)]
        )
        draft.replace_days(EVENTS, events(), [MONDAY])
        assert draft.days(EVENTS) == [TUESDAY]
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset([(TUESDAY, 2), (None, 3)])


@pytest.mark.parametrize("table", [EVENTS, OTHER])
def test_small_batches_are_compacted_at_threshold(
    warehouse, events, monkeypatch, table
):
    monkeypatch.setattr(incremental, "MAX_SMALL_LOADS", 3)
    with warehouse.change() as draft:
        for n in range(5):
            incremental.append_batch(draft, table, events((MONDAY, n)))
    assert sum(map(len, draft.tables[table.name].values())) == 3
    assert to_multiset(warehouse.read(table)) == to_multiset(
        (MONDAY, n) for n in range(5)
    )


def test_staging_holds_only_the_latest_load(warehouse, events):
    for n in (1, 2):
        with warehouse.change() as draft:
            draft.append(EVENTS, events((MONDAY, n)), staging=OTHER)
    assert warehouse.read(EVENTS).count() == 2
    assert to_multiset(warehouse.read(OTHER)) == to_multiset([(MONDAY, 2)])


def test_promoted_rows_are_not_copied_and_survive_staging_overwrite(warehouse, events):
    staging = Table("staging", EVENTS.ddl, EVENTS.day_of)
    undated = Table("undated", "n int")
    for n in (1, 2):
        with warehouse.change() as draft:
            staged_df = draft.replace(staging, events((MONDAY, n), (None, -n)))
            draft.hand_over(staging, EVENTS, undated)
    assert to_multiset(warehouse.read(staging)) == to_multiset(
        [(MONDAY, 2), (None, -2)]
    )
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(
        [(MONDAY, 1), (MONDAY, 2)]
    )
    assert to_multiset(warehouse.read(undated)) == to_multiset([(-1,), (-2,)])
    target_files = {
        *warehouse.read(EVENTS, [MONDAY]).inputFiles(),
        *warehouse.read(undated).inputFiles(),
    }
    assert set(staged_df.inputFiles()) < target_files
    assert warehouse.unused_folders(keep=1) == []
    with pytest.raises(ValueError, match="not divided"), warehouse.change() as draft:
        draft.append_undivided(staging, events((None, 3)))
        draft.hand_over(staging, EVENTS, undated)


def test_copied_warehouse_reads_its_own_files(spark, warehouse, events, tmp_path):
    with warehouse.change() as draft:
        draft.replace(EVENTS, events((MONDAY, 1)))
    copied_df = Warehouse(spark, shutil.copytree(tmp_path, f"{tmp_path}-copy")).read(
        EVENTS
    )
    assert to_multiset(copied_df) == to_multiset([(MONDAY, 1)])
    assert all("-copy/" in path for path in copied_df.inputFiles())


def test_adopt_does_not_overwrite_existing_warehouse(warehouse):
    with warehouse.change() as draft:
        draft.create(EVENTS)
    with pytest.raises(FileExistsError):
        warehouse.adopt(draft)


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone_elses.txt").touch()
    outer_scope_df = materialize(session.range(3).coalesce(1))
    with scratch_scope(session):
        materialize(outer_scope_df)
        assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert outer_scope_df.count() == 3
    assert (tmp_path / "someone_elses.txt").exists()

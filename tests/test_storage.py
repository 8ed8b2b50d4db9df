"""Tests for the warehouse, scratch storage and incrementally written tables."""

import re
from datetime import date
from unittest.mock import Mock

import pytest

from permitlake.operators.frames import create_literal_df
from permitlake.storage.batches import BatchLog, KeyedTable
from permitlake.storage.partitioned import PartitionedTable
from permitlake.storage.scratch import CHECKPOINT_SETTING, scratch_path
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "k string, v bigint"


def table(spark, *rows):
    return create_literal_df(spark, rows, SCHEMA)


def test_csv_export_preserves_special_characters_and_large_ids(spark, warehouse):
    texts = [
        ' a, "b" ',
        "line\nbreak",
        "cr\r\nlf",
        "lone\rcr",
        "tail\r",
        "back\\slash\\",
        "ñ\N{AUTOMOBILE}",
        '""',
    ]
    rows = [(text, 2**63 - 1) for text in texts]
    written_df = warehouse.write_csv("export", table(spark, *rows, ("", 1), (None, 2)))
    assert collect_sorted_rows(written_df) == [(None, 1), (None, 2), *sorted(rows)]


def test_empty_result_overwrites_existing_table(spark, warehouse):
    for write in (warehouse.write, warehouse.write_csv, warehouse.write_json):
        write(write.__name__, table(spark, ("old", 1)))
        written_df = write(write.__name__, table(spark))
        assert (written_df.columns, written_df.count()) == (["k", "v"], 0)


def test_append_log_is_idempotent(spark, warehouse):
    for entry_id, value in (("first", 1), ("a/../second", 2), ("a/../second", 2)):
        warehouse.append_log("log", entry_id, table(spark, ("x", value)))
    assert collect_sorted_rows(warehouse.read_log("log", SCHEMA)) == [
        ("x", 1),
        ("x", 2),
    ]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log [1]"), SCHEMA)
    log.append(0, table(spark, ("whole", 0)))
    log.append(1, table(spark, ("torn", 1)))
    (tmp_path / "log [1]/batch=1/_SUCCESS").unlink()
    assert collect_sorted_rows(log.read()) == [("whole", 0)]

    log.append(1, table(spark, ("redone", 1)))
    log.append(1, table(spark, ("ignored", 1)))
    assert collect_sorted_rows(log.read()) == [("redone", 1), ("whole", 0)]
    assert collect_sorted_rows(log.read(before=1)) == [("whole", 0)]


def test_keyed_table_handles_upserts_deletes_and_replays_across_compactions(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table [1]"), SCHEMA, ["k"], compact_every=2
    )
    changes = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b"]),
        ({"b": 3}, [None]),
        ({}, []),
        ({"c": 5}, ["a"]),
    ]
    expected = {}
    for batch_id, (upserts, deletes) in enumerate(changes):
        keyed_table.merge(
            batch_id,
            table(spark, *upserts.items()),
            table(spark, *((key, None) for key in deletes)),
        )
        keyed_table.merge(batch_id, table(spark, ("replayed", 0)))
        assert dict(collect_sorted_rows(keyed_table.read(before=batch_id))) == expected
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert dict(collect_sorted_rows(keyed_table.read())) == expected

    assert collect_sorted_rows(
        keyed_table.read(among=table(spark, ("a", 0), ("b", 0)).select("k"))
    ) == [("b", 3)]
    with pytest.raises(ValueError, match="compacted"):
        keyed_table.read(before=2)


def test_compaction_removes_superseded_versions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], newest_by=["v"], compact_every=2
    )
    for batch_id, value in enumerate([3, 9, 4, 1, 2, 8]):
        keyed_table.merge(batch_id, table(spark, ("hot", value)))
    assert collect_sorted_rows(keyed_table.read()) == [("hot", 9)]
    assert spark.read.parquet(*keyed_table.read().inputFiles()).count() == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 4


def test_reads_and_compaction_skip_unaffected_month_partitions(spark, tmp_path):
    def make_monthly_df(*months: int):
        return create_literal_df(
            spark,
            [(date(2025, month, 1), month) for month in months],
            "day date, v bigint",
        )

    keyed_table = KeyedTable(
        spark, str(tmp_path), "day date, v bigint", ["day"], compact_every=2
    )
    keyed_table.merge(0, make_monthly_df(1, 2, 3))
    keyed_table.merge(1, make_monthly_df(3))
    january_files = set((tmp_path / "compacted/part=202501").iterdir())
    keyed_table.merge(2, make_monthly_df(3))
    assert set((tmp_path / "compacted/part=202501").iterdir()) == january_files
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]",
        get_physical_plan(keyed_table.read(among=make_monthly_df(3).select("day"))),
    )
    assert len(partition_filters) == 2 and all(
        "= 202503" in condition for condition in partition_filters
    )


def test_interrupted_compaction_does_not_lose_data(spark, tmp_path, monkeypatch):
    def delete_files_and_fail(_):
        for file in (tmp_path / "compacted").rglob("*.parquet"):
            file.unlink()
        raise OSError("stopped")

    keyed_table = KeyedTable(
        spark, str(tmp_path), f"bucket int, {SCHEMA}", ["bucket", "k"], compact_every=2
    )
    batches = [table(spark, (key, 0)).selectExpr("0 AS bucket", "*") for key in "abcd"]
    keyed_table.merge(0, batches[0])
    keyed_table.merge(1, batches[1])
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(PartitionedTable, "_publish", delete_files_and_fail)
        keyed_table.merge(2, batches[2])
    assert collect_sorted_rows(keyed_table.read(before=2), "k") == [("a",), ("b",)]
    keyed_table.merge(2, batches[2])
    keyed_table.merge(3, batches[3])
    assert collect_sorted_rows(keyed_table.read(), "k") == [(key,) for key in "abcd"]


def make_mock_session(spark, master: str, checkpoint_dir: str | None) -> Mock:
    """Mock a session with the given master and checkpoint directory, using the real session's file system."""
    spark_context = Mock(
        master=master, applicationId=f"on {master}", getCheckpointDir=lambda: None
    )
    return Mock(
        conf={CHECKPOINT_SETTING: checkpoint_dir},
        sparkContext=spark_context,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_path_is_subdirectory_of_checkpoint_dir(spark, tmp_path):
    path = scratch_path(make_mock_session(spark, "yarn", str(tmp_path)), "table")
    assert path.startswith(f"file:{tmp_path}/permitlake-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(make_mock_session(spark, master, None), "table")

"""Tests that jobs avoid unnecessary shuffles and storage. All test data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from permitlake.feeds import CLASSES, EXAMS, FEEDS
from permitlake.incremental.classes import ClassUpsert
from permitlake.incremental.star import StarLoad
from permitlake.operators import running
from permitlake.operators.ordering import POSITION
from permitlake.plans.bronze import bronze_rows
from permitlake.plans.silver import clean, current, build_silver_table
from permitlake.queries.incremental import incremental_star_load, silver_classes_upsert
from permitlake.sources.tables import read_feed
from permitlake.storage.scratch import materialize
from permitlake.streaming.ingest import BronzeIngest, FileIngest
from permitlake.streaming.replay import land_rows
from tests.support import (
    RUN,
    assert_same_table,
    get_physical_plan,
    make_raw_feed,
    make_raw_feeds,
    collect_sorted_rows,
    settings,
)


def write_small_files(landing_dir: Path, num_files: int) -> str:
    (landing_dir / "registry").mkdir(parents=True)
    for i in range(num_files):
        (landing_dir / f"registry/{i}.csv").write_text(
            f"subject_id,licence_status,event_date\n{i},Activa,2025-01-01"
        )
    return str(landing_dir)


def test_micro_batch_avoids_one_task_per_file_with_default_config(spark, tmp_path):
    default_session = spark.newSession()
    num_files = 40 + 8 * spark.sparkContext.defaultParallelism
    default_session.conf.unset(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    )
    original_conf = default_session.conf.getAll
    job = FileIngest(
        default_session,
        write_small_files(tmp_path / "in", num_files),
        str(tmp_path / "out"),
    )
    query = job.start()
    assert [active.id for active in default_session.streams.active] == [query.id]
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for info in jobs for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_files / 2
    assert collect_sorted_rows(job.read(), "valid_rows") == [(1,)] * num_files
    assert len(query.lastProgress.sources) == 1
    assert default_session.conf.getAll == original_conf


@pytest.mark.parametrize("spec", FEEDS, ids=lambda spec: spec.name)
def test_silver_shuffles_once_without_row_hash_and_preserves_columns(
    spark, awkward_data, spec
):
    raw_df = read_feed(spark, awkward_data, spec).withColumn(
        "branch.no", col("row_seq") % 3
    )
    bronze_df = materialize(bronze_rows(raw_df, spec, RUN))
    silver_df = build_silver_table(bronze_df, spec, RUN)
    current_df = current(clean(bronze_df, spec), spec)
    _, *shuffle_inputs = get_physical_plan(silver_df).split("Exchange")
    assert len(shuffle_inputs) == 1
    assert "row_hash" not in shuffle_inputs[0]
    assert silver_df.columns[: len(current_df.columns)] == current_df.columns
    assert_same_table(silver_df.toArrow().select(current_df.columns), current_df)


def make_class_rows(subject_ids: range) -> list[tuple]:
    return [
        (str(subject_id), "Teorica", "2", "Vega", "2025-01-01")
        for subject_id in subject_ids
    ]


def test_hashes_compress_to_near_binary_size_unless_codec_is_overridden(
    spark, warehouse
):
    def measure_bytes_per_hash(name: str) -> float:
        warehouse.write(
            name, spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS row_hash")
        )
        return (
            sum(
                file.stat().st_size
                for file in Path(warehouse.path(name)).glob("*.parquet")
            )
            / 20_000
        )

    assert measure_bytes_per_hash("by_default") < 22
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert measure_bytes_per_hash("by_choice") > 30


def test_streaming_ingest_writes_new_rows_without_shuffling_them(spark, tmp_path):
    job = BronzeIngest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    raw_df = make_raw_feed(
        spark, CLASSES, make_class_rows(range(-2, 1000)) + make_class_rows(range(5))
    )
    land_rows(
        job.landing, CLASSES, raw_df.coalesce(1).sortWithinPartitions(desc("row_seq"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.catch_up()
    files = (tmp_path / "out/bronze").rglob("*.parquet")
    largest_file_seqs = max(
        (pq.ParquetFile(file).read()["row_seq"].to_pylist() for file in files), key=len
    )
    assert len(largest_file_seqs) > 950
    assert largest_file_seqs == sorted(largest_file_seqs, reverse=True)
    assert collect_sorted_rows(job.read(), "row_seq") == [
        (seq,) for seq in range(8, 1008)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "row_seq") == [
        (seq,) for seq in range(1, 8)
    ]


def capture_merge_plans(table, monkeypatch) -> list[str]:
    """Patch table.merge and return a list that records the physical plan of each subsequent batch."""
    plans, original_merge = [], table.merge

    def record_and_merge(batch_id, df):
        plans.append(get_physical_plan(df))
        return original_merge(batch_id, df)

    monkeypatch.setattr(table, "merge", record_and_merge)
    return plans


def test_star_load_applies_corrections_and_running_totals_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    job = StarLoad(spark, str(tmp_path))
    plans = capture_merge_plans(job.classes, monkeypatch)
    job.load(
        *make_raw_feeds(
            spark,
            [*make_class_rows(range(2)), ("1", "Teorica", "5", "Soto", "2025-01-01")],
        )
    )
    assert [re.findall("Exchange|Join", plan) for plan in plans] == [["Exchange"]]
    assert collect_sorted_rows(
        job.events(), "subject_id", "instructor", "running_total"
    ) == [(0, "Vega", 2), (1, "Soto", 5)]


@pytest.mark.parametrize("spec", [CLASSES, EXAMS], ids=lambda spec: spec.name)
def test_silver_sorts_and_materializes_only_skewed_keys_before_shuffle(
    spark, awkward_data, monkeypatch, spec
):
    bronze_df = materialize(
        bronze_rows(read_feed(spark, awkward_data, spec), spec, RUN)
    )
    baseline_df = build_silver_table(bronze_df, spec, RUN)
    materialized_dfs = []
    assert "Sort" not in get_physical_plan(baseline_df).split("Exchange")[-1]

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(running, "materialize", materialize_and_record)
    with settings(spark, {running.SKEW_THRESHOLD_SETTING: "4k"}):
        skewed_keys = running.find_skewed_keys(bronze_df, "subject_id")
        split_df = build_silver_table(bronze_df, spec, RUN)
    assert [{row.subject_id for row in df.collect()} for df in materialized_dfs] == [
        set(skewed_keys)
    ]
    assert_same_table(split_df.drop(POSITION), baseline_df.drop(POSITION))


def test_upsert_deduplicates_and_computes_running_totals_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    job = ClassUpsert(spark, str(tmp_path))
    initial_rows = make_class_rows(range(2))
    plans = capture_merge_plans(job.table, monkeypatch)
    job.load(make_raw_feed(spark, CLASSES, initial_rows))
    job.load(
        make_raw_feed(
            spark, CLASSES, [*initial_rows, ("1", "Teorica", "5", "Soto", "2025-01-01")]
        )
    )
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    columns = ("subject_id", "running_hours", "first_batch", "last_batch")
    assert collect_sorted_rows(job.table.read(), *columns) == [
        (0, 2, 1, 1),
        (1, 5, 1, 2),
    ]

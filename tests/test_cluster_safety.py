"""Tests for size limits, data skew handling and shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from labelmill import bounded, runtime
from labelmill.operators import lexicon
from labelmill.operators.rebalancing import class_weights
from labelmill.sources.csv_export import write_csv
from labelmill.sources.datasets import OPEN_FILES_PER_TASK, OPEN_FILES_SETTING, store
from labelmill.sources.tables import SCHEMAS, read_texts
from tests.support import create_df, physical_plan, collect_sorted_tuples


@pytest.fixture
def shuffled_joins(configure):
    """Allow only explicit broadcasts, and lower AQE thresholds so test-sized partitions count as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
        }
    )


def create_skewed_df(spark, column, hot_key):
    """Create a DataFrame in which nearly every row has ``hot_key`` in ``column``."""
    value = F.when(F.col("id") % 200 > 0, hot_key).otherwise(F.col("id").cast("string"))
    return spark.range(40_000, numPartitions=8).withColumn(column, value)


@pytest.mark.parametrize(
    ("exceeded", "join"),
    [
        (None, "BroadcastHashJoin"),
        ("MAX_BROADCAST_ROWS", "skew=true"),
        ("MAX_BROADCAST_BYTES", "skew=true"),
    ],
)
def test_class_weights_use_broadcast_join_if_small_else_skew_join(
    spark, shuffled_joins, monkeypatch, capsys, exceeded, join
):
    if exceeded:
        monkeypatch.setattr(bounded, exceeded, 10)
    weighted_df = class_weights(create_skewed_df(spark, "emotion", "joy"))
    assert sum(row.weight for row in weighted_df.collect()) == pytest.approx(40_000)
    assert join in physical_plan(weighted_df, capsys)


def test_large_lexicon_uses_skew_join_for_heavily_duplicated_text(
    spark, shuffled_joins, monkeypatch, capsys
):
    monkeypatch.setattr(lexicon, "MAX_INLINE_ENTRIES", 0)
    typo_lexicon = lexicon.load_typo_lexicon(
        create_df(spark, [("ifeel", "i feel")], SCHEMAS["typo_fixes"])
    )
    corrected_df = typo_lexicon.replace(
        create_skewed_df(spark, "text", "ifeel fine"), F.col("text"), "text"
    )
    assert sum(row.text == "i feel fine" for row in corrected_df.collect()) == 39_800
    assert "skew=true" in physical_plan(corrected_df, capsys)


def test_collecting_too_many_rows_fails_rather_than_truncates(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        bounded.collect_bounded(spark.range(4), 3, "things")


def test_collect_if_small_enforces_byte_limit_on_wide_rows(spark):
    wide_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), 1_000))
    assert bounded.collect_if_small(wide_df, 3, max_bytes=2_000) is None
    assert (
        sorted(bounded.collect_if_small(wide_df, 3, max_bytes=4_000))
        == wide_df.collect()
    )


def fake_cluster_session(settings):
    """Return a stub session for testing shared folder resolution without a cluster."""
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(conf=settings, sparkContext=sc)


def test_cluster_uses_configured_shared_folder_without_local_fallback():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.unique_folder_path(session, "job").startswith("hdfs:///shared/job-")
    assert runtime.unique_folder_path(session, "job") != runtime.unique_folder_path(
        session, "job"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(fake_cluster_session({}))


def test_table_with_enough_partitions_is_not_shuffled(spark, tmp_path, capsys):
    n_files = 2 * spark.sparkContext.defaultParallelism
    df = create_df(spark, [(1, "train", "text")] * n_files, SCHEMAS["csv_files"])
    df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/csv_files.parquet")
    assert "Exchange" not in physical_plan(
        read_texts(spark, str(tmp_path), "csv_files"), capsys
    )


@pytest.mark.parametrize("write", [store, write_csv])
def test_writers_refuse_to_overwrite_unrelated_data(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    spark.range(1).write.parquet(f"{tmp_path}/of_another_tool")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "of_another_tool"):
        with pytest.raises(ValueError, match="Will not replace"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("n_splits", [3, 2 * OPEN_FILES_PER_TASK])
def test_partitioned_write_plan_has_no_sort(spark, tmp_path, n_splits):
    df = spark.range(100, numPartitions=1).withColumn(
        "split", (F.col("id") % n_splits).cast("string")
    )
    stored_df = store(df, f"{tmp_path}/table", "split")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(df)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    store(spark.range(1), f"{tmp_path}/table")
    assert collect_sorted_tuples(store(spark.range(5, 6), f"{tmp_path}/table")) == [
        (5,)
    ]
    (backup_path,) = tmp_path.glob("_replaced/*/table")
    assert collect_sorted_tuples(spark.read.parquet(str(backup_path))) == [(0,)]

"""Stages between jobs: what is written, what is removed."""

from __future__ import annotations

from pathlib import Path

from clubops.session import cut_lineage, drop_stages


def _folder(stage) -> Path:
    return Path(stage.inputFiles()[0].removeprefix("file:")).parent


def test_a_stage_replaces_earlier_ones(spark):
    first = cut_lineage(spark.range(10).repartition(2, "id"), "first")
    kept = cut_lineage(spark.range(3), "kept")
    before = _folder(first)
    second = cut_lineage(first.where("id > 4"), "second", replaces=[first])
    assert not before.exists()
    assert (second.count(), kept.count()) == (5, 3)


def test_only_own_stages_are_deleted(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(4).write.parquet(path)
    table = spark.read.parquet(path)
    drop_stages(table, spark.range(2))
    stage = cut_lineage(table, "copy", replaces=[table])
    drop_stages(stage, stage)
    assert table.count() == 4


def test_the_setting_for_shuffle_files_is_restored(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    counted = spark.range(100).repartition(3, "id").groupBy("id").count()
    assert counted.count() == 100
    before = spark.conf.get(key)
    assert cut_lineage(counted, "counted").count() == 100
    assert spark.conf.get(key) == before
    assert counted.count() == 100

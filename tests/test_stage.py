"""Partitioned tables: what a change reads, what a stop leaves behind, and what is removed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dealmart.sources import stage


def _rows(spark, first: int, last: int, value: str):
    return spark.range(first, last).select("id", F.lit(value).alias("value"))


def _table(spark) -> str:
    path = f"{tempfile.mkdtemp(prefix='dealmart-stage-')}/t"
    stage.merge_by_key(spark, path, _rows(spark, 0, 100, "old"), ["id"], stage.id_range("id", 10))
    return path


def test_reads_open_only_the_partitions_of_their_keys(spark):
    path = _table(spark)
    found = stage.read_keys(spark, path, _rows(spark, 12, 15, ""), ["id"], stage.id_range("id", 10))
    assert found.count() == 3
    assert all("key_part=1/" in f for f in found.inputFiles())


def test_a_stopped_change_leaves_the_table_as_it_was(spark):
    path = _table(spark)
    before = set(os.listdir(path))
    broken = _rows(spark, 5, 25, "new").withColumn("value", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        stage.replace_partitions(spark, path, broken, stage.id_range("id", 10), ["0", "1", "2"])
    assert before <= set(os.listdir(path))
    assert stage.read_keyed(spark, path).where("value = 'old'").count() == 100
    stage.merge_by_key(spark, path, _rows(spark, 5, 25, "new"), ["id"], stage.id_range("id", 10))
    assert stage.read_keyed(spark, path).groupBy("value").count().collect() in (
        [("new", 20), ("old", 80)], [("old", 80), ("new", 20)])


def test_empty_content_empties_a_partition_and_a_table(spark):
    path = _table(spark)
    none = _rows(spark, 0, 0, "new")
    stage.replace_partitions(spark, path, none, stage.id_range("id", 10), ["3"])
    assert stage.read_keyed(spark, path).count() == 90
    stage.replace_partitions(spark, path, none, stage.id_range("id", 10))
    assert stage.read_keyed(spark, path).count() == 0
    with pytest.raises(ValueError, match="outside"):
        stage.replace_partitions(spark, path, _rows(spark, 0, 30, "x"), stage.id_range("id", 10), ["0"])


def test_storage_stays_bounded_and_recent_readers_work(spark, monkeypatch):
    monkeypatch.setattr(stage, "KEPT_VERSIONS", 2)
    path = _table(spark)
    for i in range(4):
        reader = stage.read_keyed(spark, path)
        stage.merge_by_key(spark, path, _rows(spark, 0, 10, str(i)), ["id"], stage.id_range("id", 10))
        assert reader.count() == 100
    parts = [d for d, _, _ in os.walk(path) if d.endswith("key_part=0")]
    assert len(parts) == 3
    assert len(stage.committed_versions(spark, path, "parts")) == 3
    assert stage.read_keyed(spark, path).count() == 100

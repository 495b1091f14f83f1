"""Tests for output publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rarelab.runtime import cached, run_in_parallel
from rarelab.sources.folders import (
    exists,
    freeing_intermediates,
    materialize,
    new_scratch_path,
    list_partition_numbers,
    publishing,
    write_once,
)


def make_fake_session(master, conf):
    """Return a SparkSession stub, since tests cannot start a cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    assert new_scratch_path(session, "a").startswith(
        "hdfs://shared/checkpoints/rarelab/a-"
    )
    assert new_scratch_path(session, "a") != new_scratch_path(session, "a")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "a")


def test_interrupted_write_is_not_published_and_can_be_retried(spark, output):
    assert write_once(spark.range(3), f"{output}/part=1")
    with pytest.raises(KeyboardInterrupt), publishing(
        spark, f"{output}/part=10"
    ) as staging_path:
        spark.range(100).write.parquet(staging_path)
        raise KeyboardInterrupt
    assert (
        list_partition_numbers(spark, output, "part"),
        spark.read.parquet(output).count(),
    ) == ([1], 3)

    assert write_once(spark.range(2), f"{output}/part=10")
    assert not write_once(spark.range(50), f"{output}/part=10")
    assert (
        list_partition_numbers(spark, output, "part"),
        spark.read.parquet(output).count(),
    ) == ([1, 10], 5)


def test_materialize_truncates_lineage(spark, output):
    spark.range(20).write.parquet(output)
    materialized_df = materialize(
        spark.read.parquet(output).select((F.col("id") % 2).alias("parity"), "id"),
        ["parity"],
    )
    for part_file in Path(output).glob("*.parquet"):
        part_file.unlink()
    assert sorted(materialized_df.collect()) == sorted((n % 2, n) for n in range(20))


def test_cached_releases_only_its_own_cache(spark):
    with cached(spark.range(7)) as outer_df:
        with cached(outer_df):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with freeing_intermediates():
        inner_dfs = run_in_parallel(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        files = [file for df in inner_dfs for file in df.inputFiles()]
    assert (
        outer_df.count() == 3
        and files
        and not any(exists(spark, file) for file in files)
    )

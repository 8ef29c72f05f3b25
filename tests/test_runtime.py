"""Tests for scratch space, size guards and the CLI."""

from types import SimpleNamespace

import pytest

from claimsift import cli
from claimsift.runtime import (
    collect_bounded,
    map_concurrently,
    materialize,
    resolve_output_folder,
    get_scratch_root,
    repartition_if_small,
)


def unconfigured_session(master: str, file_system: str) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": f"{file_system}/warehouse"},
        sparkContext=context,
    )


def test_scratch_root_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_root(spark)
    assert resolve_output_folder(spark, None, "job").startswith(get_scratch_root(spark))
    assert resolve_output_folder(spark, None, "job") != resolve_output_folder(
        spark, None, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(unconfigured_session(master, "file:"))


@pytest.mark.parametrize(
    ("master", "file_system"), [("yarn", "hdfs://names"), ("local[2]", "file:")]
)
def test_scratch_root_defaults_to_warehouse_dir(master, file_system):
    assert (
        get_scratch_root(unconfigured_session(master, file_system))
        == f"{file_system}/warehouse/_claimsift"
    )


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(0, 10**6, numPartitions=1)
    large_df = spark.range(0, 10**11, numPartitions=1000)
    assert (
        repartition_if_small(small_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df, "id") is large_df


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(6):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 2**63
        and df.count() == 10
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_map_concurrently_inherits_job_group_and_preserves_order(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "outer")
    try:
        results = map_concurrently(
            spark,
            lambda item: (item, context.getLocalProperty("spark.jobGroup.id")),
            range(9),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(item, "outer") for item in range(9)]


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["undersample", awkward_dir, "cap=2", "--result", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).where("kept").count() == 6


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "data"],
        ["tokenize", "data", "cap=2"],
        ["tokenize", "data", "cap"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)

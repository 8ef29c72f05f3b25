"""Scratch space cleanup: long-running fits delete intermediate checkpoints once they are no longer needed."""

import time
import uuid
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from claimsift.runtime import (
    materialize_and_cleanup,
    materialize,
    get_scratch_root,
    run_concurrently,
)


@pytest.fixture
def new_checkpoints(spark):
    """Return a function that counts the checkpoints created during the test that still exist."""
    root = Path(urlparse(get_scratch_root(spark)).path)
    preexisting = set(root.glob("rdd-*"))
    return lambda: len(set(root.glob("rdd-*")) - preexisting)


def test_cleanup_preserves_result_and_preexisting_checkpoints(spark, new_checkpoints):
    input_df = materialize(spark.range(10))

    def build():
        direct_df, nested_df = run_concurrently(
            spark,
            lambda: materialize(input_df),
            lambda: materialize_and_cleanup(spark, lambda: materialize(input_df)),
        )
        return direct_df.join(nested_df, "id")

    result = materialize_and_cleanup(spark, build)
    assert new_checkpoints() == 2 and result.count() == input_df.count() == 10


def count_tasks(spark, action) -> int:
    """Run an action and return the number of Spark tasks it completed."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        info.numCompletedTasks
        for stage in stages
        if (info := tracker.getStageInfo(stage))
    )

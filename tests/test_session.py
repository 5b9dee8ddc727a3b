"""Tests for concurrent job execution."""

from functools import partial
from threading import Barrier

from wardlens.session import run_concurrently


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def run_job(name: str) -> str:
        spark.sparkContext.setLocalProperty("owner", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(spark, {name: partial(run_job, name) for name in "ab"}) == {
        "a": "a",
        "b": "b",
    }

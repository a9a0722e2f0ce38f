"""Capture the physical plans that Spark executed for a job, including its writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each action in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(100)
        return [latest.apply(n) for n in range(latest.size())]

    plans = []
    last_id = max((run.executionId() for run in list_executions()), default=-1)
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    ]


def extract_operator_tree(plan: str) -> str:
    """Return the operator tree of the final plan, without per-operator details."""
    return plan.partition("\n\n")[0].partition("== Initial Plan ==")[0]

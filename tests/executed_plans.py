"""Helpers for inspecting a job's executed plans and scan metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def capture_final_plans(spark: SparkSession, job: Callable[[], DataFrame]) -> list[str]:
    """Run ``job``, collect its result, and return the final physical plan (after AQE) of every query executed."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    bus.waitUntilEmpty()
    prior_id = status_store.executionsList().last().executionId()
    job().collect()
    bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(prior_id + 1, status_store.executionsList().last().executionId() + 1),
    )
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    return [plan.rpartition("== Initial Plan ==")[0] or plan for plan in plans]


def count_files_read(df: DataFrame) -> int:
    """Execute ``df`` and return the number of files scanned. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numFiles").value() for i in range(scans.size())
    )

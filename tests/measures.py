"""Helpers that read an action's shuffle metrics and physical plans from Spark's status stores."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tests.settings import temporary_settings

# Scale Spark's thresholds to the test data so small inputs don't trigger broadcast joins or partition coalescing.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


class ShuffleMetrics(NamedTuple):
    """Maximum shuffle rows and bytes read by any task, and shuffle rows written per stage."""

    most_rows: int
    most_bytes: int
    written: list[int]


def measure_shuffle(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame
) -> ShuffleMetrics:
    spark = df.sparkSession
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "measured action")
    with temporary_settings(spark, SIMULATED_CLUSTER_CONF):
        transform(df).write.format("noop").mode("overwrite").save()
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    max_rows = 0
    max_bytes = 0
    rows_written = []
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 1000)
        for index in range(tasks.size()):
            read_metrics = tasks.apply(index).taskMetrics().get().shuffleReadMetrics()
            max_rows = max(max_rows, read_metrics.recordsRead())
            max_bytes = max(max_bytes, read_metrics.localBytesRead())
        if tasks.size():
            rows_written.append(
                jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
    return ShuffleMetrics(max_rows, max_bytes, rows_written)


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run the action and return the physical plan of every query it executes."""
    description = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(description, description)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jvm_executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = map(jvm_executions.apply, range(jvm_executions.size()))
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == description
    ]

"""Helpers to temporarily override Spark session config and inspect executed plans."""

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Session config for each test dataset. "awkward" disables automatic broadcast joins and uses a time zone far from UTC.
CONF_BY_DATASET = {
    "tiny": {},
    "awkward": {**NO_BROADCAST, "spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty": {},
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override session config inside a ``with`` block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_run(spark: SparkSession):
    """Yield a list that is populated on exit with the metrics of every Spark stage run in the ``with`` block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))


def plan_lines(df: DataFrame) -> list[str]:
    """Return one line per physical plan operator, top down, using the final plan if ``df`` has been executed."""
    return [
        node.simpleString(100)
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
    ]


def count_operators(df: DataFrame, name: str) -> int:
    """Count the occurrences of an operator in :func:`plan_lines`."""
    return sum(line.split(" ")[0] == name for line in plan_lines(df))


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the plan contains no Python UDFs, Cartesian products or nested loop joins."""
    operator_names = {line.split(" ")[0] for line in plan_lines(df)}
    assert not [
        name
        for name in operator_names
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", name)
    ]


def _walk_plan(node):
    """Yield physical plan nodes, descending into AQE query stages but not cached relations or reused exchanges."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _walk_plan(child)

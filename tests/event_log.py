"""Capture execution statistics for a block of code, including writes, from Spark's event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class ExecutionStats:
    """Query plans, per-stage operators and task counts, and bytes read by text scans."""

    plans: list[str] = field(default_factory=list)
    stages: list[tuple[set[str], int]] = field(default_factory=list)
    text_bytes: int = 0


def _plan_lines(node):
    yield node["simpleString"].replace("\n", " ")
    for child in node["children"]:
        yield from _plan_lines(child)


def _record_event(stats, event):
    if event["Event"].endswith("SQLExecutionStart"):
        stats.plans.append("\n".join(_plan_lines(event["sparkPlanInfo"])))
    elif event["Event"] == "SparkListenerStageCompleted":
        stage = event["Stage Info"]
        scopes = (
            json.loads(rdd["Scope"]) for rdd in stage["RDD Info"] if "Scope" in rdd
        )
        operators = {scope["name"] for scope in scopes}
        stats.stages.append((operators, stage["Number of Tasks"]))
        metrics = {
            metric.get("Name"): metric.get("Value") for metric in stage["Accumulables"]
        }
        if "Scan text " in operators and "InMemoryTableScan" not in operators:
            stats.text_bytes += metrics.get("internal.metrics.input.bytesRead", 0)


@contextmanager
def recording(spark, folder):
    """Log events to the empty ``folder`` and populate the yielded ``ExecutionStats`` on exit."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    stats = ExecutionStats()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield stats
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events") as events:
        for line in events:
            if "SQLExecutionStart" in line[:100] or "StageCompleted" in line[:100]:
                _record_event(stats, json.loads(line))

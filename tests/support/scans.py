"""Collect file scan and shuffle row counts across all Spark jobs run by a block of code."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from tests.support.session import configured


class ScanMetrics(Counter):
    """Rows read per scan location, plus shuffle records written (total) and read (per task)."""

    def __init__(self):
        super().__init__()
        self.shuffled = 0
        self.received = []

    def below(self, directory) -> int:
        return sum(
            row_count
            for location, row_count in self.items()
            if str(directory) in location
        )


@contextmanager
def counting_scans(spark, scratch: Path):
    """Record a Spark event log and use it to populate the yielded ``ScanMetrics`` on exit."""
    log_dir = scratch / uuid4().hex
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    scan_metrics = ScanMetrics()
    try:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield scan_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (log_dir / "events").read_text().splitlines()))
    scan_locations = dict(
        pair
        for event in events
        for pair in _iter_row_counters(event.get("sparkPlanInfo"))
    )
    for event in events:
        if task_metrics := event.get("Task Metrics"):
            scan_metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            scan_metrics.received.append(
                task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
        for accumulator in event.get("Task Info", {}).get("Accumulables", ()):
            if (
                event["Event"] == "SparkListenerTaskEnd"
                and accumulator["ID"] in scan_locations
            ):
                scan_metrics[scan_locations[accumulator["ID"]]] += int(
                    accumulator["Update"]
                )


def _iter_row_counters(plan_node):
    if plan_node and plan_node["nodeName"].startswith("Scan parquet"):
        for metric in plan_node["metrics"]:
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"], plan_node["metadata"]["Location"]
    for child in plan_node["children"] if plan_node else ():
        yield from _iter_row_counters(child)

"""Collect input and shuffle metrics for Spark jobs from an event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield metrics for the Spark jobs run inside the block. The values are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = WorkMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as log_file:
            for event in map(json.loads, log_file):
                if task_metrics := event.get("Task Metrics"):
                    metrics.read += task_metrics["Input Metrics"]["Records Read"]
                    metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ]

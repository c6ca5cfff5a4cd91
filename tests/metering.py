"""Collect Spark task metrics for a block of code from an event log written only while it runs."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_from_shuffle: int
    rows_moved: int


@contextmanager
def tasks_of(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list populated with the block's tasks on exit. `rows_moved` sums input, shuffle read and output rows."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(
            json.loads,
            (Path(log_dir) / "events").read_text(encoding="utf-8").splitlines(),
        )
        tasks += [
            _parse_task_event(event)
            for event in events
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event
        ]


def _parse_task_event(event: dict) -> Task:
    metrics = event["Task Metrics"]
    shuffle_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
    io_rows = (
        metrics["Input Metrics"]["Records Read"]
        + metrics["Output Metrics"]["Records Written"]
    )
    return Task(event["Stage ID"], shuffle_rows, shuffle_rows + io_rows)

"""Helpers for running jobs concurrently, which saves minutes on small inputs, and inspecting their plans."""

import io
import json
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from threading import Event

from pyspark import inheritable_thread_target


def run_selected(request, spark, run) -> dict[str, Future]:
    """Call `run(name)` concurrently for the `name` of each selected test that uses the calling fixture."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run), name)
            for name in sorted(names)
        }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration values."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def losing_shuffle_output(spark, every_seconds: float):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_outputs_periodically():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_outputs_periodically)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@contextmanager
def logging_events(spark, folder):
    """Temporarily write Spark's event log to `folder`. Read it afterwards with `read_logged_events`."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().addToEventLogQueue(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()


def read_logged_events(folder, event_type: str):
    with open(folder / "events") as log_file:
        yield from (
            json.loads(line) for line in log_file if f'{event_type}"' in line[:100]
        )


def measure_shuffle_bytes(spark, folder, run) -> int:
    """Return the total shuffle bytes written during `run()`, creating `folder` for the event log."""
    folder.mkdir()
    with logging_events(spark, folder):
        run()
    task_metrics = (
        event.get("Task Metrics") for event in read_logged_events(folder, "TaskEnd")
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
        if metrics
    )


def get_physical_plan(rows) -> str:
    """Return a DataFrame's physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()

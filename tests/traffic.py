"""Measure shuffle and I/O volume on a synthetic catalogue with clustered casts and one hot key."""

import json
import random
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.catalogues import make_credits, write_tables


def generate_clustered_casts(
    n_titles: int = 5000, n_actors: int = 2000
) -> dict[str, list[str]]:
    """Sample each cast mostly from one cluster of 100 actors, skewed towards its lowest IDs."""
    rng = random.Random(7)

    def sample_actor(cluster_id: int) -> str:
        if rng.random() < 0.15:
            cluster_id = rng.randrange(n_actors // 100)
        return f"p{100 * cluster_id + int(100 * rng.random() ** 2):05}"

    casts = {}
    for title_index in range(n_titles):
        cluster_id = rng.randrange(n_actors // 100)
        cast = [sample_actor(cluster_id) for _ in range(rng.randint(2, 5))]
        casts[f"t{title_index:05}"] = cast + ["presenter"] * (title_index % 10 == 0)
    return casts


def write_catalogue(output_dir: Path, casts: dict[str, list[str]]) -> str:
    """Write catalogue tables for the given casts, with a start year and rating for every title."""
    people = sorted({person for cast in casts.values() for person in cast})
    return write_tables(
        output_dir,
        title_basics=[
            (title, *[None] * 4, 1985 + n % 29) for n, title in enumerate(casts)
        ],
        title_ratings=[(title, Decimal(1 + n % 9)) for n, title in enumerate(casts)],
        title_principals=make_credits(casts),
        name_basics=[
            (person, person, 1920 + n % 70) for n, person in enumerate(people)
        ],
    )


def measure_bytes_per_credit(
    spark: SparkSession, work_dir: Path, query: Callable[[SparkSession, str], DataFrame]
) -> float:
    """Return the bytes a query shuffles, spills and writes per credit.

    Automatic broadcast joins are disabled so that joins shuffle as they would on large tables.
    """
    casts = generate_clustered_casts()
    data_dir = write_catalogue(work_dir, casts)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    task_metrics = _collect_task_metrics(
        spark,
        work_dir / "events",
        lambda: query(session, data_dir).write.format("noop").mode("overwrite").save(),
    )
    n_bytes = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in task_metrics
    )
    assert n_bytes > 0
    return n_bytes / sum(map(len, casts.values()))


def count_rows_read(
    spark: SparkSession, work_dir: Path, job: Callable[[], object]
) -> int:
    """Return the number of rows a job reads from files, including its own intermediate files."""
    task_metrics = _collect_task_metrics(spark, work_dir / "events", job)
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], None]
) -> list[dict]:
    """Run the job with a temporary event log listener and return the metrics of its tasks."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    spark_conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        spark_conf.set(f"spark.eventLog.{name}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), log_uri, spark_conf, hadoop_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "job").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]

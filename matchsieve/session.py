"""Spark session setup, the shared checkpoint directory and concurrent execution of actions."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from matchsieve.errors import MatchsieveError

# Settings that cannot be changed once Spark has started.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and training jobs reuse more distinct plans than the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size estimates after parsing or checkpointing can be far too low, so base automatic
    # broadcasts on AQE runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # Unlike ICU, JVM lower-casing has an ASCII fast path and no tables to build at start-up.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Avoid sorting by partition column in tasks that write to only one or two partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Match tables are wide. Whole-stage codegen fuses their projections into one method that
    # exceeds the JVM's 8000-byte JIT compilation limit and runs five times slower. These two
    # settings make Spark generate many small methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "30",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings`, applying recommended defaults to unset keys."""
    options = _STARTUP_SETTINGS | (settings or {})
    spark = SparkSession.builder.appName("matchsieve").config(map=options).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise MatchsieveError(
                "Set spark.checkpoint.dir to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="matchsieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use cores that short stages would leave idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Session-level helpers: where jobs keep their working data.

Jobs that must write (cleaned tables, exports, streaming state) keep their
files under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Nothing here ever deletes a folder: every write
goes to a fresh, uniquely named version folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``.  Only
    when neither is set does the session get one, under the warehouse folder
    (a shared location on a cluster).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder under the checkpoint root where marketlens keeps its tables."""
    return f"{checkpoint_root(spark)}/marketlens"


def new_version() -> str:
    """A sortable, unique version name: epoch milliseconds plus a random tag."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path (not yet created) for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{new_version()}"


def side_by_side(run: Callable[[Item], Result], items: Iterable[Item], at_once: int = 4) -> list[Result]:
    """``run(item)`` for each item, a few at a time; results in the order of the items.

    For independent Spark jobs: cores that one job leaves idle, between its
    stages or in its last tasks, work for the others.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(run), item) for item in items]]

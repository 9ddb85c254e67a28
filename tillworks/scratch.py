"""Persist intermediate results in the cluster's shared checkpoint directory.

Both methods truncate lineage and survive executor loss. `checkpoint` is cheaper to write and suits
large results that are reread soon. `materialize` writes Parquet, whose accurate size statistics let
the optimizer choose between a broadcast and a shuffle; it suits join lookup tables and iterative jobs.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.files import Folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillworks-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame,
    metric_expr: str = "count(1)",
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute a SQL aggregate over them in the same pass."""
    observation = Observation()
    materialized = store(rows.observe(observation, F.expr(f"{metric_expr} AS measure")))
    return materialized, observation.get["measure"]


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, and delete its intermediate results and shuffle files.

    Spark would otherwise retain shuffle files until the driver runs garbage collection.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return outer_context.run(materialize, build_fn())
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate results written inside the block, and delete them on exit.

    Streaming jobs wrap each micro-batch in this scope to keep scratch storage bounded.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            folder = Folder(spark, path)
            folder.filesystem.delete(folder.root, True)

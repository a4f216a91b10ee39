"""Checkpointing of intermediate results to the cluster's shared storage, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from surveil.sources.filesystem import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list] = ContextVar("made_in_scope")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may do without the setting."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="surveil-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/surveil-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize ``rows`` to a new Parquet directory and read it back. The files are deleted on application exit.

    ``DataFrame.checkpoint`` would carry over the optimizer's size estimate for the original plan. Estimates
    multiply at every join, until big-integer arithmetic dominates an iterative job's runtime. A Parquet table
    gives accurate size statistics for join planning and allows column pruning downstream.

    Inside ``temporary_checkpoints``, the files are deleted when the block exits unless ``lasting`` is set.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.mode("errorifexists").parquet(folder)
    filesystem, hadoop_path = resolve_path(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    if not lasting:
        _scoped_checkpoints.get([]).append((filesystem, hadoop_path))
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete checkpoints created in the block on exit, so they don't accumulate in a long-running stream."""
    checkpoints = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for filesystem, hadoop_path in checkpoints:
            filesystem.cancelDeleteOnExit(hadoop_path)
            filesystem.delete(hadoop_path, True)


def observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named aggregates during the next action, without an extra pass.

    Call this just before writing: Spark counts each final-stage task only once, even if it is retried.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and also return the named aggregates, computed in the same pass."""
    observed_df, observation = observe_metrics(rows, metrics)
    return checkpoint(observed_df), observation.get

"""Materialise intermediate results in the session's shared checkpoint folder.

Several jobs need a result twice (count it, then use it; split it in two)
or need it fixed so that a recomputation cannot change it. Writing it once
as Parquet under the checkpoint folder (shared storage on a cluster) and
reading it back computes it exactly once, survives the loss of executors,
and cuts the lineage of the plans built on it.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lapsehouse.session import ensure_checkpoint_dir

#: Intermediate tables made by the job that runs now, if it deletes them.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def scratch_path(df: DataFrame) -> str:
    """A new, unique folder under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return it read back."""
    path = scratch_path(df)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_observed(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize`, also returning aggregate ``metrics`` observed during the same write."""
    obs = Observation(f"materialize_{uuid.uuid4().hex[:8]}")
    stored = materialize(df.observe(obs, *metrics))
    return stored, obs.get


def stores_results(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job ``(spark, ...)`` that returns stored tables: the intermediate tables it made are deleted at its end."""

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        made: list[str] = []
        token = _made.set(made)
        try:
            return job(spark, *args, **kwargs)
        finally:
            _made.reset(token)
            for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
                path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    return run

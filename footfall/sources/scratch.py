"""Working space in the shared folder that ``spark.checkpoint.dir`` names, where it outlives any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import Folder

_CHECKPOINTS: ContextVar[list[str] | None] = ContextVar("checkpoints", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be unset only in local mode, which uses a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/footfall/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint, for reuse or to truncate lineage in a loop."""
    get_checkpoint_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    if (tracked_paths := _CHECKPOINTS.get()) is not None:
        tracked_paths.append(_checkpoint_path(checkpointed))
    return checkpointed


class RollingCheckpoint:
    """Checkpoints each iteration of a loop and keeps only the latest, so disk usage does not grow per iteration."""

    def __init__(self):
        self._path = None

    def __call__(self, df: DataFrame) -> DataFrame:
        checkpointed = checkpoint_rows(df)
        if self._path is not None:
            _remove_checkpoint(df.sparkSession, self._path)
        self._path = _checkpoint_path(checkpointed)
        return checkpointed


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that :func:`checkpoint_rows` created inside the block.

    DataFrames backed by those checkpoints cannot be read afterwards.
    """
    token = _CHECKPOINTS.set(tracked_paths := [])
    try:
        yield
    finally:
        _CHECKPOINTS.reset(token)
        for path in tracked_paths:
            _remove_checkpoint(spark, path)


def _checkpoint_path(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def _remove_checkpoint(spark: SparkSession, path: str) -> None:
    parent, _, name = path.rpartition("/")
    Folder(spark, parent).remove(name)

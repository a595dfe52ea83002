"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of what is built on it, and tells the planner its
true size. Scratch folders go when the application ends, or earlier at the end of a ``scratch_scope``.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder in shared scratch space and register it for cleanup."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"skyledger-{label}")
    scope = _current_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Long-running jobs need this to free storage."""
    folders: list[ManagedFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` in scratch space and read it back, using the ``reader`` session if given.

    A DataFrame that is already staged is returned unchanged.
    """
    if df in _staged_folders:
        return df
    folder = create_scratch_folder(df.sparkSession, "stage")
    df.write.parquet(folder.path, mode="append")
    staged = (reader or df.sparkSession).read.schema(df.schema).parquet(folder.path)
    _staged_folders[staged] = folder
    return staged


def staged_bytes(staged: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``stage``."""
    return _staged_folders[staged].size()

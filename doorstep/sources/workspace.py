"""Working folders below ``spark.checkpoint.dir``, the storage that outlives any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources import files

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doorstep-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return the working folder unique to this Spark application."""
    return files.join_path(
        get_checkpoint_root(spark), "doorstep", spark.sparkContext.applicationId
    )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the application folder."""
    return files.join_path(
        get_application_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder for intermediate data, deleted when its ``scratch_scope`` ends or else on application exit."""
    folder = new_folder_path(spark, prefix)
    cleanup = files.make_session_folder(spark, folder)
    if scope := _SCOPE.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so long jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    path = files.join_path(folder, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return that table.

    This truncates the lineage like a checkpoint, and later reads benefit from column pruning.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "materialized"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark, "materialized")
    with scratch_scope():
        return _write_and_reload(compute(), folder)

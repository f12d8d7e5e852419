"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from feedloom.session import session_settings
from feedloom.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_table_scope: ContextVar[ExitStack | None] = ContextVar("table_scope", default=None)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is shared by all executors and deleted at application exit."""
    return create_temporary_folder(spark, purpose).path


def create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Like ``create_scratch_folder``, but return a context manager that cleans up on exit."""
    return TemporaryFolder(_get_scratch_root(spark), purpose)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within the ``with`` block."""
    with ExitStack() as scope:
        scope.callback(_table_scope.reset, _table_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates lineage in iterative jobs and lets several branches share one computation. Unlike
    a cache, the table survives executor loss and gives the optimizer accurate size statistics.
    """
    return _write(rows, _table_scope.get())


def materialize_step(step_fn: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``step_fn`` and delete its intermediate tables."""
    scope = _table_scope.get()
    with short_lived_tables():
        return _write(step_fn(*args), scope)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def _write(rows: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    folder = create_temporary_folder(spark, "table")
    if scope is not None:
        scope.enter_context(folder)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(folder.path)
    table = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[table] = folder
    return table


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)

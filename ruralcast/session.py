"""Session-level helpers: where tables are written, and size-checked broadcasts.

Every job writes its tables below one root folder. By default that root is the
shared folder the session names in ``spark.checkpoint.dir``, so written tables
survive the loss of executors and cut the lineage of long plans.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from contextlib import contextmanager
from pathlib import Path

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables below this many rows are broadcast to every task; larger
# ones fall back to a shuffled join that AQE may still convert at run time.
BROADCAST_ROW_LIMIT = 200_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a folder
    that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, for tasks that write files of their own, and the folder's path there."""
    store, inside = fs.FileSystem.from_uri(path) if re.match("[A-Za-z][A-Za-z0-9+.-]*:", path) else (fs.LocalFileSystem(), path)
    return store, inside.rstrip("/")


def table_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder holding the written tables: ``out_dir`` or ``<checkpoint dir>/tables``."""
    return (out_dir or f"{work_dir(spark)}/tables").rstrip("/")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and the join shuffles,
    with AQE free to re-plan it from the real sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Within the block, delete each action's shuffle files as soon as the action ends.

    Meant for jobs that write large steps one after the other: without it the
    shuffle files of every step stay on disk until the driver collects garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared work folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/steps/{name}-{uuid.uuid4().hex}"
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python on executors call this. It zips the package into
    a temporary folder of the driver and registers the archive with
    ``addPyFile``, once per application; Spark then serves it to the executors,
    whatever file system the work folder is on.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    if not package.is_dir():  # imported from an archive: --py-files has sent it already
        return
    archive = Path(tempfile.mkdtemp(prefix="ruralcast-")) / "ruralcast.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for f in sorted(package.rglob("*.py")):
            z.write(f, f.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)

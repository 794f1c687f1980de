"""Session-level helpers: shared work folders and partition sizing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, models and stream checkpoints.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    (or the one already given to ``SparkContext.setCheckpointDir``). Only when
    neither is set and the session is local (as in tests) a temporary folder is
    made and registered as the checkpoint directory; a cluster session without
    a shared folder is an error, since executors cannot share a local folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster "
                           "(intermediate tables and checkpoints are written there)")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="reclift-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key] + "/checkpoints")
    return _LOCAL_FALLBACK[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside free the disk of their shuffles as soon as they end."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str, **options: int | str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    Several readers then share one computation, and lost executors repeat none of it.
    Its shuffles are not needed again and leave the disk once it is written.
    ``options`` are those of the Parquet writer.
    """
    path = fresh_dir(df.sparkSession, name)
    with freed_shuffles(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whichever file system it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` and iterative ML fits have a folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/checkpoints")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used as the default for explicit repartitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

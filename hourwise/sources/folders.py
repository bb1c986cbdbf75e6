"""Hadoop FileSystem utilities and the cluster's shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet readers ignore names that start with an underscore.
_OWNERSHIP_MARKER = "_hourwise"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path) and not fs.mkdirs(path):
        raise OSError(f"could not create {folder}")


def claim_folder(spark: SparkSession, folder: str) -> bool:
    """Add this library's ownership marker if ``folder`` is missing or empty, and return whether the marker exists."""
    fs, path = _resolve_hadoop_path(spark, folder)
    marker_path = f"{folder}/{_OWNERSHIP_MARKER}"
    if not fs.exists(path) or not fs.listStatusIterator(path).hasNext():
        make_folder(spark, marker_path)
    return exists(spark, marker_path)


def list_folder(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names matching the glob ``pattern`` directly under ``folder``, which must exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(folder)
    return sorted(
        entry.getPath().getName()
        for entry in fs.globStatus(
            _resolve_hadoop_path(spark, f"{folder}/{pattern}")[1]
        )
    )


def partition_labels(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions directly under ``folder``, which must exist."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_folder(spark, folder, f"{column}=*")
    ]


def has_content(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file or a non-empty directory, ignoring names starting with ``_`` or ``.``."""
    fs, path = _resolve_hadoop_path(spark, location)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def move_folder(spark: SparkSession, folder: str, destination: str) -> None:
    """Rename ``folder`` to ``destination``."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.rename(path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"could not move {folder} to {destination}")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory accessible to all executors and return its path."""
    folder = f"{_get_checkpoint_dir(spark)}/hourwise/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    folder = create_scratch_folder(spark, prefix)
    try:
        yield folder
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourwise-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

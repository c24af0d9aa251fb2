"""Small file-system helpers over Hadoop's FileSystem, so paths may be local, HDFS or an
object store. Used for commit markers and for listing batch directories."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """True when a Spark write into ``directory`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{directory.rstrip('/')}/{SUCCESS_MARKER}")


def list_subdirectories(spark: SparkSession, directory: str) -> list[str]:
    """Names of the direct subdirectories of ``directory`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, directory)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, directory: str, recursive: bool = True) -> list[str]:
    """Paths of the data files under ``directory``, skipping hidden and metadata entries."""
    fs, jpath = _fs_and_path(spark, directory)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, recursive)
    while it.hasNext():
        p = it.next().getPath()
        parts = p.toUri().getPath().split("/")
        if any(seg.startswith(("_", ".")) for seg in parts[len(jpath.toUri().getPath().split("/")):]):
            continue
        out.append(p.toString())
    return sorted(out)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create ``path`` with its parents; an existing one stays as it is."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to ``target``, which does not exist yet; False if that failed."""
    fs, jpath = _fs_and_path(spark, source)
    return bool(fs.rename(jpath, _fs_and_path(spark, target)[1]))


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` and everything under it. Callers pass only folders they created."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.delete(jpath, True))

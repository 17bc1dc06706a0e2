"""Session settings and shared working folders.

Jobs that cut lineage or keep state (stream checkpoints, staged point-store
merges, archives) need a folder every executor can reach.  On a cluster that is
the folder named by ``spark.checkpoint.dir``; it is read from the session and
never replaced.  Only when the setting is absent -- a local session such as a
test run -- is a private folder created under the system temp directory.
"""

from __future__ import annotations

import fnmatch
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Read and render zone-less sensor times as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir``.  A local session without it gets a fresh
    private folder, which is then recorded in the session so later calls agree.
    A cluster session without it is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running on {master}"
            )
        root = tempfile.mkdtemp(prefix="thermalytics-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _status(spark: SparkSession, path: str):
    """What the file system that holds ``path`` knows about it; None if there is nothing."""
    files, target = _file_system(spark, path)
    return files.getFileStatus(target) if files.exists(target) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark reports the files below it."""
    files, target = _file_system(spark, path)
    return files.makeQualified(target).toString()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if there is no such folder."""
    files, target = _file_system(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(target)] if files.exists(target) else []


def empty_files(spark: SparkSession, folder: str, glob: str) -> list[tuple[str, int]]:
    """Path below ``folder`` and modification time, in milliseconds, of the files without content.

    Folders are listed one by one, as a recursive listing also looks up the permissions
    of every file, which takes a process each on a local disk.
    """
    files, target = _file_system(spark, folder)
    found, folders, start = [], [target], len(qualified(spark, folder)) + 1
    while folders:
        for status in files.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            elif status.getLen() == 0 and fnmatch.fnmatch(status.getPath().getName(), glob):
                found.append((status.getPath().toString()[start:], status.getModificationTime()))
    return found


def read_file(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    files, target = _file_system(spark, path)
    stream = files.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file, which others see once it is whole; an error if it exists."""
    files, target = _file_system(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        files.delete(draft, False)
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)

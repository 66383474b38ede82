"""Where jobs keep intermediate and output tables.

Jobs that write folders or cut lineage use the shared folder that the cluster
names in ``spark.checkpoint.dir``; it is read from the session, never guessed,
because executors on other machines must see the same files.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Where none is configured, a session in local mode gets a new temporary folder.
    On a cluster that is an error: executors on other hosts would not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[[^-]*\])?$", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="comove-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a location every executor can reach."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/comove/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly inside ``path``; none if it does not exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(target):
        return []
    return [s.getPath().toString() for s in file_system.listStatus(target) if s.isDirectory()]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path on it, for tasks that write files themselves."""
    if "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    scheme, rest = path.split("://", 1)
    return fs.FileSystem.from_uri(f"{scheme}://{quote(rest)}")

"""Session-level helpers: table loading, checkpoint and work locations.

Library code never changes shuffle or AQE settings; the session owner does.
Scratch output (quarantine files, staged tables, exports) goes below a work root
taken from the session, so that on a cluster it lands on shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.curato.workDir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be configured (`spark.checkpoint.dir` or
    `SparkContext.setCheckpointDir`) and shared by all executors. Only in local
    mode, where every task runs in this process, is a private folder made.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curato-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root folder for files a job writes for itself (stages, quarantine, exports)."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "-work"
    if not _is_local(spark):
        raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="curato-work-")
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the work root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str, part: str = "") -> list[str]:
    """Names of the folders in `root` that a job finished writing, in order; none if `root` is absent.

    Where a version has several parts, `part` names the one that is written last.
    """
    if not path_exists(spark, root):
        return []
    p, fs = _file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if path_exists(spark, f"{root}/{n}/{part}/_SUCCESS"))


def publish_folder(spark: SparkSession, finished: str, path: str) -> None:
    """Move a folder that this run wrote to the new `path` in one step, so that readers see all of it or nothing."""
    source, fs = _file_system(spark, finished)
    target, _ = _file_system(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"cannot publish {finished} as {path}")

"""Spark session helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cropcast", extra: dict | None = None) -> SparkSession:
    """A session tuned for the jobs: AQE on, UTC, no UI, Arrow transfer."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Parquet files are about 5-10 times smaller than their rows in
        # memory. The planner sizes scans by file size, so without this a
        # fact table whose files look small would be broadcast whole.
        .config("spark.sql.sources.fileCompressionFactor", "8")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When a local session lacks the setting, a fresh folder under the system
    temp directory is made and registered, so later calls in the same session
    agree. On a cluster the machines would not share such a folder, so the
    setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="cropcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The package folder is zipped once per session and handed to
    SparkContext.addPyFile, which distributes it to every executor.
    """
    import cropcast

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(cropcast.__file__))
    out_dir = tempfile.mkdtemp(prefix="cropcast-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "cropcast"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="cropcast")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def materialize(df):
    """Write a DataFrame that several later branches read to the session's
    checkpoint folder and continue from the written copy.

    This cuts the lineage, so a lost executor re-reads the copy instead of
    recomputing the joins behind it, and each branch stops re-running them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SIZE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast-join threshold in bytes; -1 when broadcasting is off."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    m = re.fullmatch(r"(-?[0-9]+)\s*([a-z]*)", text)
    if not m or m.group(2) not in _SIZE_UNITS or int(m.group(1)) < 0:
        return -1
    return int(m.group(1)) * _SIZE_UNITS[m.group(2)]

"""Where jobs write, and versioned dataset folders.

Jobs that produce tables write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can reach it), never into a
machine-local temporary folder. Datasets are updated by writing a new version
directory next to the old ones: an input is never overwritten, and a reader
takes the newest version that finished (has ``_SUCCESS``).
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from the session. Only a local-mode session without one gets a fresh
    folder of its own (there, every task runs on this one machine).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="dryspell-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder (survives lost executors) and cut its lineage.

    Sessions without a local SparkContext (remote sessions) keep the folder on
    the server side; there the checkpoint is taken as configured.
    """
    spark = df.sparkSession
    try:
        has_dir = bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        has_dir = True
    if not has_dir:
        spark.sparkContext.setCheckpointDir(_join(shared_dir(spark), "checkpoints"))
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the shared folder."""
    return _join(shared_dir(spark), "dryspell-jobs", f"{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, path, finished) of every ``vNNNNNN`` directory under ``root``, ascending."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and st.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), st.getPath().toString(), done))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Newest finished version of a dataset, or None."""
    done = [(n, p) for n, p, ok in list_versions(spark, root) if ok]
    return done[-1] if done else None


def next_version_path(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and path of the version after the newest one (finished or not)."""
    versions = list_versions(spark, root)
    n = versions[-1][0] + 1 if versions else 1
    return n, _join(root, f"v{n:06d}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a batch marker) through the Hadoop file system."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def batch_marker(spark: SparkSession, root: str, checkpoint: str, batch_id: int) -> str:
    """Where a dataset records that it holds one batch of one stream.

    Batch numbers start again with every new checkpoint, so the stream's own
    id, which Spark keeps in the checkpoint, is part of the name.
    """
    stream = json.loads(read_marker(spark, _join(checkpoint, "metadata")))["id"]
    return _join(root, "_batches", stream, f"{batch_id:012d}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Content of a marker file, or None when it does not exist."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

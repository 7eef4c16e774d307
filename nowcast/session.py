"""Session conventions shared by every job.

* All times are naive UTC.  Jobs pin ``spark.sql.session.timeZone`` to UTC so that
  zone-less Parquet timestamps, ISO text and calendar parts agree on every executor.
* Anything a job writes (tables, models, stream checkpoints) goes under the shared
  folder named by ``spark.checkpoint.dir``.  When the session has none (a laptop or
  a unit test) one is set under the SQL warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import SparkSession

from nowcast import schemas

_FALLBACK_CHECKPOINT_SUBDIR = "_checkpoints"

# Version of the written tables' layout and semantics; outputs of another version are
# never reused (a derived table or model is rebuilt instead of read stale).
OUTPUT_VERSION = "v5"


def use_utc(spark: SparkSession) -> None:
    """Evaluate every timestamp expression in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session; sets one only when it is unset.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _FALLBACK_CHECKPOINT_SUBDIR
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_token(data_dir: str) -> str:
    """A short, stable name for a folder of input tables."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


RUN_LABEL_CONF = "nowcast.run"


def _input_state(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """A digest of the tables' file names, sizes and times; new data in one of them gives another one."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    seen = []
    for name in sorted(tables):
        table = jvm.org.apache.hadoop.fs.Path(root, f"{name}.parquet")
        files = fs.listFiles(table, True) if fs.exists(table) else None
        while files is not None and files.hasNext():
            f = files.next()
            seen.append(f"{name}/{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode("utf-8")).hexdigest()[:10]


def output_path(spark: SparkSession, data_dir: str, *parts: str, reads: Iterable[str] = schemas.TABLES, lasting: bool = False) -> str:
    """Where a job over ``data_dir`` keeps a named output, under the checkpoint root.

    An output that follows from the tables it ``reads`` has a folder for each state of their
    files, so it is built again after new data lands in them, and older readers keep theirs.
    Logs and stream sinks, which grow, are ``lasting``: their folder stays the same.

    Setting the session option ``nowcast.run`` to a label keeps that run's outputs apart
    (for example a benchmark that must build every table afresh).
    """
    run = spark.conf.get(RUN_LABEL_CONF, "") or ""
    base = [checkpoint_root(spark), "nowcast", OUTPUT_VERSION]
    if run:
        base.append("run-" + "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in run))
    state = "lasting" if lasting else f"inputs-{_input_state(spark, data_dir, reads)}"
    return "/".join([*base, dataset_token(data_dir), state, *parts])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a job has completed a table at ``path``; a write that broke off does not count."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    marks = ("_SUCCESS", "_spark_metadata")
    return any(fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, mark)) for mark in marks)


def materialize(spark: SparkSession, df, path: str):
    """Write ``df`` to ``path``, unless the completed table is there, and return it read back.

    ``path`` tells the input's state (see :func:`output_path`), so a table found there holds
    the same rows.
    """
    if not table_exists(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

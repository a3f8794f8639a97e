"""Session settings, workspace folders and run timestamps."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Settings every mdlake job expects.  AQE re-plans joins at runtime
#: (broadcast only when the measured side is small, split skewed partitions),
#: times are UTC, and Arrow carries batches to Python workers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "mdlake", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Settings fixed at JVM start (such as ``spark.driver.memory``) only apply
    when this call starts the session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and versioned tables below it, so it must be a
    location every executor sees (HDFS, object store, shared mount).
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/mdlake/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def as_timestamp(run_ts) -> Column:
    """A run timestamp literal from a datetime, an ISO string or a Column."""
    if isinstance(run_ts, Column):
        return run_ts
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, _dt.datetime):
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=_dt.timezone.utc)
        return F.lit(run_ts).cast("timestamp")
    return F.to_timestamp(F.lit(str(run_ts)))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def open_shared(path: str):
    """Open a file of the shared folder for reading in a Python task, by its URI as Spark gives it."""
    from urllib.parse import unquote

    from pyarrow import fs

    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem().open_input_file(unquote(local_path(path)))
    store, name = fs.FileSystem.from_uri("s3" + path[3:] if path.startswith("s3a:") else path)
    return store.open_input_file(name)


def env_flag(name: str, default: bool = False) -> bool:
    value = os.environ.get(name)
    if value is None:
        return default
    return value.lower() in ("1", "true", "yes", "on")


_SHIPPED: set[int] = set()


def ensure_importable(spark: SparkSession | None = None) -> None:
    """Ship the mdlake package to Python workers once per SparkContext.

    Arrow UDFs are pickled by reference, so workers must import mdlake even
    when the job was started from another directory.  The package is zipped
    into the shared checkpoint folder and added with ``addPyFile``.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    try:
        zpath = f"{workspace(spark, 'pyfiles')}/mdlake.zip"
    except RuntimeError:
        # No shared folder is configured: workers import mdlake from their own path.
        return
    _write_bytes(spark, zpath, buf.getvalue())
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to any Hadoop-supported location (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()

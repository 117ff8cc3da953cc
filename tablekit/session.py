"""Where jobs keep the files they write.

Exports, round trips and staged copies need a folder that every executor
can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the library reads it from the session and never
falls back to a machine-local folder there. Only a local-mode session with
no checkpoint folder gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _spark_context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext.
        return None


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the config if needed."""
    sc = _spark_context(spark)
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        return configured
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tablekit-")
        if sc is not None:
            sc.setCheckpointDir(local)
            return sc.getCheckpointDir() or local
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/tablekit/{purpose}-{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"

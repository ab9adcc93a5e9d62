"""Session helpers: shared working folder and time zone."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given (a folder every executor can
    reach).  Only a local-mode session without the setting gets a fresh
    folder of its own, so that tests and single-machine runs work unchanged.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(found)
        except Exception:
            pass
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables or stream checkpoints need a shared folder")
    local = tempfile.mkdtemp(prefix="tickwise-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/tickwise/{name}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Instants are shown and parsed in UTC, and a repeated JSON key has its last value, whatever the session default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. ``spark.checkpoint.dir`` is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        current_dir = context.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and f"{posixpath.normpath(urlparse(configured_dir).path)}/"
            not in current_dir
        ):
            context.setCheckpointDir(
                configured_dir or _create_local_dir(context.master)
            )
        return context.getCheckpointDir()


def _create_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="wardlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputation. The checkpoint survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

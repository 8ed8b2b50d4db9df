"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from permitlake.storage.filesystem import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's folder in the checkpoint directory. It is deleted on application exit."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            parent_dir = checkpoint_dir or f"file:{tempfile.gettempdir()}"
            folder = Folder(spark, f"{parent_dir}/permitlake-{uuid.uuid4().hex}")
            folder.create_temporary()
            _application_folders[cache_key] = folder.uri
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in shared scratch storage."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. Parquet also enables column pruning downstream
    and gives the optimizer accurate size statistics for choosing join strategies.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))

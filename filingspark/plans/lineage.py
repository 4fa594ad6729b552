"""Where a run keeps its intermediate tables, and how it cuts lineage.

Reliable checkpoints and work tables go under the shared folder named by the
session setting ``spark.checkpoint.dir``, so a lost executor never loses a
result that later stages depend on.  The library never picks a folder on its
own: the caller (cluster configuration, or a test) sets the setting.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get(_SETTING, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        raise RuntimeError(f"{_SETTING} is not set: name a shared folder for checkpoints and work tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_root_or_none(spark: SparkSession) -> str | None:
    """The shared checkpoint folder, or None when the session names none."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder.

    Without a configured folder the plan is returned as it is (results are
    the same; only the lineage stays long).
    """
    if checkpoint_root_or_none(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's work tables under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "filingspark", name, uuid.uuid4().hex)


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read back, so later steps repeat none of its work.

    Without a configured folder the plan is returned as it is.
    """
    if checkpoint_root_or_none(df.sparkSession) is None:
        return df
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

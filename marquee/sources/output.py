"""Where jobs write, and how they replace an output in one step.

Job outputs go under a caller-given folder. When none is given they go under
the folder the cluster names in ``spark.checkpoint.dir``, which is shared by
every executor; a machine-local temporary folder would not survive losing an
executor.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Version of the default output layout. Streaming jobs keep state under their
# folder; a release that changes a job's state or sink layout raises this so
# it starts fresh instead of resuming from state it cannot read.
LAYOUT_VERSION = 2


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor "
            "can reach, or pass an explicit output folder"
        )
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None,
            dataset: str = "default") -> str:
    """The folder one job writes into: ``out_dir`` or a default under the
    shared checkpoint folder. Jobs write each output to a named subfolder
    of it and replace only those subfolders."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/marquee/v{LAYOUT_VERSION}/{dataset}/{job}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/marquee-scratch/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and
    return the written table read back.

    Spark's file commit protocol writes task output to attempt folders and
    publishes it only when the job commits, so a lost executor's task is
    simply re-run and a failed job leaves no partial output behind.
    """
    if partitions is not None:
        df = df.coalesce(partitions)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there.
    Any other error is raised: a table that cannot be read is not an empty one."""
    try:
        table = spark.read.parquet(path)
        return spark.read.schema(schema).parquet(path) if schema else table
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None

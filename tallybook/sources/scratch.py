"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Mapping
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.files import HadoopFolder

# For megabyte-sized rows. By default Parquet would put 100 in a row group, which a reader loads all at once.
LARGE_ROW_WRITER_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    path = f"{_get_scratch_root(spark)}/tallybook-{label}-{uuid4().hex}"
    HadoopFolder(spark, path).create_until_exit()
    return path


def materialize(
    df: DataFrame, label: str, writer_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, to truncate lineage and give Spark accurate size statistics."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.options(**(writer_options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    root = Path(tempfile.gettempdir(), f"tallybook-{uuid4().hex}").as_uri()
    HadoopFolder(spark, root).create_until_exit()
    context.setCheckpointDir(root)
    return context.getCheckpointDir()

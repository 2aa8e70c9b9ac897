"""Written intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only where none is named and Spark runs locally."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
    folder = tempfile.mkdtemp(prefix="paygl-checkpoints-")
    context.setCheckpointDir(folder)
    return folder


class Workspace:
    """A new folder of intermediate tables for one call of an operator.

    A table written here cuts the lineage: a lost executor costs a reread, not a
    recomputation.  `drop` removes a table that this workspace wrote and no
    later step reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows as Parquet and return them as read from there."""
        path = self.path(name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = self._written.pop(id(table))
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)

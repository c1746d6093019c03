"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgecost.session import work_dir


# The folder of each stored table, which is held along with it so that its id stays its own.
_folders: dict[int, tuple[DataFrame, str]] = {}


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written as a new table in the shared folder and read back.

    This cuts lineage: a lost executor costs only the tasks that read the table.
    """
    spark = frame.sparkSession
    path = work_dir(spark, purpose)
    frame.write.option("compression", "zstd").parquet(path)  # texts and hashes take less disk than by default
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[id(table)] = table, path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` made in this run, once all that was built on them is stored itself."""
    for table in tables:
        _, path = _folders.pop(id(table))
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it does once the driver has collected its garbage.

    Events that wait to be handled still hold the plans of their jobs.
    """
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    spark._jvm.System.gc()

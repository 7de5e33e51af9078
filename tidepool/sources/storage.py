"""The shared working folder and table writers.

Jobs that write tables place them under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Each run takes
a new sub-folder, so nothing written earlier is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session.

    On a cluster it must be configured (``spark.checkpoint.dir``).  Only a
    local-mode session, where every executor shares one disk, gets a fresh
    temporary folder when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a location all executors reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/tidepool/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write Parquet; with ``dynamic`` an overwrite replaces only touched partitions."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that several later steps share one computation."""
    path = new_work_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    rename: dict[str, str] | None = None,
                    columns: list[str] | None = None) -> None:
    """Write chosen, renamed columns as CSV/TSV with a header, in UTF-8.

    White space is kept and quotes inside values are doubled, so that
    ``read_delimited`` gives back the same texts.
    """
    out = df.select(*(columns or df.columns))
    if rename:
        out = out.withColumnsRenamed(rename)
    (out.write.mode("overwrite").option("header", True).option("sep", sep)
        .option("encoding", "UTF-8").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON records; non-ASCII text is kept as written."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   rename: dict[str, str] | None = None, schema=None, multi_line: bool = False,
                   line_sep: str | None = None) -> DataFrame:
    """Read CSV/TSV with a header; keys stay text unless a schema says otherwise.

    ``multi_line`` allows line breaks inside quoted values; each file is then read by one task.
    ``line_sep`` ends a record; if it is not given, the first line end of a file counts.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", multi_line)
    reader = reader.option("lineSep", line_sep) if line_sep else reader
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    df = reader.csv(path)
    df = df.toDF(*[c.strip() for c in df.columns])
    return df.withColumnsRenamed(rename) if rename else df

"""Reading the input tables of a data set folder."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

INPUT_TABLES = (
    "post_snapshots", "registered_users", "label_responses", "companies",
    "memberships", "saved_items", "account_notes", "contract_status",
    "lost_deals", "intent_scores", "category_views", "web_events",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder ``root`` (stored as ``<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, required: dict[str, list[str] | None],
                    what: str = "input") -> None:
    """Fail early when a named column, or a named field of a struct, is missing.

    ``required`` maps a top-level column to the struct fields it must hold
    (``None`` for a plain column).
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = []
    for name, sub in required.items():
        if name not in fields:
            missing.append(name)
            continue
        if sub:
            dtype = fields[name]
            if isinstance(dtype, ArrayType):
                dtype = dtype.elementType
            if not isinstance(dtype, StructType):
                missing.extend(f"{name}.{s}" for s in sub)
                continue
            have = set(dtype.fieldNames())
            missing.extend(f"{name}.{s}" for s in sub if s not in have)
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def find_tables(spark: SparkSession, folder: str, prefix: str = "") -> dict[str, str]:
    """Name and path of each table stored in a folder, on any file system Spark reaches.

    Every sub-folder whose name begins with ``prefix`` is a table; what follows is
    its name, with special characters written as %XX.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    inside = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    folders = sorted((f.getPath().getName(), f.getPath().toString()) for f in inside if f.isDirectory())
    return {unquote(name.removeprefix(prefix)): path for name, path in folders
            if name.startswith(prefix) and name[0] not in "._"}


def read_table_family(spark: SparkSession, folder: str, since: str, date_column: str = "ingestion_date",
                      prefix: str = "", required: dict[str, list[str] | None] | None = None) -> DataFrame:
    """All tables of a folder as one, each row tagged with the name of its table (``source``).

    Tables are stored in one sub-folder per date; those before ``since`` are not
    read.  Columns that some tables lack are NULL there, but each table must have
    the ``required`` ones.
    """
    found = []
    for name, path in find_tables(spark, folder, prefix).items():
        table = spark.read.parquet(path)
        require_columns(table, {date_column: None, **(required or {})}, f"table {name}")
        found.append(table.where(F.col(date_column) >= F.to_date(F.lit(since))).withColumn("source", F.lit(name)))
    if not found:
        raise ValueError(f"no tables in {folder}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)

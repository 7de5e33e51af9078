"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.functions.shipping import ship_by_value
from tidepool.sources.storage import new_work_dir

ship_by_value(__name__)

# A word: any run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Module under which a Python worker keeps an object between tasks.
STATE = "_tidepool_worker_state"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself, with its session set to pass rows to Python in batches of 8 MB at most.

    Rows hold whole texts or blocks of vectors; Spark's own limit of 64 MB is
    held several times over by each task.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return df


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Cuts the lineage, so a lost executor costs one re-read and several later
    steps share one computation.  Shuffle files of the write are given up at its
    end; otherwise they would stay until the driver collects garbage.
    """
    path = new_work_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with further columns at its end."""
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in types.items()))
    return StructType([*df.schema.fields, *added.fields])


def null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which a NULL key matches a NULL key; ``right`` adds its other columns."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    match = F.lit(True)
    for k in keys:
        match = match & left[k].eqNullSafe(renamed[f"__{k}"])
    return left.join(renamed, match, how).drop(*[f"__{k}" for k in keys])


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def worker_state(key: str, make: Callable[[], object]) -> object:
    """An object kept by a Python worker process, made on first use, until one with another key is asked for.

    Functions shipped by value get fresh globals in every task; caches that
    should outlive a task live here instead.  Workers serve one job after
    another, so only the latest cache stays, and only while tasks use it.
    """
    home = sys.modules.setdefault(STATE, types.ModuleType(STATE))
    if getattr(home, "key", None) != key:
        home.value = None
        return_memory()
        home.key, home.value = key, make()
        return_memory()
    home.used = True
    return home.value


def drop_unused_state() -> None:
    """Forget the object kept by this worker if nothing asked for it since the last call."""
    home = sys.modules.get(STATE)
    if home and not getattr(home, "used", False):
        del sys.modules[STATE]
    elif home:
        home.used = False


def return_memory() -> None:
    """Hand memory that this worker freed back to the system; workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``size`` bytes of text, one row at least.

    Before the first batch and between batches, memory that is no longer used
    goes back to the system.
    """
    drop_unused_state()
    return_memory()
    for batch in batches:
        start = 0
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_pylist()
        held = 0
        for i, n in enumerate(lengths):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
        del batch
        return_memory()


def texts_as_bytes(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    return [b or b"" for b in batch.column(name).cast(pa.binary()).to_pylist()]

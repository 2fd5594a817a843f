"""Shared steps of the text operators: Arrow batches in tasks, words and word windows."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

import cinelake
from cinelake.session import new_run_folder

#: Odd multiplier that mixes the words of a window; overflow wraps.
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(None)
def _shipped(application: str) -> None:
    package = Path(cinelake.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='cinelake-')}/cinelake", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, which need not have it; Spark copies it from the driver once."""
    _shipped(spark.sparkContext.applicationId)


def map_batches(
    df: DataFrame, columns: list[str], schema: str, work: Callable[[Iterator[list[list]]], Iterable[dict[str, list]]]
) -> DataFrame:
    """Run ``work`` once per partition over the named columns.

    ``work`` gets the batches as lists of column values and yields dicts of columns
    that follow ``schema``.  Batches are bounded by Spark's Arrow batch settings.
    """
    ship_package(df.sparkSession)
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in work([column.to_pylist() for column in batch.columns] for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.select(*columns).mapInArrow(run, struct)


def text_column(schema: str, work: Callable[[str], tuple | str], text: str = "text") -> Column:
    """``work`` applied to each text, null counted as empty; the other columns of a row stay in the JVM.

    ``schema`` is one type, or the fields of a struct whose values ``work`` returns in order.
    """
    ship_package(SparkSession.active())
    kind = _parse_datatype_string(schema)
    arrow = to_arrow_type(kind)

    def run(texts: pa.Array) -> pa.Array:
        found = [work(value.as_py() or "") for value in texts]
        if not isinstance(kind, StructType):
            return pa.array(found, arrow)
        columns = zip(*found, strict=True) if found else ((),) * len(arrow)
        values = [pa.array(column, field.type) for column, field in zip(columns, arrow, strict=True)]
        return pa.StructArray.from_arrays(values, fields=list(arrow))

    # Spark repeats deterministic functions in filters above them.
    return F.arrow_udf(run, kind).asNondeterministic()(F.col(text))


def small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has few rows; otherwise Spark plans the join by size."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def set_apart(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with all but the ``used`` columns in a struct, and the columns to select to get them back.

    A step may then add columns of any name without touching those of its input.
    """
    others = [F.col(f"`{name}`").alias(f"c{n}") for n, name in enumerate(df.columns) if name not in used]
    back = [F.col(name) if name in used else F.col(f"others.c{n}").alias(name) for n, name in enumerate(df.columns)]
    return df.select(*used, F.struct(F.lit(0).alias("none"), *others).alias("others")), back


def kept_once(df: DataFrame) -> DataFrame:
    """The rows computed once and stored as a table in the shared folder of the session.

    Later steps read the table: a lost executor costs no earlier step, plans stay short
    in loops, and joins are planned by the real size.
    """
    folder = new_run_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit number per word; words are separated by blanks, tabs and line ends (ASCII 9 to 13 and 32)."""
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit number per window of ``width`` consecutive values; empty if there are fewer."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    mixed = np.zeros(len(values) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ values[k : k + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed

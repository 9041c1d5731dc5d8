"""Column and table helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.workspace import remove_folder, scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Paths that ``temporary_folder`` has named, for each ``temporary_tables`` block that is open.
_temporary: list[list[str]] = []


def ascii_lower(text: Column | str) -> Column:
    """Lower-cases A-Z only; NULL counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(column, F.lit("")), UPPER, UPPER.lower())


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text, so that tasks never have to decode it; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: a split that stays the same from run to run."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared scratch folder and reads it back, which cuts its lineage."""
    path = temporary_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared scratch folder; an open ``temporary_tables`` block removes it."""
    path = scratch_path(spark, name)
    if _temporary:
        _temporary[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that operators write inside the block once the block is left."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            remove_folder(spark, path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def map_batches(df: DataFrame, function: Callable[..., dict[str, object]], schema: str) -> DataFrame:
    """Applies ``function`` to the columns of each Arrow batch, given as lists; it returns the new columns."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    types = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = function(*(part.column(i).to_pylist() for i in range(part.num_columns)))
                yield pa.record_batch([pa.array(columns[f.name], f.type) for f in types], schema=types)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch of long texts into shorter ones, so that a task's memory stays bounded."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, most_bytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
        "binary": pa.binary(), "boolean": pa.bool_(),
    }[name]

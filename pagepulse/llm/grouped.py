"""Python functions over groups of rows that come one row at a time, so that a group need not fit into memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_OUT = 1000


def in_order(df: DataFrame, key: str, *order: str) -> DataFrame:
    """All rows of a key next to each other in one partition, by ``order`` (NULLs first)."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each partition; their order and that of the results stay."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for some in batched(function(rows), ROWS_OUT):
            columns = [pa.array(column, field.type) for column, field in zip(zip(*some), types)]
            yield pa.RecordBatch.from_arrays(columns, schema=types)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, function: Callable[[object, Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function(key, rows)`` to each run of rows with an equal first column, such as :func:`in_order` makes."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0)):
            yield from function(key, group)

    return map_rows(df, run, schema)

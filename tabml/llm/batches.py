"""Run batch functions over the rows of a DataFrame: attach a result, or count keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType


def _rows(column: pa.Array) -> list:
    """The values of a column; lists of numbers go through numpy, which is much faster."""
    kind = column.type
    if pa.types.is_list(kind) and pa.types.is_integer(kind.value_type) and not column.values.null_count:
        values, edges = column.values.to_numpy(), column.offsets.to_numpy()
        lists = [values[a:b].tolist() for a, b in zip(edges, edges[1:])]
        return [x if known else None for x, known in zip(lists, column.is_valid().to_pylist(), strict=True)]
    return column.to_pylist()


def attach(df: DataFrame, inputs: Sequence[str], into: str, result: StructType,
           prepare: Callable[[], Callable[..., list[dict] | pa.Array]], chunk_rows: int = 256) -> DataFrame:
    """``df`` with a struct column ``into`` computed from the columns ``inputs``.

    ``prepare`` runs once per task and returns the function that turns the input
    columns (lists of equal length) into one dict per row, or into an Arrow array of them.  Rows are handled in
    chunks of ``chunk_rows``, so a task never holds more results than that.  A
    column already named ``into`` is replaced, as ``withColumn`` does.
    """
    kept = [c for c in df.columns if c.lower() != into.lower() or c in inputs]
    source = df.select(*kept)
    passed = [c for c in kept if c.lower() != into.lower()]
    schema = StructType([f for f in source.schema.fields if f.name in passed]
                        + [StructField(into, result)])
    arrow_result = to_arrow_type(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                part = batch.slice(start, chunk_rows)
                rows = compute(*[_rows(part.column(c)) for c in inputs])
                made = rows.cast(arrow_result) if isinstance(rows, pa.Array) else pa.array(rows, arrow_result)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in passed], made], [*passed, into])

    return source.mapInArrow(run, schema)


def document_counts(df: DataFrame, text: str, keys: int,
                    prepare: Callable[[], Callable[[str | None], np.ndarray]]) -> np.ndarray:
    """In how many rows of ``df`` each of the keys 0..keys-1 occurs.

    ``prepare`` runs once per task and returns the function from a text to the distinct
    keys in it.  Each task adds up its own rows first, so what is shuffled and what reaches
    the driver is bounded by the number of keys, whatever the size of the table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = prepare(), np.zeros(keys, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total[found(value.as_py())] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["key", "n"])

    counts = np.zeros(keys, np.int64)
    for key, n in df.select(text).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n")).collect():
        counts[key] = n
    return counts

"""Run a Python function over whole texts in Arrow batches, and keep results of such passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.sources import storage

#: Rows handed over at once, so that a run of very long texts stays small in memory.
ROWS = 512


def map_texts(docs: DataFrame, work: Callable[[pa.Array, list[str]], dict[str, object]], schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``work(ids, texts)`` over slices of the table; null texts arrive as empty ones.

    ``work`` returns the output columns by name, each an Arrow array or a list. Only the two
    columns named are read, so other columns of the table never matter. ``schema`` starts
    with the columns in the order ``work`` returns them.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    empty = docs.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(empty)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                columns = work(part.column(0), part.column(1).to_pylist())
                arrays = [_array(columns[field.name], field.type) for field in types]
                yield pa.RecordBatch.from_arrays(arrays, names=types.names)

    return rows.mapInArrow(run, schema)


def _array(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, safe when executors are lost."""
    spark = df.sparkSession
    path = storage.run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

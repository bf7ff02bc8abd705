"""Small helpers shared by the operators: intermediate tables and Arrow steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and continue from the files.

    The result has no lineage beyond the files, so a lost executor costs one re-read.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             rows_per_batch: int = 2000) -> DataFrame:
    """Run ``fn`` over the rows of each partition as plain tuples, moved in Arrow batches.

    ``fn`` gets one iterator per partition and yields result tuples, so it holds
    one row at a time and memory is bounded by the longest text.
    """
    arrow_schema = _arrow_schema(df, schema)

    def run(batches):
        def rows():
            for batch in batches:
                columns = [c.to_pylist() for c in batch.columns]
                yield from zip(*columns)

        chunk: list[tuple] = []
        for row in fn(rows()):
            chunk.append(row)
            if len(chunk) >= rows_per_batch:
                yield _batch(chunk, arrow_schema)
                chunk = []
        if chunk:
            yield _batch(chunk, arrow_schema)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(StructType.fromDDL(schema))


def text_bytes(column: str = "text"):
    """The UTF-8 bytes of a text column, which Python steps read without decoding."""
    return F.col(column).cast("binary").alias(column)

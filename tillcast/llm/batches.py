"""Add columns to a DataFrame from functions over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def add_columns(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list], text: str | None = None) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` makes from each batch of rows.

    A column of ``df`` that has the name of a new one is replaced by it, though
    ``compute`` still sees the old one. With ``text``, batches are worked on in
    slices of about a megabyte of that column, which keeps memory low.
    """
    added: StructType = _parse_datatype_string(schema)
    lower = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in lower]
    names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in (pieces(whole, text, 1 << 20) if text else [whole])):
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(compute(batch), types)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made, names + [f.name for f in added])

    return df.mapInArrow(run, StructType(kept + list(added)))


def pieces(batch: pa.RecordBatch, text: str | int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``most`` bytes of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end

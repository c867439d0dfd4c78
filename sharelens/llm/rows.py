"""Work on text columns in Arrow batches, with all other columns carried along."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.llm.text_words import SLICE_BYTES, slices


def with_text_results(df: DataFrame, text: str, results: str, work: Callable[[pa.Array], list], size: int = SLICE_BYTES) -> DataFrame:
    """Replace the text column by the ``results`` (a schema string) of ``work``.

    ``work`` gets the texts of a slice of rows and returns one array per result.
    The other columns stay, except those that share a result's name.
    """
    added = T.StructType.fromDDL(results)
    kept = [f for f in df.schema if f.name != text and f.name not in added.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, size):
            columns = [part.column(n) for n in names] + [pa.array(x) for x in work(part.column(text))]
            yield pa.RecordBatch.from_arrays(columns, names + added.names)

    return df.select(*names, text).mapInArrow(run, T.StructType(kept + list(added)))


def id_range(df: DataFrame, column: str, ranges: int) -> Column:
    """Number of the range of ``column`` that a row is in; ranges are in order and hold about as many rows each."""
    marks = [i / ranges for i in range(1, ranges)]
    cuts = sorted({int(c) for c in df.approxQuantile(column, marks, 0.1 / ranges)}) if marks else []
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(column)))

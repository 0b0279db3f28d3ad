"""Small helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from marquee.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    What follows starts from the files: nothing before is computed again,
    also after executors are lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, key: str, text: str, schema: str,
              rows: Callable[[list, list[str]], dict[str, list]]) -> DataFrame:
    """Apply ``rows`` to slices of (keys, texts); a null text counts as an empty one.

    Slices hold at most about 4 MB of text (one text at least), whatever the
    length of the rows.  ``rows`` returns columns of ``schema``.  Workers stay
    alive between tasks, so each task gives its unused memory back at its end.
    """
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for batch in batches:
            for part in slices(batch):
                out = rows(part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_pydict(out, schema=arrow)
        batch = part = out = None
        pa.default_memory_pool().release_unused()

    return df.select(df[key], df[text]).mapInArrow(run, target)


def slices(batch: pa.RecordBatch, max_bytes: int = 4 << 20, text: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``max_bytes`` of text, or one row."""
    size, start = 0, 0
    lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_pylist()
    for i, n in enumerate(lengths):
        if i > start and size + n > max_bytes:
            yield batch.slice(start, i - start)
            size, start = 0, i
        size += n
    if len(lengths) > start:
        yield batch.slice(start)

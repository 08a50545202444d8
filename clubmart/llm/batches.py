"""Utilities for running NumPy code on bounded-size Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clubmart.session import get_shuffle_partitions

# Maps column names to values that Arrow can convert to arrays.
Columns = Mapping[str, object]


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per task on its non-empty batches and cast the output to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Call ``func`` on each non-empty batch and cast the output to ``schema``."""
    return map_tasks(df, lambda batches: map(func, batches), schema)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data to an explicit count so AQE does not coalesce it."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def chunk_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield slices of non-null ``texts`` of about ``max_bytes`` each, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            end_offsets, end_offsets[start] + max_bytes, side="right"
        )
        stop = int(min(max_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def concat_text_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap non-null ``texts`` in a prefix and suffix; return the joined bytes and wrapped sizes."""
    wrapped = [prefix + text + suffix for text in texts.cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, wrapped), np.int64, len(wrapped))
    return np.frombuffer(b"".join(wrapped), np.uint8), sizes


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and dictionary index, in order, plus the binary dictionary."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().cast(pa.binary())
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_non_empty)
    return row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_results(
    results: Sequence[Sequence[np.ndarray]], names: Sequence[str]
) -> Columns:
    """Concatenate partial results, each holding one array per column name."""
    columns = (
        map(np.concatenate, zip(*results, strict=True))
        if results
        else [[]] * len(names)
    )
    return dict(zip(names, columns, strict=True))

"""Helpers for running NumPy code over text on executors, in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from buspulse.llm.corpus import text_or_empty

CHUNK_BYTES = 2**20


def map_texts(
    func: Callable[[list[str]], list],
    return_type: DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column in an Arrow UDF, returning one result per row.

    Nulls are passed as empty strings, and invalid UTF-8 is decoded to replacement characters.
    """
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(batch, pc.binary_length(batch), chunk_bytes):
                yield pa.array(
                    func([text.decode(errors="replace") for text in chunk.to_pylist()]),
                    arrow_type,
                )

    return arrow_udf(process_batches, return_type)(text_or_empty().cast("binary"))


def split_batch(batch: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split a batch into consecutive slices, each exceeding ``limit`` by at most the size of its last element."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // limit, return_index=True, return_counts=True
    )
    for start, length in zip(starts, lengths):
        yield batch.slice(start, length)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

"""Batch texts by byte size for Python UDFs, so memory use doesn't scale with row count or text length."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm.arrays import slice_by_size
from skyledger.llm.texts import sanitize_text

BATCH_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def map_texts(
    text: Column | str, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF with one result per text. It receives size-limited batches without nulls."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield batch_fn(texts[row_slice])

    return arrow_udf(process_batches, return_type)(sanitize_text(text))

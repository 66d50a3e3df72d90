"""Apply vectorized functions to a text column in chunks to bound Python worker memory."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tickloom.llm.arrays import slice_by_size

CHUNK_BYTES = 2**20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD for vectorized processing."""
    return make_valid_utf8(coalesce(text, lit("")))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` in an Arrow UDF, passing chunks of whole texts of similar length."""

    # Non-iterator UDFs in a select share one Python worker, while each iterator UDF gets its own.
    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = byte_lengths(texts)
        order = np.argsort(sizes, kind="stable")
        chunks = (
            texts.take(order[rows])
            for rows in slice_by_size(sizes[order], portion_bytes)
        )
        results = pa.concat_arrays([func(chunk) for chunk in chunks]).take(
            np.argsort(order)
        )
        # Workers are reused and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return results

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    return process_batch.asNondeterministic()(sanitize_text())


def make_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

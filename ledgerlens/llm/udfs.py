"""A column function from a Python function over one text, run in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.pandas.types import from_arrow_type

ROWS_AT_ONCE = 256


def struct_of_text(prepare: Callable[[], Callable[[str | None], tuple]], **fields: pa.DataType) -> Callable[..., Column]:
    """A column function that returns a struct with `fields` for each text.

    `prepare` runs once per task and returns the function to apply, so that models are built once and not per row.
    Results leave in small slices, which bounds the memory of long texts.
    """
    kind = pa.struct(list(fields.items()))

    @F.arrow_udf(returnType=from_arrow_type(kind))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                yield pa.array([function(text.as_py()) for text in batch.slice(start, ROWS_AT_ONCE)], kind)
        pa.default_memory_pool().release_unused()  # the worker may idle while others need the memory

    return apply

"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from footfall.llm.ragged import slice_by_budget

SLICE_BYTES = 4 * 1024 * 1024


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of text. An oversized text is yielded intact in its own slice."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    input_cols: Sequence[Column | str] = ("text",),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``input_cols`` as Arrow arrays. The first must be text.

    Of the existing columns, only those in ``keep`` (all by default) are round-tripped through the Python worker.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [*(docs.schema[name] for name in passthrough_cols), *added_schema]
    )
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, f"c{len(passthrough_cols)}"):
            added_arrays = [
                pa.array(values).cast(dtype)
                for values, dtype in zip(
                    func(*batch.columns[len(passthrough_cols) :]), arrow_types
                )
            ]
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *added_arrays],
                names=output_schema.names,
            )
            # Python workers are reused across tasks and would otherwise hold on to their peak memory.
            pa.default_memory_pool().release_unused()

    projected = docs.select(*map(named, passthrough_cols), *input_cols)
    return projected.toDF(
        *(f"c{i}" for i in range(len(passthrough_cols) + len(input_cols)))
    ).mapInArrow(process_batches, output_schema)

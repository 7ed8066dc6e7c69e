"""Helpers for adding an operator's result columns to its input DataFrame.

Every operator passes its input columns through, regardless of their names. A result column
replaces any input column with the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stemline.llm.blocks import BLOCK_BYTES, block_slices, release_memory, value_sizes
from stemline.operators.joins import join_dimension

NULL_ID_SENTINEL = 2**63 - 1
BATCH_BYTES = 8 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Spark's default suits narrow rows. With text columns, every intermediate buffer holds 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def doc_id_key() -> Column:
    """Return ``doc_id`` as a sort and join key, with null ids sorting last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def block_udf(
    compute: Callable[[pa.Array], Sequence], schema: str, block_size: int = BLOCK_BYTES
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that returns a struct; ``compute`` produces its fields for each block.

    The UDF needs no shuffle. Memory usage depends on ``block_size`` and the longest value, not on
    the partition size.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_block(values: pa.Array) -> pa.Array:
        columns = zip(compute(values), fields, strict=True)
        arrays = [pa.array(column, field.type) for column, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_batch(batch: pa.Array) -> pa.Array:
        slices = block_slices(value_sizes(batch), block_size)
        blocks = [compute_block(batch[row_slice]) for row_slice in slices]
        release_memory()
        return pa.chunked_array(blocks, pa.struct(fields)).combine_chunks()

    # Unlike iterator UDFs, scalar UDFs share one Python worker per projection.
    return F.arrow_udf(compute_batch, return_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once even if a filter follows."""
    # The optimizer inlines a projected expression at each use, but does not inline generators.
    fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def join_results(
    df: DataFrame, keys: Mapping[str, Column], results: DataFrame
) -> DataFrame:
    """Join the non-key columns of ``results``, which must have at most one row per join key."""
    result_columns = [name for name in results.columns if name not in keys]
    packed_df = pack_row_struct(df.drop(*result_columns), keys)
    return join_dimension(packed_df, results, list(keys)).select(
        "row.*", *result_columns
    )


def pack_row_struct(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns`` without name collisions."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)

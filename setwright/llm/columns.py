"""Helpers for reading operator inputs and adding result columns, regardless of a DataFrame's other columns."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)


def sanitize_text(column: str) -> Column:
    """Coerce a string column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def is_finite_vector(column: str) -> Column:
    """Check that an array is non-null and contains only finite numbers. Spark orders NaN above infinity."""
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(is_finite, lit(False))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom value in the open interval (0, 1), deterministic across runs and retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key``. Rows are prefiltered map-side before sorting."""
    sample_hash = uniform_hash(lit("sample"), key)
    fraction = (1.25 * max_rows + 20) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash).limit(max_rows)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of an expensive ``struct`` expression as columns, replacing any with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    # Wrap the struct in a generator so it is evaluated once; otherwise it is inlined into every downstream filter.
    computed_df = df.withColumn(temp_col, explode(array(struct)))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def wrap_original_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in an ``original`` struct and add the derived ``columns`` at the top level."""
    return df.select(
        F.struct("*").alias("original"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_original_columns(
    wrapped_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Restore the original columns and add ``columns`` in the same way as :func:`with_struct_fields`."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    new_fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    unwrapped_df = wrapped_df.select(
        "original.*", explode(array(new_fields)).alias(temp_col)
    )
    return unwrapped_df.withColumns(
        {name: col(temp_col)[name] for name in columns}
    ).drop(temp_col)

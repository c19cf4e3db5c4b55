"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from mastline.llm.arrays import text_slices
from mastline.runtime import materialize, session_settings

# Without this, each step's shuffle files stay on disk until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce("text", lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (one row per ``doc_id``) onto ``docs``. Unmatched documents get nulls."""
    return docs.drop(*results.drop("doc_id").columns).join(results, "doc_id", "left")


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def map_texts(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF over a text column.

    Each task calls ``make_transform`` once and applies the returned function to slices of bounded size.
    """

    @arrow_udf(return_type)
    def transform_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for batch_slice in text_slices(texts):
                yield transform(texts[batch_slice])

    return transform_udf

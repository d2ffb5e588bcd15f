"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.columns import as_column
from nightledger.llm.words import CHUNK_BYTES, WordSpans, chunk_slices
from nightledger.session import read_with_settings, create_scratch_folder, scratch_scope
from nightledger.sources.location import Location

# A join side is broadcast only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

# By default Spark decodes 4,096 rows into a buffer capped at 2 GB; book-length texts overflow it.
SMALL_READER_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}

Measure = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast a column to string, replace invalid UTF-8 and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(as_column(column).cast("string")), F.lit(""))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet corpus in small batches so long texts fit, regardless of session config."""
    return read_with_settings(
        spark, SMALL_READER_BATCH_CONF, lambda session: session.read.parquet(path)
    )


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` in the shared scratch folder so it survives executor loss."""
    return _materialize_at(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job()`` and clean up its intermediate tables."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        return _materialize_at(job(), path)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small, to avoid shuffling the corpus.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized_df, can_broadcast = materialize_and_check_size(df)
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return the result and whether it is small enough to broadcast."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    materialized_df = _materialize_at(df, path)
    within_byte_limit = Location(df.sparkSession, path).size() <= MAX_BROADCAST_BYTES
    return (
        materialized_df,
        within_byte_limit and materialized_df.count() <= MAX_BROADCAST_ROWS,
    )


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    if "text" in df.columns:
        return read_corpus(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def heavy_hitters(counts: DataFrame, total: int, max_items: int) -> pa.Table:
    """Collect the rows whose ``count`` exceeds ``total / max_items``.

    ``total`` is the sum of the ``count`` column, so fewer than ``max_items`` rows can qualify,
    regardless of table size.
    """
    return counts.filter(F.col("count") > total // max_items).toArrow()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, overwriting any with the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def measure_texts(
    make_measure: Callable[[], Measure],
    schema: str,
    text: Column | str = "text",
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct with the given ``schema`` for each text, one chunk at a time.

    Each task calls ``make_measure`` once. It must return a function that maps non-null texts to one
    array per field.
    """

    def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = make_measure()
        for texts in batches:
            for row_slice in chunk_slices(texts, portion_bytes):
                yield pa.record_batch(dict(measure(texts[row_slice]))).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its fields.
    return F.arrow_udf(measure_batches, schema).asNondeterministic()(
        sanitize_text(text)
    )


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""

    def count_words(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"words": WordSpans(texts).counts}

    return measure_texts(lambda: count_words, "words long", text)["words"]

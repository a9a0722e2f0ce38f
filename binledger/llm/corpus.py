"""Shared corpus helpers for word counts, holdout splits, labels, sampling and staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from binledger.sources.scratch import scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def word_count(text_col: Column) -> Column:
    return regexp_count(text_col, lit(WORD_PATTERN)).cast("bigint")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from all training.

    A document with a null id belongs to no fold, so the result is null.
    """
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a uniform number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def get_consistent_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row for each document whose 0/1 labels all agree."""
    valid_df = labels_df.select(doc_id(), col(label_col).try_cast("int").alias("label"))
    valid_df = valid_df.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_range_df.filter(col("label") == col("top")).drop("top")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows``. Scans ``df`` twice.

    Rows are filtered first, so the sort and limit process only about twice the sample size.
    """
    sample_key = deterministic_uniform(*df.columns)
    return (
        df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def with_working_columns(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Add working columns and rename the input columns to ``_given_<n>`` to avoid collisions."""
    wide_df = df.select("*", *working_cols)
    num_inputs = len(df.columns)
    return wide_df.toDF(
        *(f"_given_{n}" for n in range(num_inputs)), *wide_df.columns[num_inputs:]
    )


def release(df: DataFrame, names: list[str], **results: Column) -> DataFrame:
    """Restore the input column ``names`` and add ``results``, replacing same-named columns."""
    input_cols = [
        results.get(name.lower(), f"_given_{n}") for n, name in enumerate(names)
    ]
    new_names = [name for name in results if name not in map(str.lower, names)]
    return df.select(*input_cols, *map(results.get, new_names)).toDF(*names, *new_names)


def stage_large_table(df: DataFrame) -> DataFrame:
    """Stage a corpus-sized table in the shared scratch directory with minimal disk usage.

    Uses stronger compression than other staged tables, and cleans up the upstream shuffle files as
    soon as the write completes.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(staging_dir, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(staging_dir)

"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the folder containing the ``documents`` and
``labels`` tables. Every stage's output is materialized to shared storage, so losing an executor
recomputes at most part of one stage. All stages but the last preserve their input columns, and
each returns an empty result for an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import length, row_number

from binledger.llm import mixing
from binledger.llm.corpus import read_table, stage_large_table
from binledger.llm.packing import pack_documents
from binledger.llm.quality_rules import drop_low_quality
from binledger.llm.queries import (
    SOURCE_WEIGHTS,
    TOKENIZER,
    training_labels,
    with_checksum,
)
from binledger.llm.simhash import drop_near_duplicates
from binledger.llm.tokenizing import resolve_tokenizer_path
from binledger.llm.toxicity import drop_toxic, fit_toxicity_model


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove junk lines and drop documents that fail the quality rules, including null or empty ones.

    If present, ``n_chars`` is recomputed from the cleaned text.
    """
    filtered_docs = drop_low_quality(docs)
    if "n_chars" not in filtered_docs.columns:
        return filtered_docs
    return filtered_docs.withColumn("n_chars", length("text").cast("bigint"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic. Null and empty texts are scored like any other.

    The model is trained on the original texts that were labelled, not on their cleaned versions.
    """
    raw_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, fit_toxicity_model(raw_docs, training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. Copies of a document keep its id."""
    source_weights = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.repeat_documents(docs, mixing.with_repetition_rates(source_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, and return the chunks with their ids.

    Upsampled copies go in separate passes over the ordering curve, because consecutive copies in a
    sequence would teach the model to repeat itself. Mixing produces at most three copies.
    """
    copy_number = row_number().over(
        Window.partitionBy(mixing.document_hash()).orderBy("doc_id")
    )
    return with_checksum(
        pack_documents(docs, resolve_tokenizer_path(TOKENIZER), lap=copy_number)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_large_table(apply_stage(spark, docs, sf_dir))
    return docs

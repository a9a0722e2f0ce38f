"""Queries that run each operator with production settings on the full tables in a folder.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    transform,
    when,
)

from binledger.llm import corpus, katz, mixing, nearest, quality_model, toxicity
from binledger.llm.corpus import read_table
from binledger.llm.packing import pack_documents
from binledger.llm.quality_rules import LINE_DROP_REASONS, clean_documents
from binledger.llm.simhash import find_near_duplicate_groups
from binledger.llm.tokenizing import resolve_tokenizer_path
from binledger.sources.scratch import stage

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"

_CLASSIFIER_FOLDS = 5
_LANGUAGE_MODEL_FOLDS = 10


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, excluding itself.

    Components are quantized to steps of 1/256. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, breaking ties by the smaller id. Vectors that are null or have a null or non-finite
    component are excluded. Scores that overflow a bigint are null.
    """
    scaled = transform("embedding", lambda x: 256 * x.cast("double"))
    quantized = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x)
    )
    vectors = (
        read_table(spark, folder, "embeddings")
        .select("vec_id", quantized)
        .toDF("id", "vector")
    )
    neighbours = nearest.search(
        nearest.build_index(vectors), vectors.filter("id % 50 = 0"), k=5
    )
    score = col("score").try_cast("bigint")
    return neighbours.select("query_id", "rank", col("id").alias("vec_id"), score)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash ``fingerprint`` and its near-duplicate group's min id."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model and score each document; ``predicted`` is 1 if ``score`` >= 0.3.

    Labels in the 20% ``held_out`` split are excluded from training.
    """
    features = quality_model.extract_text_features(
        read_table(spark, folder, "documents")
    )
    model = quality_model.fit_quality_model(
        features, training_labels(spark, folder, "quality")
    )
    return _to_predictions(quality_model.score_quality(features, model), threshold=0.3)


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality rule metrics and ``kept`` flag."""
    evaluated = clean_documents(
        read_table(spark, folder, "documents").select(corpus.doc_id(), "text")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    drop_count_cols = [f"n_{reason}_lines" for reason in LINE_DROP_REASONS]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share", *drop_count_cols
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes (``taken``) to a corpus-sized data mix.

    Source weights cycle through 1, 2, 3, and no source is repeated more than three times. ``size``
    is the document's word count; ``source_size`` and ``target`` are its source's word counts before
    and after mixing.
    """
    size = corpus.word_count(corpus.text()).alias("size")
    doc_hash = mixing.document_hash().alias("identity")
    row_id = monotonically_increasing_id().alias("row")
    docs = read_table(spark, folder, "documents")
    doc_sizes = stage(docs.select(row_id, corpus.doc_id(), "source", size, doc_hash))
    source_sizes = mixing.compute_source_sizes(doc_sizes, col("size"))
    rates = mixing.with_repetition_rates(
        mixing.with_cyclic_weights(source_sizes, SOURCE_WEIGHTS)
    )
    mixed = mixing.repeat_documents(doc_sizes, rates, identity=col("identity"))
    doc_totals = mixed.groupBy("row").agg(
        F.sum("size").alias("taken"), count("*").alias("copies")
    )
    report = mixing.with_source_columns(doc_sizes, rates, "source_size", "target")
    report = report.join(doc_totals, "row", "left").fillna(0, ["taken", "copies"])
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences; return each chunk's position and token id CRC."""
    docs = read_table(spark, folder, "documents")
    chunks = pack_documents(docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return with_checksum(chunks).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model.

    Documents in the ``held_out`` split are excluded from training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = corpus.is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = katz.fit_katz_model(docs.filter(~held_out), order=2)
    train_tokens = lit(model.summary.tokens).cast("bigint").alias("train_tokens")
    report_cols = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
    ]
    return katz.score_texts(docs, model).select(*report_cols, "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model and score each document; ``predicted`` is 1 if ``score`` >= 0.5.

    Labels in the 20% ``held_out`` split are excluded from training.
    """
    docs = read_table(spark, folder, "documents").select(corpus.doc_id(), "text")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, folder, "toxic"))
    return _to_predictions(toxicity.score_toxicity(docs, model), threshold=0.5)


def training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` from a column of ``labels``, excluding the 20% held-out split."""
    labels = read_table(spark, folder, "labels").filter(
        ~corpus.is_held_out(_CLASSIFIER_FOLDS)
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed chunks so that readers can verify the token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    packing_cols = ["doc_tokens", "sequence_id", "offset"]
    return chunks.select("doc_id", "start", "length", checksum, *packing_cols, "ids")


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = corpus.is_held_out(_CLASSIFIER_FOLDS).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)

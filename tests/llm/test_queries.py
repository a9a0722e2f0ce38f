import math
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest

from binledger.llm import queries
from binledger.plain_sql import plain_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def held_out(doc_ids, folds):
    return [zlib.crc32(str(doc_id).encode()) % folds == 0 for doc_id in doc_ids]


def test_nearest_neighbours_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    expected = connection.sql(plain_sql(queries.nearest_neighbours)).fetchall()
    actual = queries.nearest_neighbours(spark, folder).collect()
    assert expected and Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, folder, tmp_path, query, label
):
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    flipped_labels = labels.assign(
        **{label: labels[label] ^ pd.Series(held_out(labels.doc_id, 5))}
    )
    flipped_labels.astype({label: int}).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    scores = query(spark, folder).sort("doc_id").toPandas()
    assert scores.equals(query(spark, str(tmp_path)).sort("doc_id").toPandas())
    assert scores.held_out.tolist() == held_out(scores.doc_id, 5)
    labeled_scores = scores[scores.held_out].merge(labels)
    assert (labeled_scores.predicted == labeled_scores[label]).mean() > 0.95


def test_language_model_outperforms_unigram_baseline_on_held_out_text(spark, folder):
    scores = queries.language_model_scores(spark, folder).toPandas()
    train_scores = scores[~scores.held_out]
    held_out_scores = scores[scores.held_out]
    assert scores.held_out.tolist() == held_out(scores.doc_id, 10)
    assert (
        set(scores.train_tokens)
        == {train_scores.n_tokens.sum()}
        == {train_scores.n_known.sum()}
    )
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0


def test_source_mix_approximates_target_sizes(spark, folder):
    mix = queries.source_mix(spark, folder).toPandas()
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        mix["size"].sum()
    )
    assert (mix.taken == mix["size"] * mix.copies).all() and mix.copies.max() <= 3
    for _, source_docs in mix.groupby("source"):
        four_sigma = 2 * math.hypot(*source_docs["size"])
        assert source_docs.taken.sum() == pytest.approx(
            source_docs.target.iloc[0], abs=four_sigma
        )


def test_quality_rules_agree_with_quality_labels(spark, folder):
    report = queries.quality_rule_report(spark, folder).toPandas()
    labeled_report = report[~report.base_failed].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert (labeled_report.kept == labeled_report.quality).mean() > 0.98
    assert not report[report.base_failed].kept.any()


def test_packed_sequences_are_full_except_the_last(spark, folder):
    segments = queries.packed_pieces(spark, folder).toPandas()
    assert set(segments.groupby("sequence_id").length.sum().iloc[:-1]) == {1024}
    assert (
        segments.groupby("doc_id")
        .length.sum()
        .equals(segments.groupby("doc_id").doc_tokens.first())
    )


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    groups = queries.simhash_groups(spark, folder).toPandas()
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (
        groups.component_id <= groups.doc_id
    ).all() and not groups.component_id.is_unique

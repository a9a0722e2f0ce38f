import zlib
from collections import Counter

import pytest

import corpus_pipeline
from binledger.sources.scratch import stage
from tests.llm.texts import create_documents_df, junk, make_edge_case_rows, prose

CLEAN = range(150)
TOXIC = range(200, 240)
JUNK = range(300, 312)
COPIES = range(400, 480)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *((n, prose(n) + "\nAll rights reserved.", "aab"[n % 3]) for n in CLEAN),
        *((n, prose(n, insults=4), "a") for n in TOXIC),
        *((n, junk(n), "a") for n in JUNK),
        *((n, prose(n % 2).replace(" ", "  ", n % 7), "b") for n in COPIES),
        *make_edge_case_rows(),
    ]
    labels = [(n, 1, int(n in TOXIC)) for n in [*CLEAN[:120], *TOXIC[:30]]]
    path = tmp_path_factory.mktemp("corpus")
    docs = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    counts_by_stage = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, folder))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert all(
            row.n_chars == len(row.text) and "rights" not in row.text for row in rows
        )
        counts_by_stage.append(Counter(row.doc_id for row in rows))
    valid_edge_case_ids = [9007, 9009, 9009, 9009, None, -7]
    assert counts_by_stage[0] == Counter(
        [*CLEAN, *TOXIC, *COPIES, *valid_edge_case_ids]
    )
    assert counts_by_stage[1] == Counter([*CLEAN, *COPIES, *valid_edge_case_ids])
    assert counts_by_stage[2] == Counter([*CLEAN, 9007, 9009, None, -7])
    assert (
        set(counts_by_stage[3]) < set(counts_by_stage[2])
        and max(counts_by_stage[3][n] for n in CLEAN) == 3
    )

    segments = corpus_pipeline.run(spark, folder).collect()
    assert (
        Counter(segment.doc_id for segment in segments if segment.start == 0)
        == counts_by_stage[3]
    )
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


@pytest.mark.parametrize(
    ("name", "fewest", "most"),
    [
        ("quality_rules", 6, 6),
        ("toxicity", 14, 14),
        ("simhash_near_dedup", 9, 9),
        ("source_mixing", 9, 42),
        ("packing", 14, 400),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, name, fewest, most
):
    apply_stage = dict(corpus_pipeline.STAGES)[name]
    result_df = apply_stage(
        spark, create_documents_df(spark, make_edge_case_rows(), clashing=True), folder
    )
    assert fewest <= len(result_df.collect()) <= most
    assert apply_stage(spark, create_documents_df(spark, []), folder).collect() == []

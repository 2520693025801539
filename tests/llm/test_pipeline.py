"""Per-stage and end-to-end tests of the corpus pipeline on synthetic data."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ledgerwatch.sources.sinks import stage
from tests.llm.corpora import (
    apply_random_edits,
    inject_task_failure,
    create_documents_df,
    generate_random_text,
    create_dirty_documents_df,
)

CLEAN_DOC_IDS = range(100, 200)


def _write(data_dir, docs, labels: list) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs.sparkSession.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {doc_id: generate_random_text(rng, 120) for doc_id in CLEAN_DOC_IDS}
    # Nonsense words are placeholders for toxic terms.
    texts |= {
        doc_id: f"{generate_random_text(rng, 100)} grobnik flarnish"
        for doc_id in range(30)
    }
    texts |= {
        200: texts[100].replace(" ", "\n"),
        201: apply_random_edits(rng, texts[101], 1) + " end",
    }
    texts |= {202: None, 203: ""}
    labels = [(doc_id, int(doc_id < 30)) for doc_id in [*range(25), *range(100, 180)]]
    return (
        _write(
            tmp_path_factory.mktemp("planted"),
            create_dirty_documents_df(spark, texts),
            labels,
        ),
        texts,
    )


def test_each_filter_drops_expected_documents_despite_task_failures(spark, planted):
    data_dir, texts = planted
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = {*texts, None}
    expected_dtypes = docs.dtypes
    for (_, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(30), [None, 200, 203], [201]]
    ):
        docs = stage(run_stage(spark, inject_task_failure(docs), data_dir))
        expected_ids -= set(dropped_ids)
        assert ({row.doc_id for row in docs.collect()}, docs.dtypes) == (
            expected_ids,
            expected_dtypes,
        )
    assert docs.count() == len(expected_ids)
    for _, run_stage in corpus_pipeline.STAGES[3:]:
        docs = stage(run_stage(spark, inject_task_failure(docs), data_dir))
    assert {row.doc_id for row in docs.collect()} == set(CLEAN_DOC_IDS)


def test_pipeline_end_to_end(spark, planted, plain_ids):
    data_dir, texts = planted
    actual = corpus_pipeline.run(spark, data_dir).collect()
    doc_counts = Counter(row.doc_id for row in actual)
    assert (set(doc_counts), Counter(doc_counts.values())) == (
        set(CLEAN_DOC_IDS),
        {1: 50, 2: 50},
    )
    assert all(row.ids == plain_ids(texts[row.doc_id]) for row in actual)


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, _write(tmp_path, create_documents_df(spark, {}), [])
        ).collect()
        == []
    )

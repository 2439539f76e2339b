"""Tests that each pipeline stage drops exactly the documents seeded for it. The toxic words are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline
from shelfline.llm.queries import read_table
from shelfline.session import get_shared_folder
from shelfline.sources.scratch import materialize
from tests.llm.support import create_documents_df, apply_random_edits, prose
from tests.support import collect_sorted_rows

TOXIC_IDS = set(range(1000, 1060))
EXPECTED_DROPS_BY_STAGE = {
    "toxicity": TOXIC_IDS,
    "exact_dedup": {2000, 3001},
    "jaccard_join": {2001, 2002},
    "decontamination": {2003},
}


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items):
    create_documents_df(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")
    create_documents_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_documents_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(100, 400)) for _ in range(300)]
    benchmark_text = prose(rng, 30)
    docs = [
        *enumerate(texts),
        *((n, f"{prose(rng, 90)} {rng.choice(['zurf', 'skrunt'])}") for n in TOXIC_IDS),
    ]
    docs += [
        (2000, texts[0].replace(" ", "\n ")),
        (2001, apply_random_edits(rng, texts[1], 1)),
        (2002, apply_random_edits(rng, texts[1], 2)),
    ]
    docs += [
        (2003, f"{prose(rng, 70)} {benchmark_text}"),
        (3000, None),
        (3001, ""),
        (None, "No id."),
        (5, texts[5]),
    ]
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id, _ in docs]
    return write_corpus(
        spark,
        tmp_path,
        [*docs, (3002, prose(rng, 50_000))],
        labels,
        [(1, benchmark_text), (None, None)],
    )


def test_each_stage_drops_only_expected_documents(spark, planted):
    docs_df = read_table(spark, planted, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, planted))
        assert docs_df.columns == input_df.columns
        assert {
            doc_id
            for (doc_id,) in set(collect_sorted_rows(input_df, "doc_id"))
            - set(collect_sorted_rows(docs_df, "doc_id"))
        } == EXPECTED_DROPS_BY_STAGE[name]
    expected = [(doc_id,) for doc_id in (None, *range(300), 3000, 3002)]
    assert (
        collect_sorted_rows(docs_df, "doc_id")
        == collect_sorted_rows(
            pack_stage(spark, docs_df, planted).filter("start = 0"), "doc_id"
        )
        == expected
    )


def test_runs_on_empty_corpus_and_cleans_up_intermediate_output(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [], [(1, "one two three four five")])
    shared_dir = Path(get_shared_folder(spark))
    existing_scratch_dirs = set(shared_dir.glob("scratch-*"))
    pieces_df = corpus_pipeline.run(spark, corpus_dir)
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
    assert len(set(shared_dir.glob("scratch-*")) - existing_scratch_dirs) == 1

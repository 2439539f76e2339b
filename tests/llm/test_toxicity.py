"""Tests for the toxicity classifier, which is trained without clean labels. The insults are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from shelfline.llm.toxicity import TrainingConfig, train_toxicity
from shelfline.llm.words import tokenize_casefolded
from tests.llm.support import create_documents_df, sort_rows, prose
from tests.support import collect_sorted_rows

INSULTS = "grobnik zurf blatherwick skrunt fenwallop".split()
BANNER = "Welcome to the forum where tempers run high."


def generate_text(rng, toxic):
    """Generate text with one or two insults if toxic. The banner is harmless but correlated with toxicity."""
    words = prose(rng, rng.randint(10, 150)).split()
    for insult in rng.sample(INSULTS, rng.randint(1, 2) * toxic):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join([BANNER] * (rng.random() < (0.5 if toxic else 0.06)) + words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus = [(n, generate_text(rng, toxic=n % 8 == 0)) for n in range(4000)]
    corpus += [(None, None), (None, ""), *[(4000, corpus[1][1])] * 2000]
    config = TrainingConfig(max_examples=150, values_per_shard=8000)
    return train_toxicity(
        create_documents_df(spark, corpus[:1600:8]),
        create_documents_df(spark, corpus),
        500 / len(corpus),
        config,
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    scores = collect_sorted_rows(
        model.score(
            create_documents_df(
                spark, [(n, generate_text(rng, toxic=n % 2)) for n in range(1000)]
            )
        )
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores) >= 990


def test_edge_case_rows_are_classified_on_full_text(spark, model):
    rng = random.Random(3)
    long_text = prose(rng, 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, BANNER),
        (3, BANNER),
        (None, "kalomi"),
        (4, long_text),
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, (5, f"{long_text} ZURF!"), (None, "skrunt"), (1, "grobnik")],
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id", "text"
    ) == sort_rows(clean_rows)
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_learns_stem_from_two_examples_with_many_variants(spark):
    rng = random.Random(4)

    def generate_stem_text(count):
        return " ".join(
            [prose(rng, 80), *(f"vrusk{rng.randrange(10**6)}" for _ in range(count))]
        )

    # The stem also appears once in some clean texts, so its presence alone is a weak signal.
    toxic_texts = [
        *(generate_stem_text(6) for _ in range(8)),
        *(generate_text(rng, toxic=True) for _ in range(112)),
    ]
    clean_texts = [
        *(generate_stem_text(1) for _ in range(8)),
        *(generate_text(rng, toxic=False) for _ in range(872)),
    ]
    corpus = list(enumerate(toxic_texts + clean_texts))
    model = train_toxicity(
        create_documents_df(spark, corpus[:120:4]),
        create_documents_df(spark, corpus),
        prior=0.12,
    )
    assert collect_sorted_rows(
        model.drop_toxic(
            create_documents_df(
                spark, [(1, generate_stem_text(1)), (2, generate_stem_text(6))]
            )
        ),
        "doc_id",
    ) == [(1,)]


def test_selects_all_rare_insults_as_features_despite_many_common_words(spark):
    common_words = " ".join(f"{n:05x}" for n in range(101_000))
    insults = " ".join(f"z{n:04}" for n in range(2500))
    toxic_texts = [*[f"{common_words} {insults}"] * 3, common_words]
    corpus = list(enumerate([*toxic_texts, *[common_words] * 46]))
    model = train_toxicity(
        create_documents_df(spark, corpus[:4]),
        create_documents_df(spark, corpus),
        prior=4 / 50,
    )
    assert set(tokenize_casefolded(pa.array([insults])).hashes) <= set(model.cues.terms)
    # Only the insults and their stems are selected.
    assert len(model.cues.terms) == 5000


@pytest.mark.parametrize(("n_toxic", "n_unlabelled"), [(0, 5), (5, 0)])
def test_score_falls_back_to_prior_when_either_training_set_is_empty(
    spark, n_toxic, n_unlabelled
):
    rows = [(n, "zurf zurf") for n in range(5)]
    model = train_toxicity(
        create_documents_df(spark, rows[:n_toxic]),
        create_documents_df(spark, rows[:n_unlabelled]),
        prior=0.2,
    )
    assert collect_sorted_rows(model.score(create_documents_df(spark, rows[:1]))) == [
        (0, pytest.approx(0.2))
    ]


def test_training_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    def to_arrow_with_explain(df):
        df.explain()
        return original_to_arrow(df)

    rng = random.Random(1)
    corpus_df = create_documents_df(
        spark, [(n, generate_text(rng, toxic=n < 5)) for n in range(40)]
    )
    original_to_arrow = type(corpus_df).toArrow
    monkeypatch.setattr(type(corpus_df), "toArrow", to_arrow_with_explain)
    train_toxicity(corpus_df.filter("doc_id < 5"), corpus_df, prior=1 / 8)
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

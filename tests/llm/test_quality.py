"""Tests that quality scores combine text features with site priors, with stronger shrinkage for sparse sites.

The low-quality texts are deliberately garbled.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from shelfline.llm.quality import score_quality, add_site_priors, url_host, url_section
from shelfline.operators.frames import create_literal_df
from tests.llm.support import create_documents_df, prose
from tests.support import collect_sorted_rows

DDL = "doc_id long, text string, url string"


def score(spark, rows, labels, **options):
    labels = create_documents_df(spark, labels, "doc_id long, quality int")
    url = col("url")
    return score_quality(
        create_documents_df(spark, rows, DDL),
        labels,
        url_host(url),
        url_section(url),
        **options,
    )


def test_classifies_held_out_documents_and_applies_site_prior(spark):
    rng = random.Random(1)
    site_quality_rates = {
        "good.test/a": 0.95,
        "spam.test/a": 0.05,
        "mixed.test/news": 0.9,
        "mixed.test/ads": 0.1,
    }
    is_good, rows = {}, []
    for doc_id, site in enumerate(
        rng.choices(list(site_quality_rates), [3, 1, 1, 1], k=900)
    ):
        is_good[doc_id], text = rng.random() < site_quality_rates[site], prose(
            rng, rng.randint(20, 200)
        )
        garbled_text = rng.choice(
            [text.upper(), text.replace(" ", " | "), " ".join(text.split()[:6] * 20)]
        )
        rows.append(
            (
                doc_id,
                text if is_good[doc_id] else garbled_text,
                f"https://WWW.{site}/{doc_id}",
            )
        )
    probe_sites = [
        "spam.test/a",
        "mixed.test/ads",
        "new.test/a",
        "mixed.test/news",
        "good.test/a",
    ]
    rows += [
        (1000 + n, "Kalomi | DE nupera.", f"http://{site}/x")
        for n, site in enumerate(probe_sites)
    ]
    rows += [
        (None, None, None),
        (2000, "", "not a url"),
        (2000, "", "not a url"),
        (2001, prose(rng, 200_000), None),
    ]
    labels = [
        *((doc_id, int(is_good[doc_id])) for doc_id in range(450)),
        (0, int(is_good[0])),
        (None, 1),
        (451, None),
    ]

    scored_rows = collect_sorted_rows(
        score(spark, rows, labels, max_examples=300), "doc_id", "score"
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert (
        sum((scores[doc_id] >= 0.5) == is_good[doc_id] for doc_id in range(450, 900))
        >= 441
    )
    probe_scores = [scores[1000 + n] for n in range(len(probe_sites))]
    assert (
        max(probe_scores[:2]) < probe_scores[2] < min(probe_scores[3:])
        and scores[2001] > 0.5
    )


def test_shrinkage_outperforms_raw_means_on_sparse_hosts(spark):
    rng = random.Random(2)
    true_rates = {f"host {n}": rng.betavariate(6, 2) for n in range(400)}
    samples = {
        host: [float(rng.random() < rate) for _ in range(rng.choice([1, 4, 60]))]
        for host, rate in true_rates.items()
    }
    rows = [(host, "", value) for host, values in samples.items() for value in values]
    priors = add_site_priors(
        create_literal_df(spark, rows, "host string, path string, text_score double")
    ).collect()

    global_mean = sum(value for _, _, value in rows) / len(rows)
    assert all(
        row.path_prior == pytest.approx(global_mean)
        for row in priors
        if len(samples[row.host]) == 1
    )
    sparse_rows = [row for row in priors if len(samples[row.host]) == 4]
    raw_mean_error = sum(
        ((sum(samples[row.host]) - row.text_score) / 3 - true_rates[row.host]) ** 2
        for row in sparse_rows
    )
    global_mean_error = sum(
        (global_mean - true_rates[row.host]) ** 2 for row in sparse_rows
    )
    assert sum(
        (row.host_prior - true_rates[row.host]) ** 2 for row in sparse_rows
    ) < min(raw_mean_error / 2, global_mean_error)


def test_handles_empty_labels_or_documents(spark):
    rows = [(1, "Some text.", "http://a.test/"), (2, "MORE!!", "http://a.test/")]
    assert collect_sorted_rows(score(spark, rows, []), "score") == [(0.5,), (0.5,)]
    assert score(spark, [], [(1, 1)]).isEmpty()

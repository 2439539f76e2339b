"""Tests that each model meets its baseline on holdout data, avoids data leakage and handles minimal training data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from shelfline import Database
from shelfline.expected import expand_includes
from shelfline.models import recommendations
from shelfline.models.demand import forecast_genre_demand
from shelfline.models.inactivity import predict_inactive_customers
from shelfline.models.ratings import predict_ratings
from shelfline.models.recommendations import recommend_books
from shelfline.operators.changes import apply_assignments
from shelfline.sources.database import Replace, open_for_write
from tests.support import collect_sorted_rows, run_sql


def copy_with_modified_table(spark, folder, table, transform):
    """Return the URI of a copy of the database in ``folder`` with ``transform`` applied to ``table``."""
    db = open_for_write(spark, folder, None)
    db.commit({table: Replace(transform(db[table]))})
    return db.folder.uri


def copy_with_orders_before(spark, folder, cutoff):
    return copy_with_modified_table(
        spark,
        folder,
        "book_orders",
        lambda orders_df: orders_df.filter(f"order_date < TIMESTAMP_NTZ '{cutoff}'"),
    )


def assert_same_predictions(left_df, right_df, key_columns, value_column):
    left_values, right_values = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(df, *key_columns, value_column)
        }
        for df in (left_df, right_df)
    )
    assert left_values == pytest.approx(right_values, rel=1e-6)


def test_rating_predictions_beat_baseline_without_leakage(spark, medium, output):
    predictions_df = predict_ratings(spark, medium, output)
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df, "rating", "predicted_rating")
    ).T
    train_clause = "from reviews where rating between 0 and 10 and (review_date >= '2025-03-01') is not true"
    train_mean = run_sql(medium, f"select avg(rating) {train_clause}")[0][0].as_py()
    rmse, baseline_rmse = (
        math.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse <= 0.95 * baseline_rmse
    assert Database(spark, output)[
        "rating_predictions_scores"
    ].first() == pytest.approx((len(actual), rmse, baseline_rmse))

    holdout_filter = "review_date >= DATE '2025-03-01' AND rating BETWEEN 0 AND 10"
    flipped_folder = copy_with_modified_table(
        spark,
        medium,
        "reviews",
        lambda reviews_df: apply_assignments(
            reviews_df, holdout_filter, {"rating": "10 - rating"}
        ),
    )
    assert_same_predictions(
        predictions_df,
        predict_ratings(spark, flipped_folder),
        ["id"],
        "predicted_rating",
    )


def test_recommendations_are_competitive_with_popularity_baseline_without_leakage(
    spark, medium, output
):
    result_df = recommend_books(spark, medium, output)
    sql = """select distinct customer_id, book_id, order_date < '2025-06-01' as earlier from {{plans/sold_books}}
             where customer_id in (select id from shop_customers)"""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for row in run_sql(medium, expand_includes(sql)).to_pylist():
        (train_purchases if row["earlier"] else holdout_purchases)[
            row["customer_id"]
        ].add(row["book_id"])
    for customer, *rec in collect_sorted_rows(result_df):
        recs_by_customer[customer].append(rec)
    buyer_counts = Counter(book for books in train_purchases.values() for book in books)
    popular_books = sorted(buyer_counts, key=lambda book: (-buyer_counts[book], book))

    assert recs_by_customer.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        ranks, books, scores = zip(*recs)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(books) & buyer_counts.keys() - train_purchases[customer]) == 10
        hits += bool(holdout_purchases[customer] & set(books))
        baseline_hits += bool(
            holdout_purchases[customer]
            & set(
                [
                    book
                    for book in popular_books
                    if book not in train_purchases[customer]
                ][:10]
            )
        )
    assert hits >= 0.9 * baseline_hits
    assert Database(spark, output)["recommendations_scores"].first() == (
        len(recs_by_customer),
        hits,
    )

    without_holdout_df = recommend_books(
        spark, copy_with_orders_before(spark, medium, "2025-06-01")
    )
    assert_same_predictions(
        result_df, without_holdout_df, ["customer_id", "list_rank"], "score"
    )


def test_candidate_pruning_matches_brute_force_scoring(spark, shop, monkeypatch):
    prior, rng = 2.0, random.Random(6)
    monkeypatch.setattr(recommendations, "_PRIOR_RANGE", (prior, prior))
    monkeypatch.setattr(recommendations, "_RUN", 7)
    genre_by_book = {
        book: rng.choice([None, "", "A", "A", "B"]) for book in range(1, 61)
    }
    purchases = {
        customer: {
            min(rng.sample(list(genre_by_book), 2)) for _ in range(rng.randint(1, 9))
        }
        for customer in range(2, 50)
    }
    purchases[1] = set(range(4, 61))
    folder = shop(
        books=[{"id": book, "genre": genre} for book, genre in genre_by_book.items()],
        shop_customers=[{"id": customer} for customer in purchases],
        book_orders=[
            {"id": n, "customer_id": n, "order_date": datetime(2025, 1, 1)}
            for n in purchases
        ],
        order_details=[
            {"order_id": customer, "book_id": book}
            for customer in purchases
            for book in purchases[customer]
        ]
        * 2,
    )
    buyer_counts = Counter(book for books in purchases.values() for book in books)
    genre_counts = Counter(genre_by_book[book] for book in buyer_counts.elements())

    def compute_score(customer, book):
        same_genre_count = sum(
            genre_by_book[purchased_book] == genre_by_book[book]
            for purchased_book in purchases[customer]
        )
        genre_affinity = (
            same_genre_count
            + prior * genre_counts[genre_by_book[book]] / buyer_counts.total()
        ) / (len(purchases[customer]) + prior)
        return genre_affinity * buyer_counts[book] / genre_counts[genre_by_book[book]]

    rows = collect_sorted_rows(recommend_books(spark, folder))
    assert [row[3] for row in rows] == pytest.approx(
        [compute_score(customer, book) for customer, _, book, _ in rows]
    )
    for customer, books in purchases.items():
        top_scores = sorted(
            (compute_score(customer, book) for book in buyer_counts.keys() - books),
            reverse=True,
        )[:10]
        assert [row[3] for row in rows if row[0] == customer] == pytest.approx(
            top_scores
        )


def test_inactivity_model_meets_auc_threshold_without_leakage(spark, medium, output):
    result_df = predict_inactive_customers(spark, medium, output)
    inactive_risks, active_risks = (
        np.array(
            collect_sorted_rows(result_df.filter(f"became_inactive = {label}"), "risk")
        )
        for label in (True, False)
    )
    auc = np.mean(
        (inactive_risks > active_risks.T) + (inactive_risks == active_risks.T) / 2
    )
    assert auc >= 0.75
    assert Database(spark, output)[
        "inactivity_risks_scores"
    ].first().area_under_roc == pytest.approx(auc, abs=0.002)

    sql = """select customer_id, count(early), max(early), count(early) = count(*)
             from (select *, if(order_date < '2025-02-28 12:00:00', order_date, null) as early from book_orders)
             where customer_id in (select id from shop_customers) group by 1 having count(early) > 0"""
    assert collect_sorted_rows(result_df.drop("risk")) == sorted(
        tuple(row.values()) for row in run_sql(medium, sql).to_pylist()
    )
    without_holdout_df = predict_inactive_customers(
        spark, copy_with_orders_before(spark, medium, "2025-02-28 12:00:00")
    )
    assert_same_predictions(result_df, without_holdout_df, ["customer_id"], "risk")


def test_demand_forecast_meets_seasonal_naive_baseline_without_leakage(
    spark, medium, output
):
    result_df = forecast_genre_demand(spark, medium, output)
    sql = """select genre, order_date::date, sum(quantity)::int from {{plans/sold_books}}
             where genre is not null group by all"""
    units_sold = Counter(
        {
            (genre, day): n
            for genre, day, n in map(
                dict.values, run_sql(medium, expand_includes(sql)).to_pylist()
            )
        }
    )
    rows = collect_sorted_rows(result_df)
    genres = sorted({genre for genre, day in units_sold if day < date(2025, 8, 1)})
    forecast_dates = [date(2025, 8, n) for n in range(1, 29)]
    assert [row[:3] for row in rows] == [
        (genre, day, units_sold[genre, day])
        for genre in genres
        for day in forecast_dates
    ]

    abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_abs_error = sum(
        abs(actual - units_sold[genre, date(2025, 7, 25 + (day.day - 1) % 7)])
        for genre, day, actual, _ in rows
    )
    assert abs_error <= baseline_abs_error
    assert Database(spark, output)["demand_forecast_scores"].first() == pytest.approx(
        (abs_error, baseline_abs_error)
    )
    without_holdout_df = forecast_genre_demand(
        spark, copy_with_orders_before(spark, medium, "2025-08-01")
    )
    assert_same_predictions(
        result_df, without_holdout_df, ["genre", "sale_date"], "forecast_units"
    )


def test_models_handle_minimal_training_data(spark, shop):
    folder = shop(
        books=[{"genre": "Returned"}, {"genre": None}],
        shop_customers=[{}, {}],
        book_orders=[
            {"customer_id": n, "order_date": datetime(2025, 1, n)} for n in (1, 2)
        ],
        order_details=[
            {"order_id": 1, "quantity": -4},
            {"order_id": 1, "book_id": 2},
            {"order_id": 2, "quantity": 0},
        ],
        reviews=[{"customer_id": 8, "book_id": 9, "review_date": date(2025, 3, 1)}],
    )
    assert collect_sorted_rows(predict_ratings(spark, folder), "predicted_rating") == [
        (5.0,)
    ]
    assert collect_sorted_rows(
        recommend_books(spark, folder), "customer_id", "list_rank", "book_id"
    ) == [(2, 1, 2)]
    assert collect_sorted_rows(predict_inactive_customers(spark, folder), "risk") == [
        (0.5,),
        (0.5,),
    ]
    assert (
        collect_sorted_rows(forecast_genre_demand(spark, folder), "forecast_units")
        == [(0.0,)] * 28
    )


def test_recommendations_are_independent_of_broadcast_candidate_limit(
    spark, shop, monkeypatch
):
    rng = random.Random(1)
    folder = shop(
        books=[{"genre": (None, "Crime", "Travel")[n % 3]} for n in range(60)],
        shop_customers=[{}] * 20,
        book_orders=[
            {"customer_id": n, "order_date": datetime(2025, 1, 1)} for n in range(1, 21)
        ],
        order_details=[
            {"order_id": n, "book_id": book}
            for n in range(1, 21)
            for book in rng.sample(range(1, 61), n)
        ],
    )
    expected = collect_sorted_rows(recommend_books(spark, folder, top=3))
    original_broadcast = recommendations.F.broadcast
    broadcast_row_counts = []
    monkeypatch.setattr(
        recommendations.F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    monkeypatch.setattr(recommendations, "_RUN", 5)
    assert (
        len(expected) == 60
        and collect_sorted_rows(recommend_books(spark, folder, top=3)) == expected
    )
    assert broadcast_row_counts == [4 * 5]

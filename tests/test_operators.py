"""Test the distributed operators against brute-force references on small datasets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfline.operators import joins
from shelfline.operators.baskets import count_frequent_pairs
from shelfline.operators.changes import apply_assignments, without
from shelfline.operators.constraints import find_changed_rows, find_duplicate_keys
from shelfline.operators.frames import create_literal_df
from shelfline.operators.graphs import connected_components, resolve_chains
from shelfline.operators.numbering import (
    add_file_order_row_numbers,
    add_sorted_row_numbers,
)
from shelfline.operators.running import lookup_max_as_of, add_running_aggregates
from shelfline.sources.scratch import materialize
from tests.support import collect_sorted_rows, settings

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 5, 5, 5, rng.randrange(100)]), rng.randrange(50))
        for _ in range(500)
    ]
    with settings(spark, NO_COALESCE):
        numbered_df = add_sorted_row_numbers(
            create_literal_df(spark, rows, "a int, b int").repartition(partitions),
            ["a"],
        )
    sorted_rows = sorted(
        rows, key=lambda row: (-1 if row[0] is None else row[0], row[1])
    )
    assert collect_sorted_rows(numbered_df, "row_num", "a", "b") == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_duplicate_rows_across_file_splits_get_unique_row_numbers(spark, tmp_path):
    path = str(tmp_path / "rows")
    duplicates_df = spark.range(0, 9000, 1, 3).selectExpr(
        "md5(string(id div 3)) AS value"
    )
    duplicates_df.write.option("parquet.block.size", 8192).parquet(path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = spark.read.parquet(path)
        assert df.rdd.getNumPartitions() > 3
        assert collect_sorted_rows(
            add_file_order_row_numbers(df, "n", first=5), "n"
        ) == [(n,) for n in range(5, 9005)]


@pytest.mark.parametrize("segment", ["time div 7", None])
def test_running_aggregates_carry_over_between_segments(spark, segment):
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.choice("aab"),
            rng.randrange(60),
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for n in range(200)
    ]
    df = create_literal_df(spark, rows, "n int, key string, time int, value int")
    aggregates = {agg_name: (agg_name, "value") for agg_name in ("sum", "min", "max")}
    with settings(spark, NO_COALESCE):
        result_df = add_running_aggregates(
            df, ["key"], expr(segment) if segment else None, ["time"], aggregates
        )
    expected = []
    for n, key, time, _ in rows:
        values = [v for _, k, t, v in rows if k == key and t <= time and v is not None]
        expected.append(
            (n, sum(values), min(values, default=None), max(values, default=None))
        )
    assert collect_sorted_rows(result_df, "n", "sum", "min", "max") == expected


def test_id_range_filter_covers_all_ids_and_skips_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(joins, "STRETCH_BITS", 1)
    monkeypatch.setattr(joins, "MAX_RANGES", 3)
    ids_df = create_literal_df(
        spark, [(n,) for n in (-40, None, 10, 11, 14, 90, 93)], "wanted bigint"
    )
    filtered_df = joins.filter_by_id_ranges(spark.range(-100, 100), "id", ids_df)
    assert collect_sorted_rows(filtered_df) == [
        (n,) for n in (-40, *range(10, 15), *range(90, 94))
    ]
    assert joins.filter_by_id_ranges(spark.range(9), "id", ids_df.limit(0)).isEmpty()


def test_as_of_lookup_uses_only_strictly_earlier_events(spark):
    rows = [("a", 1, 10), ("a", 5, 30), ("a", 9, 20), ("b", 0, 99)]
    events_df = create_literal_df(spark, rows, "key string, seq int, value int")
    lookups_df = create_literal_df(
        spark, [("a", seq) for seq in (1, 2, 5, 6, 40)], "key string, seq int"
    )
    result_df = lookup_max_as_of(events_df, lookups_df, segment_bits=2)
    assert collect_sorted_rows(result_df, "seq", "value") == [
        (1, None),
        (2, 10),
        (5, 10),
        (6, 30),
        (40, 30),
    ]


def test_resolves_merging_cyclic_and_long_chains(spark):
    rng = random.Random(3)
    links = {n: rng.randrange(330) for n in range(300)} | {
        n: n + 1 for n in range(1000, 1200)
    }
    links |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2001}
    expected = []
    for start in sorted(links):
        node, hops = start, 0
        while node in links and hops <= len(links):
            node, hops = links[node], hops + 1
        expected.append(
            (start, None, None, True) if node in links else (start, node, hops, False)
        )
    assert (
        collect_sorted_rows(
            resolve_chains(
                create_literal_df(
                    spark, list(links.items()), "node bigint, target bigint"
                )
            )
        )
        == expected
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(path, path[1:]),
        *((2999, n) for n in range(2000, 2100)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(120)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_counts_frequent_pairs_across_basket_sizes(spark, block_size):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(200), rng.choice([1, 2, 3, 3, 8, 40])) for _ in range(60)
    ]
    baskets += [list(range(300, 310))] * 2 + [list(range(400, 410))]
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    basket_items_df = create_literal_df(spark, rows, "basket int, item int")
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )
    assert (
        collect_sorted_rows(count_frequent_pairs(basket_items_df, block_size))
        == expected
    )


def test_counts_large_basket_without_exploding_all_pairs(spark):
    # Exploding this basket into pairs would produce 45 billion rows.
    large_basket_df = spark.range(300_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(300_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs_df = count_frequent_pairs(
        materialize(large_basket_df.union(two_item_baskets_df))
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(expr("item_b - item_a"), "n_both").count()
    ) == [(1, 2, 150_000)]


def test_assignments_use_pre_update_values_and_null_conditions_leave_rows_unchanged(
    spark,
):
    df = create_literal_df(spark, [(1, 2), (0, 5), (None, 7)], "a int, b int")
    assert collect_sorted_rows(
        apply_assignments(df, "a > 0", {"a": "b", "b": col("a")})
    ) == [(None, 7), (0, 5), (2, 1)]
    assert collect_sorted_rows(without(df, "a = 0")) == [(None, 7), (1, 2)]


def test_null_keys_are_duplicates_unless_nulls_distinct(spark):
    df = create_literal_df(
        spark, [(None,), (None,), ("a",), ("a",), ("a ",)], "isbn string"
    )
    assert collect_sorted_rows(find_duplicate_keys(df, ["isbn"])) == [
        (None, 2),
        ("a", 2),
    ]
    assert collect_sorted_rows(
        find_duplicate_keys(df, ["isbn"], nulls_distinct=True)
    ) == [("a", 2)]


def test_changed_rows_ignore_inserts_and_deletes(spark):
    before_df = create_literal_df(
        spark, [(1, None), (2, None), (3, 5), (4, 5)], "id int, rating int"
    )
    after_df = create_literal_df(
        spark, [(1, None), (2, 9), (3, None), (5, 1)], "id int, rating int"
    )
    assert collect_sorted_rows(find_changed_rows(before_df, after_df, ["id"])) == [
        (2, 9),
        (3, None),
    ]


def test_as_of_lookup_sorts_by_hash_and_handles_collisions(spark, capsys):
    keys_df = spark.range(500_000).selectExpr(
        "concat('order_details:', md5(string(id))) AS key"
    )
    keys_by_hash_df = keys_df.groupBy(F.hash("key")).agg(
        F.min("key").alias("one"), F.max("key").alias("other")
    )
    _, key, colliding_key = keys_by_hash_df.filter("one <> other").first()
    events_df = create_literal_df(
        spark, [(key, 1, 10)], "key string, seq bigint, value bigint"
    )
    result_df = lookup_max_as_of(
        events_df,
        create_literal_df(
            spark, [(key, 2), (colliding_key, 3)], "key string, seq bigint"
        ),
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == plan.count("Sort [_hash") > 0
    assert collect_sorted_rows(result_df, "seq", "value") == [(2, 10), (3, None)]

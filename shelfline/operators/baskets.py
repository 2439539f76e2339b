"""Exact co-occurrence counts for item pairs that share at least two baskets.

Exploding every basket into pairs is quadratic in the size of the largest basket. A prefix filter avoids
that: order the baskets by size and drop each item from its largest basket. A pair with two or more common
baskets still co-occurs in all of them except possibly the largest, which is checked with one lookup per
pair. The largest basket overall loses all its items and so generates no pairs; any other generates pairs
only among the items that it shares with larger baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    struct,
    zeroifnull,
)

from shelfline.operators.joins import attach
from shelfline.sources.scratch import ScratchSpace, materialize

SMALL_BASKET_SIZE = 16
BLOCK_SIZE = 256


def count_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count item pairs in distinct ``basket``, ``item`` rows. The input should be materialized.

    Returns ``item_a`` < ``item_b``, their co-occurrence count ``n_both`` (2 or more), and ``n_a`` and ``n_b``,
    the number of baskets containing each item.
    """
    with ScratchSpace(basket_items.sparkSession) as scratch:
        # Small baskets are cheap in any order. The rest are few, so their sizes can be joined without a shuffle.
        basket_sizes = scratch.table(_sizes(basket_items, above=SMALL_BASKET_SIZE))
        with_sizes = basket_items.join(basket_sizes, "basket", "left").fillna(
            0, ["size"]
        )
        item_stats = materialize(
            with_sizes.groupBy("item").agg(
                count("*").alias("n"), F.max(struct("size", "basket")).alias("largest")
            )
        )
        prefix_items = with_sizes.join(item_stats, "item").filter(
            "basket <> largest.basket"
        )
        oversized_baskets = scratch.table(
            _sizes(prefix_items.filter(col("size") > block_size), above=block_size)
        )
        blocks = materialize(
            _split_into_blocks(prefix_items.drop("size"), oversized_baskets, block_size)
        )
    # Of the two items' largest baskets, only the smaller can contain both, and one item is already known to be in it.
    pair_counts = (
        _generate_cooccurrences(blocks)
        .selectExpr("lower.item AS known", "lower.basket", "higher.item")
        .groupBy("known", "basket", "item")
        .agg(count("*").alias("n_met"))
    )
    return (
        pair_counts.join(
            basket_items.withColumn("found", lit(1)), ["basket", "item"], "left"
        )
        .withColumn("n_both", col("n_met") + zeroifnull("found"))
        .filter("n_both >= 2")
        .selectExpr(
            "least(known, item) AS item_a", "greatest(known, item) AS item_b", "n_both"
        )
        .join(item_stats.selectExpr("item AS item_a", "n AS n_a"), "item_a")
        .join(item_stats.selectExpr("item AS item_b", "n AS n_b"), "item_b")
        .select("item_a", "item_b", "n_both", "n_a", "n_b")
    )


def _sizes(basket_items: DataFrame, above: int) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > above)
    )


def _split_into_blocks(
    basket_items: DataFrame, oversized_baskets: DataFrame, block_size: int
) -> DataFrame:
    """Collect each basket's items into arrays, hash-splitting ``oversized_baskets`` into blocks of about ``block_size``."""
    block_counts = oversized_baskets.select(
        "basket", ceil(col("size") / block_size).alias("n_blocks")
    )
    return (
        attach(basket_items, block_counts, ["basket"])
        .selectExpr("*", "pmod(xxhash64(item), coalesce(n_blocks, 1)) AS block")
        .groupBy("basket", "n_blocks", "block")
        .agg(
            collect_list(struct("largest.size", "largest.basket", "item")).alias(
                "items"
            )
        )
        .filter("n_blocks IS NOT NULL OR size(items) > 1")
    )


def _generate_cooccurrences(blocks: DataFrame) -> DataFrame:
    """Return one row per co-occurrence, with the two items ordered by their largest basket as ``lower`` and ``higher``.

    Block pairs are distributed across the cluster, so no single row or task holds a whole large basket.
    """
    within_block_pairs = blocks.selectExpr(
        "items", "posexplode(items) AS (position, item)"
    ).selectExpr("item", "explode(slice(items, position + 2, size(items))) AS partner")
    split_blocks = blocks.filter("n_blocks IS NOT NULL")
    # Block pairs are small when shuffled but large once exploded, so set the partition count to prevent AQE coalescing.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cross_block_pairs = (
        split_blocks.filter("block > 0")
        .selectExpr(
            "basket",
            "items",
            "block AS own_block",
            "explode(sequence(0, block - 1)) AS block",
        )
        .join(
            split_blocks.selectExpr("basket", "block", "items AS partners"),
            ["basket", "block"],
        )
        .repartition(n_partitions, "basket", "own_block", "block")
        .selectExpr("partners", "explode(items) AS item")
        .selectExpr("item", "explode(partners) AS partner")
    )
    return within_block_pairs.unionByName(cross_block_pairs).selectExpr(
        "least(item, partner) AS lower", "greatest(item, partner) AS higher"
    )

"""Exact Jaccard comparison of shingle sets within candidate groups of any size.

Each group is partitioned into tiles of bounded size. Each pair of tiles forms a cell, which one task compares using
matrix multiplication. A cell emits at most one row per member rather than one per pair.

A large group is first compared with its most central member, the hub, and the members close to the hub form its core.
Jaccard distance satisfies the triangle inequality, so sets within half the maximum distance of the hub are all
pairwise linked, and sets within the full distance are at least in the same connected component. Members of the same
core need no pairwise comparison, so even a billion near-duplicates of one page are processed in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.llm.arrays import from_list_array, sizes_to_list_indices, run_start_mask
from shelfline.llm.documents import DOC_KEY_COLUMNS
from shelfline.llm.tasks import Chunks, Columns, map_groups, combine_batches
from shelfline.llm.words import tokenize_on_whitespace
from shelfline.operators.joins import attach
from shelfline.sources.scratch import ScratchSpace

# Within these bounds, tile size scales with sqrt(group size): small tiles add parallelism, large ones reduce shuffle.
MIN_TILE, MAX_TILE = 64, 1024
SHINGLES_PER_TILE = 200_000

_ELEMENTS_PER_PRODUCT = 2048


def compare_groups(
    candidates: DataFrame,
    threshold: Fraction,
    width: int,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare the ``candidates`` that share any of their ``leaders``. The input should already be materialised.

    Returns rows of ``doc_id``, a ``root`` in the same connected component, and ``n_links``. With ``count_links``, a
    document's ``n_links`` values sum to the total ``n_copies`` of its near-duplicates.
    """
    cores = scratch.table(
        _assign_cores(
            candidates,
            (1 + threshold) / 2 if count_links else threshold,
            width,
            scratch,
        )
    )
    members = _explode_leaders(
        candidates.join(
            cores.select(*DOC_KEY_COLUMNS, "core"), list(DOC_KEY_COLUMNS), "left"
        )
    )
    # A group's largest core gets the highest tile IDs, and its tiles are paired only with tiles outside that core.
    in_main_core = coalesce(col("core") == col("main_core"), lit(False))
    cells = (
        attach(members, scratch.table(_plan_tiles(members)), ["leader"], "inner")
        .withColumn(
            "tile",
            when(in_main_core, col("n_outer") + _tile_id("n_inner")).otherwise(
                _tile_id("n_outer")
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, n_outer - 1 + IF(tile < n_outer, n_inner, 0)))"),
        )
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .select(
            "leader",
            "low",
            "high",
            "tile",
            "doc_id",
            "n_copies",
            "core",
            "leaders",
            "text",
        )
    )
    compare_fn = partial(_compare_cell, threshold, width)
    cell_results = map_groups(
        cells,
        ["leader", "low", "high"],
        compare_fn,
        "doc_id long, root long, n_links long",
    )
    core_totals = cores.groupBy("core").agg(
        F.sum("n_copies").alias("total"), F.min("doc_id").alias("root")
    )
    return cell_results.union(
        attach(cores, core_totals, ["core"]).selectExpr(
            "doc_id", "root", "total - n_copies"
        )
    )


def _assign_cores(
    candidates: DataFrame, closeness: Fraction, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the candidates at least ``closeness`` similar to a hub, with that hub's group leader as ``core``."""
    members = _explode_leaders(candidates)
    groups = members.groupBy("leader").agg(
        _tile_count(count("*"), F.sum("n_shingles")).alias("n_tiles"),
        F.max(struct("centrality", *DOC_KEY_COLUMNS)).alias("hub"),
    )
    large_groups = scratch.table(
        groups.filter("n_tiles > 1").select("leader", "n_tiles", "hub.*")
    )
    tiled_members = members.join(
        large_groups.select("leader", "n_tiles"), "leader"
    ).withColumn("tile", _tile_id("n_tiles"))
    hubs = candidates.join(large_groups, list(DOC_KEY_COLUMNS)).selectExpr(
        "leader", "explode(sequence(0, n_tiles - 1)) AS tile", "text"
    )
    rows = tiled_members.select(
        *hubs.columns, *DOC_KEY_COLUMNS, "n_copies"
    ).unionByName(hubs, allowMissingColumns=True)
    schema = "doc_id long, text_key long, n_copies long, leader long"
    core_members = map_groups(
        rows,
        ["leader", "tile"],
        partial(_filter_close_to_hub, closeness, width),
        schema,
    )
    return core_members.groupBy(*DOC_KEY_COLUMNS, "n_copies").agg(
        F.min("leader").alias("core")
    )


def _plan_tiles(members: DataFrame) -> DataFrame:
    """Return the ``main_core`` and the tile counts inside and outside it for each group that needs comparing."""
    core_stats = members.groupBy("leader", "core").agg(
        count("*").alias("size"), F.sum("n_shingles").alias("shingles")
    )
    groups = core_stats.groupBy("leader").agg(
        expr(
            "max(struct(size, shingles, core)) FILTER (WHERE core IS NOT NULL) AS main"
        ),
        F.sum("size").alias("size"),
        F.sum("shingles").alias("shingles"),
    )
    core_size = zeroifnull("main.size")
    core_shingles = zeroifnull("main.shingles")
    return groups.filter(col("size") > greatest(core_size, lit(1))).select(
        "leader",
        col("main.core").alias("main_core"),
        _tile_count(core_size, core_shingles).alias("n_inner"),
        _tile_count(col("size") - core_size, col("shingles") - core_shingles).alias(
            "n_outer"
        ),
    )


def _explode_leaders(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("leader", explode("leaders"))


def _tile_count(size: Column, n_shingles: Column) -> Column:
    tile_size = least(greatest(2 * sqrt(size), lit(MIN_TILE)), lit(MAX_TILE))
    return least(size, ceil(greatest(size / tile_size, n_shingles / SHINGLES_PER_TILE)))


def _tile_id(n_tiles_col: str) -> Column:
    return pmod(xxhash64(*DOC_KEY_COLUMNS), col(n_tiles_col))


def _filter_close_to_hub(
    closeness: Fraction, width: int, batches: Chunks
) -> Iterator[Columns]:
    tile = combine_batches(batches).sort_by("doc_id", null_placement="at_start")
    core_members = tile[1:].filter(
        _similarity_mask(
            tile["text"], np.arange(1), np.arange(1, len(tile)), closeness, width
        )[0]
    )
    yield {
        name: core_members[name] for name in (*DOC_KEY_COLUMNS, "n_copies", "leader")
    }


def _compare_cell(
    threshold: Fraction, width: int, batches: Chunks
) -> Iterator[Columns]:
    cell = combine_batches(batches).sort_by("doc_id")
    doc_ids, tile_ids, n_copies = (
        cell[name].to_numpy() for name in ("doc_id", "tile", "n_copies")
    )
    leader, low, high = (cell[name][0].as_py() for name in ("leader", "low", "high"))
    left = np.flatnonzero(tile_ids == low)
    right = np.flatnonzero(tile_ids == high)
    is_similar = _similarity_mask(cell["text"], left, right, threshold, width)
    rows, columns = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    src, dst = left[rows], right[columns]

    # Avoid double counting: a pair is counted in its shared core, if any, or else under its lowest shared leader.
    leaders, row_indices = from_list_array(cell["leaders"])
    is_lower_leader = leaders < leader
    core_rows = np.flatnonzero(cell["core"].is_valid().to_numpy(zero_copy_only=False))
    n_shared = _intersection_sizes(
        leaders[is_lower_leader], row_indices[is_lower_leader], left, right, len(cell)
    )
    n_shared += _intersection_sizes(
        cell["core"].drop_null().to_numpy(), core_rows, left, right, len(cell)
    )
    should_count = np.tile(n_shared[rows, columns] == 0, 2)
    n_links = np.bincount(
        np.append(src, dst), n_copies[np.append(dst, src)] * should_count, len(cell)
    )

    roots = _connected_components(src, dst, len(cell))
    should_emit = (n_links > 0) | (roots != np.arange(len(cell)))
    yield {
        "doc_id": doc_ids[should_emit],
        "root": doc_ids[roots[should_emit]],
        "n_links": n_links[should_emit].astype(np.int64),
    }


def _similarity_mask(
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
    width: int,
) -> np.ndarray:
    """Return a mask of the (left, right) pairs whose Jaccard similarity reaches ``threshold``. Not valid for self-pairs."""
    shingles, offsets = tokenize_on_whitespace(texts).shingle_sets(width)
    sizes = np.diff(offsets)
    n_shared = _intersection_sizes(
        shingles, sizes_to_list_indices(sizes), left, right, len(texts)
    )
    return (
        n_shared * threshold.denominator
        >= (sizes[left, None] + sizes[right] - n_shared) * threshold.numerator
    )


def _intersection_sizes(
    elements: np.ndarray,
    set_indices: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    n_sets: int,
) -> np.ndarray:
    """Return the intersection size of each (left, right) pair of sets. Not valid for self-pairs."""
    order = np.argsort(elements)
    is_first = run_start_mask(elements[order])
    is_repeated = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_repeated]) - 1
    set_indices = set_indices[order[is_repeated]]

    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _ELEMENTS_PER_PRODUCT):
        end = min(start + _ELEMENTS_PER_PRODUCT, n_columns)
        chunk = slice(*np.searchsorted(columns, [start, end]))
        incidence = np.zeros((n_sets, end - start), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _connected_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node in each node's connected component, given the undirected edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots

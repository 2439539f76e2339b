"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are grouped into size bands. Within a band, a Jaccard threshold bounds the Hamming distance between two
similar sets. The domain is split into more than half that many partitions, so some contain at most one
difference. Each partition is split further into parts, and every subset that omits one part produces a
signature: the hash of the set's elements in those parts. One of these subsets excludes the difference.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np

from shelfline.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    sizes_to_offsets,
    sizes_to_list_indices,
    concat_ranges,
)

# Without a few extra partitions, the elements of a small set would often hash into too few of them by chance.
EXTRA_PARTITIONS = 3


class Signatures(NamedTuple):
    """Signatures for a batch of sets.

    A set has signatures in at most two adjacent bands, so the band's parity identifies which one.
    ``overlaps[set, parity]`` is the minimum number of signatures it shares with any similar set in that band.
    """

    values: np.ndarray
    owners: np.ndarray
    parities: np.ndarray
    overlaps: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for sets whose Jaccard similarity is at least ``threshold``.

    ``slack`` multiplies the minimum required number of partitions. Similar sets then share several signatures,
    so a join can skip one fewer than that overlap, dropping the most frequent ones, which come from boilerplate.
    """

    threshold: Fraction
    parts: int = 3
    slack: float = 1.2

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.parts < 2 or self.slack < 1:
            raise ValueError(
                "need a threshold in (0, 1], at least two parts and a slack of at least 1"
            )

    def sign(self, elements: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Compute signatures for sets of well-mixed 64-bit elements. Skip sets that can only match exact duplicates."""
        sizes = np.diff(offsets)
        set_indices, bands, distances = self._bands_of(sizes)
        max_band_distances = self._distance(2 * self._tops[bands])
        n_partitions = (
            np.ceil(self.slack * (max_band_distances + 1) / 2).astype(np.int64)
            + EXTRA_PARTITIONS
        )
        n_parts = n_partitions * self.parts
        n_elements = sizes[set_indices]
        part_offsets = sizes_to_offsets(n_parts)

        members = elements[concat_ranges(offsets[set_indices], n_elements)]
        part_indices = (members >> 33).view(np.int64) * np.repeat(
            n_parts, n_elements
        ) >> 31
        part_sums = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_sums, part_indices + np.repeat(part_offsets[:-1], n_elements), members
        )
        part_sums = part_sums.reshape(-1, self.parts)
        projections = sum(part_sums.T)[:, None] - part_sums

        # Unrelated sets share empty projections, so drop those and subtract them from the overlap.
        # The rare sets left with no guaranteed overlap share one fallback signature per band.
        is_nonempty = (projections != 0).ravel()
        n_nonempty = list_sums(is_nonempty, part_offsets)
        min_overlaps = 2 * n_partitions - distances - (n_parts - n_nonempty)
        fallback_indices = np.flatnonzero(min_overlaps < 1)
        subset_hashes = projections + GOLDEN_GAMMA * np.arange(
            self.parts, dtype=np.uint64
        )
        values = np.concatenate(
            [
                subset_hashes.ravel()[is_nonempty],
                np.zeros(len(fallback_indices), np.uint64),
            ]
        )
        assignment_indices = np.concatenate(
            [sizes_to_list_indices(n_nonempty), fallback_indices]
        )

        overlaps = np.full((len(sizes), 2), np.iinfo(np.int32).max, np.int32)
        overlaps[set_indices, bands % 2] = np.maximum(min_overlaps, 1)
        values += mix64(bands.astype(np.uint64) + GOLDEN_GAMMA)[assignment_indices]
        return Signatures(
            mix64(values),
            set_indices[assignment_indices],
            (bands % 2).astype(np.uint8)[assignment_indices],
            overlaps,
        )

    @cached_property
    def _tops(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets are never more than one band apart."""
        upper_bounds = [4]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(2 * upper_bounds[-1], math.ceil(upper_bounds[-1] / self.threshold))
            )
        return np.array(upper_bounds)

    def _distance(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets whose sizes sum to ``total_size``."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_size * ratio.numerator // ratio.denominator

    def _bands_of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each band assignment's set index, band and maximum distance. Pairs match in the larger set's band."""
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        primary_bands = np.searchsorted(self._tops, sizes)
        next_band_sets = np.flatnonzero(max_match_sizes > self._tops[primary_bands])
        set_indices = np.concatenate([np.arange(len(sizes)), next_band_sets])
        bands = np.concatenate([primary_bands, primary_bands[next_band_sets] + 1])
        distances = self._distance(
            sizes[set_indices]
            + np.minimum(max_match_sizes[set_indices], self._tops[bands])
        )
        return (
            set_indices[distances > 0],
            bands[distances > 0],
            distances[distances > 0],
        )

"""Vectorised tokenization of texts into 64-bit word hashes, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_list,
    from_binary_array,
    list_sums,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")
_ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` are the slice ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of each word. ``length`` must be at most eight."""
        return mix64(~(self.heads & _LOW_BYTE_MASKS[length]))

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``width``-word shingles and their offsets. A shorter text is one shingle."""
        counts = self.counts
        starts = sizes_to_offsets(counts + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = self.hashes
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        return distinct_per_list(
            ngram_hashes(padded, width)[concat_ranges(starts[:-1], n_shingles)],
            sizes_to_offsets(n_shingles),
        )


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase A-Z. Null texts yield no words."""
    data, offsets = from_binary_array(texts)
    return _split_and_hash(_normalize_bytes(data, WHITESPACE), offsets)


def tokenize_casefolded(texts: pa.Array) -> TokenizedTexts:
    """Case-fold and split on whitespace and punctuation. Null texts yield no words."""
    data, offsets = from_binary_array(pc.utf8_lower(texts))
    data = _normalize_bytes(data, _ASCII_SYMBOLS)
    lead_positions = np.flatnonzero(data >= 0xC2)
    byte_pairs = data[lead_positions].astype(np.uint16) << 8 | data[lead_positions + 1]
    # UTF-8 sequences to replace: the sharp s, which folds to "ss"; Latin-1 symbols; general and CJK punctuation.
    for mask, width, replacement in (
        (byte_pairs == 0xC39F, 2, ord("s")),
        (byte_pairs < 0xC300, 2, _SPACE),
        ((byte_pairs == 0xE280) | (byte_pairs == 0xE380), 3, _SPACE),
    ):
        data[lead_positions[mask, None] + np.arange(width)] = replacement
    return _split_and_hash(data, offsets)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, width):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


def _normalize_bytes(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Lowercase A-Z, replace separators with spaces, and pad with eight spaces so 8-byte reads stay in bounds."""
    table = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    return np.frombuffer(bytearray(data).translate(table) + b" " * 8, np.uint8)


def _split_and_hash(data: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    in_word = data != _SPACE
    continues_word = np.zeros(len(data), bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = heads + lengths.view(np.uint64) * GOLDEN_GAMMA

    long_words = np.flatnonzero(lengths > 8)
    n_tails = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tails)
    byte_offsets = 8 * concat_ranges(1, n_tails)
    tails = (
        uint64_view[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_words] += list_sums(
        mix64(tails + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(n_tails),
    )
    return TokenizedTexts(
        mix64(hashes), np.searchsorted(starts, text_offsets), lengths, heads
    )

"""Batch tokenization with a word-level cache, so that repeated words are tokenized only once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfline.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_binary_array,
)

MAX_REMEMBERED_WORDS = 500_000

# Uncached words are concatenated before tokenization, which halves the time spent in the tokenizer.
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 256


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """A caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across a boundary where whitespace follows non-whitespace. Texts are
    split into words at those boundaries, and the ids of the most frequent words are cached. Other tokenizers
    bypass the cache and encode whole texts.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._by_word = _splits_before_spaces(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer) if self._by_word else None
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._sizes = np.empty(0, np.int64)
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets. Null texts produce no tokens."""
        if not self._by_word:
            ids, sizes = self._ask(texts.fill_null(""))
            return ids, sizes_to_offsets(sizes)
        words, word_offsets = _split_into_words(texts)
        cache_indices = self._learn(words)
        sizes = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], sizes)
        ]
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        return ids, sizes_to_offsets(sizes)[word_offsets]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached words, and return each word's cache index."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        cache_indices = dict_array.indices.to_numpy()[n_cached:]
        ids, sizes = self._ask_words(dict_array.dictionary[n_cached:])
        self._words, self._ids, self._sizes = (
            dict_array.dictionary,
            np.append(self._ids, ids),
            np.append(self._sizes, sizes),
        )
        self._uses = np.pad(self._uses, (0, len(sizes))) + np.bincount(
            cache_indices, minlength=len(self._words)
        )
        return cache_indices

    def _forget(self) -> None:
        top_indices = np.argsort(self._uses, kind="stable")[
            -(MAX_REMEMBERED_WORDS * 2 // 3) :
        ]
        self._ids = self._ids[
            concat_ranges(
                sizes_to_offsets(self._sizes)[top_indices], self._sizes[top_indices]
            )
        ]
        self._words, self._sizes, self._uses = (
            self._words.take(top_indices),
            self._sizes[top_indices],
            self._uses[top_indices],
        )

    def _ask_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words concatenated at pre-tokenizer boundaries, then split the ids per word by byte offset."""
        data, offsets = from_binary_array(words)
        split_mask = ~_word_boundary_mask(data)[offsets]
        split_mask[::_WORDS_PER_STRING] = True
        ids, _ = self._ask(to_binary_array(data, offsets[split_mask]).view(pa.string()))
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for start in range(0, len(texts), _STRINGS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _STRINGS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return one encoder per worker, so that its word cache is reused across tasks."""
    return Encoder(path)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            step is None
            for step in (tokenizer.normalizer, tokenizer.truncation, tokenizer.padding)
        )
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        and isinstance(model := tokenizer.model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and tokenizer.get_vocab().keys() >= set(pre_tokenizer.alphabet())
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including their leading whitespace, and the index of each text's first word."""
    data, offsets = from_binary_array(texts)
    is_boundary = _word_boundary_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)``, true where a space or newline follows non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # Don't split after characters with UTF-8 lead byte C2, E1, E2 or E3, which include all non-ASCII whitespace.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary

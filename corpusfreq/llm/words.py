"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpusfreq.llm.arrays import sizes_to_offsets, mix, concat_ranges, unpack

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``stem_bytes`` bytes if given."""
        sizes = self.ends - self.starts
        if stem_bytes:
            sizes = np.minimum(sizes, stem_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix(uint64_view[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)])

        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offset = 8 * concat_ranges(1, n_tail_blocks)
        blocks = uint64_view[self.starts[word_idx] + offset]
        blocks &= _BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix(mix(blocks) + offset.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return mix(hashes + sizes.astype(np.uint64))


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace (space and TAB through CR) without normalizing them."""
    data, offsets = unpack(texts)
    return _runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words, dropping punctuation.

    The delimiters are all non-alphanumeric ASCII characters and the Latin-1, general and CJK
    punctuation blocks (U+0080-00BF, U+2000-207F, U+3000-303F).
    """
    data, offsets = unpack(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_indices = np.flatnonzero(data - 0xE2 < 2)
    blocks = 256 * data[lead_indices].astype(np.int64) + data[lead_indices + 1]
    in_word[
        lead_indices[np.isin(blocks, (0xE280, 0xE281, 0xE380))][:, None] + np.arange(3)
    ] = False
    return _runs(data, offsets, in_word)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of ``word_hashes`` in text order, and each text's offsets.

    With ``keep_short``, a text with at least one but fewer than ``n`` words yields a single n-gram.
    """
    n_words = np.diff(offsets)
    n_ngrams = np.maximum(n_words - n + 1, (n_words > 0) & keep_short)
    starts = offsets[:-1] + (n - 1) * np.arange(len(n_words))
    padded = np.zeros(len(word_hashes) + (n - 1) * len(offsets), np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for position in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[position : position + len(hashes)]
    return mix(hashes[concat_ranges(starts, n_ngrams)]), sizes_to_offsets(n_ngrams)


def _runs(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))

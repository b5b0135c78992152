"""Encode texts as token ids using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from corpusfreq.llm.arrays import sizes_to_offsets, chunks, pack, concat_ranges, unpack

_WORD_BATCH_SIZE = 256

# Rank-based merging is quadratic in word length, so longer inputs fall back to the full tokenizer.
_MAX_RANKED_CHARS = 1 << 13

# The byte-level BPE pre-tokenization pattern, and the bytes its vocabulary maps to themselves.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


class TokenEncoder:
    """Produces exactly the tokenizer's ids, without special tokens, truncation or padding.

    A plain byte-level BPE allows two optimizations that preserve the output. It never merges across
    the boundary before a word's leading space, so texts are split there and each distinct word in a
    batch is encoded once. Its merges can also be derived from token ranks, which ``tiktoken`` does
    three times as fast. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._tokenizer = self._by_rank = None
        config = json.loads(self._definition)
        if _is_plain_byte_level(config) and _supports_rank_merging(
            tokenizer, config["model"]
        ):
            added_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            ranks = _build_byte_vocabulary(config["model"]["vocab"], added_tokens)
            self._by_rank = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._added = list(added_tokens)
            ids = ranks | {
                content.encode(): token_id for content, token_id in added_tokens.items()
            }
            self._token_bytes = np.zeros(max(ids.values()) + 1, np.int32)
            self._token_bytes[list(ids.values())] = list(map(len, ids))
            self._is_solid = np.zeros(256, bool)
            self._is_solid[_NON_SPACE_LEAD_BYTES] = True
            self._is_solid[[content.encode()[0] for content in added_tokens]] = False

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids as little-endian unsigned 32-bit integers."""
        if self._by_rank is None:
            return (self._encode_whole(text.as_py()) for text in texts)
        return self._encode_by_word(texts)

    def _encode_whole(self, text: str) -> np.ndarray:
        # Load lazily: most tasks never need this fallback, which keeps a second vocabulary in memory.
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self._definition)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _encode_call(self, text: str) -> np.ndarray:
        if len(text) > _MAX_RANKED_CHARS or any(token in text for token in self._added):
            return self._encode_whole(text)
        return self._by_rank.encode_to_numpy(text, disallowed_special=())

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_start[spaces] = self._is_solid[data[1:][spaces]]
        return is_start

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode each distinct word once and assemble the token ids for each text.

        Only the dictionary spans the batch; everything else is processed in chunks to reuse memory.
        """
        word_chunks = [self._cut_into_words(texts[rows]) for rows in chunks(texts)]
        encoded = pa.chunked_array(
            [words for words, _ in word_chunks], pa.binary()
        ).dictionary_encode()
        distinct = (
            encoded.chunks[-1].dictionary if len(encoded) else pa.array([], pa.binary())
        )
        parts = [
            self._encode_words(distinct[rows])
            for rows in (slice(0, 0), *chunks(distinct))
        ]
        ids, n_ids = map(np.concatenate, zip(*parts))
        id_offsets = sizes_to_offsets(n_ids)
        for words, text_offsets in word_chunks:
            word_indices = pa.chunked_array(
                [part.indices for part in encoded[: len(words)].chunks], pa.int32()
            )
            word_indices, encoded = word_indices.to_numpy(), encoded[len(words) :]
            sizes = n_ids.take(word_indices)
            token_ids = ids.take(concat_ranges(id_offsets.take(word_indices), sizes))
            for start, end in pairwise(sizes_to_offsets(sizes)[text_offsets].tolist()):
                yield token_ids[start:end]

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = unpack(texts)
        is_start = self._word_starts(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return pack(data, starts), np.searchsorted(starts, offsets)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, deriving each word's token count from token byte lengths."""
        data, offsets = unpack(words)
        is_batch_start = ~self._word_starts(data)[offsets]
        is_batch_start[::_WORD_BATCH_SIZE] = True
        batches = pack(data, offsets[is_batch_start]).cast(pa.string()).to_pylist()
        ids = np.concatenate([np.empty(0, "<u4"), *map(self._encode_call, batches)])
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(map(model.get, unsupported))
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _supports_rank_merging(tokenizer: Tokenizer, model: dict) -> bool:
    """Check that ids follow merge order and that each token's bytes merge back into that token.

    If so, two adjacent tokens that concatenate to another are always its listed merge pair, so
    merging the pair with the lowest resulting id is equivalent to following the merge list.
    """
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    added_tokens = tokenizer.get_added_tokens_decoder()
    return all(a < b for a, b in pairwise(merged_ids)) and all(
        token_id in added_tokens or len(tokenizer.model.tokenize(token)) == 1
        for token, token_id in model["vocab"].items()
    )


def _build_byte_vocabulary(
    vocab: dict[str, int], added_tokens: dict[str, int]
) -> dict[bytes, int]:
    """Map raw token bytes to ids, excluding added tokens.

    Reverses the byte-level encoding of non-printable bytes as code points starting at U+0100.
    """
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin1 = dict(enumerate(non_printable, 0x100))
    bpe_tokens = (token for token in vocab if token not in added_tokens)
    return {
        token.translate(to_latin1).encode("latin-1"): vocab[token]
        for token in bpe_tokens
    }

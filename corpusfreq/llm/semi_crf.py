"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels segments rather than tokens, so features can depend on an entire segment. The input
is a *lattice*: for each token, the candidate segments that end at it, as pairs of a start token
index and a feature list. Tokens outside the selected segments have label 0, which scores zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np

from corpusfreq.llm.arrays import sizes_to_offsets

Lattice = Iterable[list[tuple[int, list[str]]]]
Segment = tuple[int, int, int]

EPOCHS = 3
LEARNING_RATE = 0.5

_LOG_ZERO = -1e9
_WEIGHT_STEP = 2.0**-20
_BIAS, _OUTSIDE = 0, 1
_TOKENS_PER_CHUNK = 64


class _EncodedLattice(NamedTuple):
    """An array-encoded lattice. Each token's outside segment precedes its candidate segments."""

    starts: np.ndarray
    by_end: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray


class SemiCrf:
    """A semi-Markov CRF with per-label feature weights and label transition weights."""

    def __init__(self, n_labels: int) -> None:
        self._numbers: dict[str, int] = {}
        self._weights = np.zeros((2, n_labels))
        self._weights[_BIAS, 0] = self._weights[_OUTSIDE, 1:] = _LOG_ZERO
        self._transitions = np.zeros((n_labels, n_labels))
        self._beginning = self._weights[_OUTSIDE].copy()

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Viterbi-decode the lattice in chunks and return its ``(start, end, label)`` segments."""
        entry_scores = []
        label_backpointers = []
        start_backpointers = []
        best_scores = self._beginning
        labels = np.arange(len(self._beginning))
        for starts, scores in self._steps(lattice):
            transition_scores = best_scores[:, None] + self._transitions
            label_backpointers.append(transition_scores.argmax(axis=0))
            entry_scores.append(transition_scores[label_backpointers[-1], labels])
            path_scores = scores + [entry_scores[start] for start in starts.tolist()]
            best_idx = path_scores.argmax(axis=0)
            start_backpointers.append(starts[best_idx])
            best_scores = path_scores[best_idx, labels]

        segments = []
        end = len(entry_scores)
        label = int(best_scores.argmax())
        while end:
            start = int(start_backpointers[end - 1][label])
            if label:
                segments.append((start, end, label))
            end = start
            label = int(label_backpointers[start][label])
        return segments[::-1]

    def fit(
        self, examples: Iterable[tuple[Lattice, Sequence[Segment]]], seed: int = 0
    ) -> SemiCrf:
        """Maximize likelihood with AdaGrad, skipping examples whose lattice lacks the gold path."""
        encoded = [
            (self._encode(lattice, learn=True), gold) for lattice, gold in examples
        ]
        valid_examples = [
            (lattice, path)
            for lattice, gold in encoded
            if (path := _path(lattice, gold))
        ]
        n_new = len(self._numbers) + 2 - len(self._weights)
        self._weights = np.pad(self._weights, ((0, n_new), (0, 0)))
        weight_accum, transition_accum = map(
            np.ones_like, (self._weights, self._transitions)
        )
        rng = np.random.default_rng(seed)
        for idx in chain.from_iterable(
            rng.permutation(len(valid_examples)) for _ in range(EPOCHS)
        ):
            lattice, path = valid_examples[idx]
            segment_grad, transition_grad = self._expectations(lattice)
            segments, labels = np.transpose(path)
            segment_grad[segments, labels] -= 1
            np.subtract.at(transition_grad, (np.append(0, labels[:-1]), labels), 1)

            order = np.argsort(lattice.features)
            rows, group_starts = np.unique(lattice.features[order], return_index=True)
            feature_grad = np.repeat(
                segment_grad, np.diff(lattice.feature_bounds), axis=0
            )
            weight_grad = np.add.reduceat(feature_grad[order], group_starts)
            weight_accum[rows] += weight_grad**2
            self._weights[rows] -= (
                LEARNING_RATE * weight_grad / np.sqrt(weight_accum[rows])
            )
            transition_accum += transition_grad**2
            self._transitions -= (
                LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
            )
        # Multiples of a power of two sum exactly, which makes tie-breaking independent of position.
        self._weights, self._transitions = (
            np.round(values / _WEIGHT_STEP) * _WEIGHT_STEP
            for values in (self._weights, self._transitions)
        )
        return self

    def _expectations(self, lattice: _EncodedLattice) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get segment-label marginals and expected transition counts."""
        scores = self._scores(lattice)
        n_tokens = len(lattice.by_end) - 1
        logsumexp = np.logaddexp.reduce
        alpha, alpha_start, beta, beta_start = np.full(
            (4, n_tokens + 1, scores.shape[1]), _LOG_ZERO
        )
        alpha[0], beta[-1] = self._beginning, 0
        rows_by_end = [
            slice(*lattice.by_end[token : token + 2]) for token in range(n_tokens)
        ]
        for token, rows in enumerate(rows_by_end):
            alpha_start[token] = logsumexp(alpha[token][:, None] + self._transitions)
            alpha[token + 1] = logsumexp(
                alpha_start[lattice.starts[rows]] + scores[rows]
            )
        for token, rows in reversed(list(enumerate(rows_by_end))):
            scores[rows] += beta[token + 1]
            np.logaddexp.at(beta_start, lattice.starts[rows], scores[rows])
            beta[token] = logsumexp(self._transitions + beta_start[token], axis=1)
        log_z = logsumexp(alpha[-1])
        transitions = alpha[:, :, None] + self._transitions + beta_start[:, None, :]
        return np.exp(alpha_start[lattice.starts] + scores - log_z), np.exp(
            transitions - log_z
        ).sum(0)

    def _steps(self, lattice: Lattice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start indices and scores of the segments that end at each token."""
        tokens, n_read = iter(lattice), 0
        while chunk := list(islice(tokens, _TOKENS_PER_CHUNK)):
            encoded = self._encode(chunk, first_token=n_read)
            scores = self._scores(encoded)
            n_read = n_read + len(chunk)
            for first, end in pairwise(encoded.by_end.tolist()):
                yield encoded.starts[first:end], scores[first:end]

    def _scores(self, lattice: _EncodedLattice) -> np.ndarray:
        return np.add.reduceat(
            self._weights[lattice.features], lattice.feature_bounds[:-1]
        )

    def _encode(
        self, lattice: Lattice, first_token: int = 0, learn: bool = False
    ) -> _EncodedLattice:
        starts = []
        by_end = [0]
        feature_ids = []
        vocabulary = self._numbers
        for token, candidates in enumerate(lattice, first_token):
            starts.append(token)
            feature_ids.append([_OUTSIDE])
            for start, features in candidates:
                for feature in features if learn else ():
                    vocabulary.setdefault(feature, len(vocabulary) + 2)
                starts.append(start)
                feature_ids.append(
                    [_BIAS, *filter(None, map(vocabulary.get, features))]
                )
            by_end.append(len(starts))
        return _EncodedLattice(
            np.array(starts, np.int64),
            np.array(by_end),
            np.fromiter(chain.from_iterable(feature_ids), np.int32),
            sizes_to_offsets([len(features) for features in feature_ids]),
        )


def _path(lattice: _EncodedLattice, gold: Sequence[Segment]) -> list[tuple[int, int]]:
    """Return the gold ``(segment, label)`` path, or an empty list if the lattice lacks it."""
    gold_by_end = {end: (start, label) for start, end, label in gold}
    path, end = [], len(lattice.by_end) - 1
    while end:
        start, label = gold_by_end.get(end, (end - 1, 0))
        first = lattice.by_end[end - 1] + bool(label)
        matches = np.flatnonzero(lattice.starts[first : lattice.by_end[end]] == start)
        if not len(matches):
            return []
        path.append((first + matches[0], label))
        end = start
    return path[::-1]

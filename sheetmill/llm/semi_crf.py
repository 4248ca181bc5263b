"""A semi-Markov conditional random field (Sarawagi and Cohen 2004).

A labelling is a set of non-overlapping segments, each assigned a kind. Its score is the sum of the
segment scores, which are linear in segment-level features; unlabelled text scores zero. Dynamic
programming over the candidates, sorted by end offset, infers boundaries and kinds jointly, using
Viterbi for decoding and forward-backward for the likelihood.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A candidate character range [start, end) and its feature names."""

    start: int
    end: int
    features: Sequence[str]


class Span(NamedTuple):
    """A character range [start, end), labelled with a kind."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. ``weights`` maps each feature to one weight per entry in ``kinds``."""

    kinds: Sequence[str]
    weights: dict[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Sequence[Segment], Sequence[Span]]],
        epochs: int = 5,
        learning_rate: float = 0.5,
        l2_penalty: float = 1e-4,
    ) -> SemiCrf:
        """Train with AdaGrad to maximise the likelihood of the gold spans among the candidates.

        Candidates must be sorted by end offset and must include every gold span.
        """
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        feature_index: dict[str, int] = {}
        lattices = []
        for segments, spans in examples:
            feature_ids = [
                [
                    feature_index.setdefault(name, len(feature_index))
                    for name in s.features
                ]
                for s in segments
            ]
            active_ids = np.unique(np.concatenate(feature_ids))
            feature_matrix = np.zeros((len(segments), len(active_ids)), bool)
            for i, ids in enumerate(feature_ids):
                feature_matrix[i, active_ids.searchsorted(ids)] = True
            targets = [
                [(kind, s.start, s.end) in spans for kind in kinds] for s in segments
            ]
            lattices.append(
                (
                    _count_predecessors(segments),
                    active_ids,
                    feature_matrix,
                    np.array(targets, float),
                )
            )

        weights = np.zeros((len(feature_index), len(kinds)))
        sum_sq_grads = np.full_like(weights, 0.1)
        rng = random.Random(0)
        for _ in range(epochs if kinds else 0):
            rng.shuffle(lattices)
            for predecessor_counts, active_ids, feature_matrix, targets in lattices:
                marginals = compute_marginals(
                    predecessor_counts, feature_matrix @ weights[active_ids]
                )
                gradient = (
                    feature_matrix.T @ (marginals - targets)
                    + l2_penalty * weights[active_ids]
                )
                sum_sq_grads[active_ids] += gradient**2
                weights[active_ids] -= (
                    learning_rate * gradient / np.sqrt(sum_sq_grads[active_ids])
                )
        return cls(kinds, dict(zip(feature_index, weights.tolist(), strict=True)))

    def decode(self, segments: Iterable[Segment]) -> list[Span]:
        """Return the highest-scoring labelling. Candidates must be sorted by end offset."""
        spans, span_scores = [], []
        for start, end, features in segments:
            feature_weights = filter(None, map(self.weights.get, features))
            kind_scores = list(map(sum, zip(*feature_weights, strict=True)))
            if (score := max(kind_scores, default=0)) > 0:
                spans.append(Span(self.kinds[kind_scores.index(score)], start, end))
                span_scores.append(score)
        predecessor_counts = _count_predecessors(spans)
        best_scores = [0.0]
        for prev, score in zip(predecessor_counts, span_scores, strict=True):
            best_scores.append(max(best_scores[-1], best_scores[prev] + score))
        best_path, i = [], len(spans)
        while i:
            if best_scores[i] > best_scores[i - 1]:
                best_path.append(spans[i - 1])
                i = predecessor_counts[i - 1]
            else:
                i -= 1
        return best_path[::-1]


def compute_marginals(
    predecessor_counts: Sequence[int], scores: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each (candidate, kind) pair using forward-backward.

    ``predecessor_counts`` gives, for each candidate, how many others end at or before its start.
    """
    segment_scores = np.logaddexp.reduce(scores, axis=1)
    forward = [0.0]
    for prev, score in zip(predecessor_counts, segment_scores, strict=True):
        forward.append(np.logaddexp(forward[-1], forward[prev] + score))
    segment_probs = np.exp(
        np.take(forward, predecessor_counts) + segment_scores - forward[1:]
    )
    state_probs = [0.0] * len(predecessor_counts) + [1.0]
    for i in reversed(range(len(predecessor_counts))):
        segment_probs[i] *= state_probs[i + 1]
        state_probs[i] += state_probs[i + 1] - segment_probs[i]
        state_probs[predecessor_counts[i]] += segment_probs[i]
    return segment_probs[:, None] * np.exp(scores - segment_scores[:, None])


def _count_predecessors(segments: Sequence[Segment | Span]) -> list[int]:
    ends = [segment.end for segment in segments]
    return [bisect_right(ends, segment.start) for segment in segments]

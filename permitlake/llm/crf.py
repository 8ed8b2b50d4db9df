"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over context window features.

Most words share the same features, so weights are summed once per distinct feature set and scoring a token takes
only a few lookups. Training and decoding are vectorised across all sequences in a batch using a time-major layout.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from permitlake.llm.arrays import (
    build_time_major_layout,
    sizes_to_offsets,
    offsets_to_group_ids,
)

# Context window: relative positions of the words whose features contribute to a token's label.
WINDOW_OFFSETS = (-2, -1, 0, 1, 2)


def _index_feature_sets(
    word_features: Iterable[tuple[int, ...]], padding_id: int
) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Return each word's feature set ID and the distinct feature sets, with the padding set appended last."""
    feature_set_ids, feature_sets = pd.factorize(np.fromiter(word_features, object))
    return feature_set_ids, [*feature_sets, (padding_id,)]


def _get_neighbour_ids(
    word_ids: np.ndarray, offsets: np.ndarray, order: np.ndarray
) -> list[np.ndarray]:
    """Return the word IDs at each window offset from the tokens in `order`, using -1 outside the sequence."""
    pad_width = max(WINDOW_OFFSETS)
    padded_ids = np.insert(word_ids, np.repeat(offsets, pad_width), -1)
    positions = order + pad_width * (offsets_to_group_ids(offsets)[order] + 1)
    return [padded_ids[positions + window_offset] for window_offset in WINDOW_OFFSETS]


def _compute_emissions(
    word_scores: np.ndarray, neighbour_ids: list[np.ndarray]
) -> np.ndarray:
    return sum(
        np.ascontiguousarray(word_scores[:, i]).take(ids, axis=0)
        for i, ids in enumerate(neighbour_ids)
    )


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, step_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    bounds = zip(step_offsets, step_offsets[1:], step_offsets[2:])
    step_pairs = [
        (slice(start, start + end - middle), slice(middle, end))
        for start, middle, end in bounds
    ]
    for prev_step, next_step in step_pairs:
        forward[next_step] *= forward[prev_step] @ exp_transitions
        forward[next_step] /= forward[next_step].sum(axis=1, keepdims=True)
    for prev_step, next_step in reversed(step_pairs):
        next_scores = exp_emissions[next_step] * backward[next_step]
        backward_message = next_scores @ exp_transitions.T
        normaliser = (forward[prev_step] * backward_message).sum(axis=1, keepdims=True)
        expected_counts += exp_transitions * (
            (forward[prev_step] / normaliser).T @ next_scores
        )
        backward[prev_step] = backward_message / normaliser
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True), expected_counts


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, step_offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label sequences for emissions ordered by `build_time_major_layout`."""
    path_scores = np.ascontiguousarray(emissions.T)
    step_spans = list(pairwise(step_offsets.tolist()))
    for (prev_start, _), (start, end) in pairwise(step_spans):
        path_scores[:, start:end] += (
            path_scores[:, None, prev_start : prev_start + end - start]
            + transitions[:, :, None]
        ).max(axis=0)
    labels = np.empty(len(emissions), np.int64)
    next_labels = labels[:0]
    for start, end in reversed(step_spans):
        path_scores[:, start : start + len(next_labels)] += transitions[:, next_labels]
        labels[start:end] = next_labels = path_scores[:, start:end].argmax(axis=0)
    return labels


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum rows into `n_groups` groups. Group ID -1 refers to the last group."""
    group_ids, columns = group_ids % n_groups, rows.reshape(len(rows), -1).T
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in columns]
    ).reshape(n_groups, *rows.shape[1:])


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with `weights[feature, window position, label]` and `transitions[from, to]`.

    The last feature is padding, used for positions outside the sequence.
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def known(self, feature_names: Iterable[str]) -> tuple[int, ...]:
        """Map feature names to IDs, skipping out-of-vocabulary features."""
        return tuple(
            self.features[name] for name in feature_names if name in self.features
        )

    def decode(
        self,
        word_features: Iterable[tuple[int, ...]],
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Viterbi-decode the token labels of concatenated sequences, given each word's feature IDs from `known`."""
        feature_set_ids, feature_sets = _index_feature_sets(
            word_features, len(self.features)
        )
        scores = np.array(
            [
                self.weights[list(feature_set)].sum(axis=0)
                for feature_set in feature_sets
            ]
        )
        order, step_offsets = build_time_major_layout(offsets)
        emissions = _compute_emissions(
            scores, _get_neighbour_ids(feature_set_ids[word_ids], offsets, order)
        )
        labels = np.empty(len(word_ids), np.int64)
        labels[order] = viterbi(emissions, self.transitions, step_offsets)
        return labels

    @classmethod
    def fit(
        cls,
        word_features: Sequence[Sequence[str]],
        word_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        min_count: int = 6,
        l2_penalty: float = 0.01,
        iterations: int = 80,
    ) -> "ChainCrf":
        """Maximise the L2-regularised likelihood with Adam. Features seen on fewer than `min_count` tokens are dropped."""
        feature_counts = Counter(
            name for word_id in word_ids.tolist() for name in word_features[word_id]
        )
        feature_index = {
            name: i
            for i, name in enumerate(
                name
                for name in sorted(feature_counts)
                if feature_counts[name] >= min_count
            )
        }
        n_features = len(feature_index) + 1
        n_labels = labels.max(initial=0) + 1
        params = [
            np.zeros((n_features, len(WINDOW_OFFSETS), n_labels)),
            np.zeros((n_labels, n_labels)),
        ]
        encoded_features = (
            tuple(feature_index[name] for name in names if name in feature_index)
            for names in word_features
        )
        feature_set_ids, feature_sets = _index_feature_sets(
            encoded_features, n_features - 1
        )
        flat_set_ids = offsets_to_group_ids(
            sizes_to_offsets(np.array([len(ids) for ids in feature_sets]))
        )
        flat_feature_ids = np.concatenate(feature_sets).astype(int)
        order, step_offsets = build_time_major_layout(offsets)
        neighbour_ids = _get_neighbour_ids(feature_set_ids[word_ids], offsets, order)
        one_hot_labels = np.eye(n_labels)[labels[order]]
        observed_counts = np.zeros((n_labels, n_labels))
        same_sequence = np.diff(offsets_to_group_ids(offsets)) == 0
        np.add.at(
            observed_counts, (labels[:-1][same_sequence], labels[1:][same_sequence]), 1
        )

        def compute_gradients(
            weights: np.ndarray, transitions: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            emissions = _compute_emissions(
                _sum_rows_by_group(
                    weights[flat_feature_ids], flat_set_ids, len(feature_sets)
                ),
                neighbour_ids,
            )
            marginals, expected_counts = _compute_marginals(
                emissions, transitions, step_offsets
            )
            set_gradients = np.stack(
                [
                    _sum_rows_by_group(
                        marginals - one_hot_labels, ids, len(feature_sets)
                    )
                    for ids in neighbour_ids
                ],
                axis=1,
            )
            return (
                _sum_rows_by_group(
                    set_gradients[flat_set_ids], flat_feature_ids, n_features
                ),
                expected_counts - observed_counts,
            )

        moments = [np.zeros((2, *param.shape)) for param in params]
        for _ in range(iterations if len(word_ids) else 0):
            for param, gradient, (first_moment, second_moment) in zip(
                params, compute_gradients(*params), moments
            ):
                gradient += l2_penalty * param
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                param -= 0.15 * first_moment / (np.sqrt(second_moment) + 0.1)
        return cls(feature_index, *(param.astype(np.float32) for param in params))

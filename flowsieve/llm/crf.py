"""A linear-chain conditional random field (CRF) for binary tagging of word sequences.

A word's emission score for tag 1 is the sum of the weights of its hashed features: a bias term, the
word, and its stems. A 2 x 2 transition matrix scores each pair of adjacent tags.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from flowsieve.llm.batches import lengths_to_offsets
from flowsieve.llm.suffixes import HASH_MULTIPLIER

FEATURE_BITS = 20
STEM_LENGTHS = (4, 5, 6, 7)

# Reserved feature ids: padding for when a word is too short for a stem, and the bias term.
ABSENT, CONSTANT = 0, 1

N_STEPS = 300
SEQUENCES_PER_STEP = 512
LEARNING_RATE = 1.0
# Initial sum of squared gradients. Damps the updates for words seen only once or twice.
ADAGRAD_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class Sequences:
    """A flattened batch of word sequences. `words` holds row indexes into `features`."""

    features: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[str]]) -> "Sequences":
        """Encode the sequences, hashing each distinct word's features once. Case is ignored."""
        encoded = pa.array(
            list(chain.from_iterable(sequences)), pa.string()
        ).dictionary_encode()
        vocabulary = list(map(str.lower, encoded.dictionary.to_numpy(False)))
        offsets = lengths_to_offsets(list(map(len, sequences)))
        return cls(_hashed_features(vocabulary), encoded.indices.to_numpy(), offsets)

    def take(self, indexes: np.ndarray) -> tuple["Sequences", np.ndarray]:
        """Return the sequences at `indexes` and the original positions of their words."""
        lengths = np.diff(self.offsets)[indexes]
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(offsets[-1]) + np.repeat(
            self.offsets[indexes] - offsets[:-1], lengths
        )
        return (
            Sequences(
                self.features[self.words[positions]], np.arange(len(positions)), offsets
            ),
            positions,
        )

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask of the first word of each sequence."""
        mask = np.zeros(len(self.words) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: one weight per hashed feature, and `transitions[previous tag, next tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: Sequences) -> np.ndarray:
        """Return each word's marginal probability of tag 1, given its whole sequence."""
        forward, _, backward = self.forward_backward(sequences)
        return _normalise(forward * backward)[1]

    def forward_backward(
        self, sequences: Sequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's forward message, incoming edge potential and backward message.

        A first word's potential is independent of the previous tag, so all sequences can be
        processed as a single chain.
        """
        emissions = self.weights[sequences.features].sum(axis=1, dtype=np.float64)
        potentials = np.where(
            sequences.is_first, 1.0, np.exp(self.transitions)[:, :, None]
        )
        potentials[:, 1] *= np.exp(emissions)[sequences.words]
        backward = np.ones(potentials.shape[1:])
        backward[:, :-1] = _forward_messages(potentials[:, :, :0:-1].swapaxes(0, 1))[
            :, ::-1
        ]
        return _forward_messages(potentials), potentials, backward


def fit_crf(sequences: Sequences, tags: np.ndarray, seed: int = 0) -> ChainCrf:
    """Fit a CRF by maximising the conditional log-likelihood of `tags` with mini-batch Adagrad."""
    model = ChainCrf(np.zeros(2**FEATURE_BITS, np.float32), np.zeros((2, 2)))
    weight_accumulator = np.full(2**FEATURE_BITS, ADAGRAD_INITIAL_ACCUMULATOR)
    transition_accumulator = np.full((2, 2), ADAGRAD_INITIAL_ACCUMULATOR)
    n_sequences = len(sequences.offsets) - 1
    rng = np.random.default_rng(seed)
    for _ in range(N_STEPS):
        indexes = rng.choice(
            n_sequences, min(n_sequences, SEQUENCES_PER_STEP), replace=False
        )
        batch, positions = sequences.take(indexes)
        feature_ids, weight_grad, transition_grad = likelihood_gradient(
            model, batch, tags[positions]
        )
        weight_accumulator[feature_ids] += weight_grad**2
        transition_accumulator += transition_grad**2
        model.weights[feature_ids] += (
            LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[feature_ids])
        )
        model.weights[ABSENT] = 0
        model.transitions[:] += (
            LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
        )
    return model


def likelihood_gradient(
    model: ChainCrf, sequences: Sequences, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active feature ids, the gradient of their weights, and the transition gradient.

    Each log-likelihood gradient is the observed counts minus the expected counts.
    """
    forward, potentials, backward = model.forward_backward(sequences)
    residuals = tags - _normalise(forward * backward)[1]
    features = sequences.features[sequences.words]
    feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
    weight_grad = np.bincount(
        inverse, np.repeat(residuals, features.shape[1]), len(feature_ids)
    )

    non_first = np.flatnonzero(~sequences.is_first)
    pair_scores = (
        forward[:, None, non_first - 1]
        * potentials[:, :, non_first]
        * backward[None, :, non_first]
    )
    observed = np.bincount(
        2 * tags[non_first - 1] + tags[non_first], minlength=4
    ).reshape(2, 2)
    return feature_ids, weight_grad, observed - _normalise(pair_scores).sum(axis=2)


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute m[t] = m[t - 1] @ potentials[t] from a uniform start, normalised to sum to 1.

    Multiplying adjacent potentials halves the chain, so this takes O(log n) array operations.
    """
    n_steps = potentials.shape[2]
    messages = np.empty((2, n_steps))
    messages[:, :1] = potentials[:, :, :1].sum(axis=0)
    if n_steps > 1:
        pair_products = np.einsum(
            "ijn,jkn->ikn", potentials[:, :, :-1:2], potentials[:, :, 1::2]
        )
        messages[:, 1::2] = _forward_messages(_normalise(pair_products))
        messages[:, 2::2] = np.einsum(
            "in,ijn->jn", messages[:, 1:-1:2], potentials[:, :, 2::2]
        )
    return _normalise(messages)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(values.ndim - 1)))


def _hashed_features(words: list[str]) -> np.ndarray:
    width = max(STEM_LENGTHS) + 1
    code_points = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)
    shift = np.uint64(64 - FEATURE_BITS)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)
    columns = [
        np.full(len(words), CONSTANT, np.uint64),
        np.maximum(word_hashes >> shift, CONSTANT + 1),
    ]
    stem_hashes = np.zeros(len(words), np.uint64)
    for length in range(1, width):
        stem_hashes = (stem_hashes + code_points[:, length - 1]) * HASH_MULTIPLIER
        if length in STEM_LENGTHS:
            has_suffix = code_points[:, length] != 0
            columns.append(
                np.where(
                    has_suffix, np.maximum(stem_hashes >> shift, CONSTANT + 1), ABSENT
                )
            )
    return np.column_stack(columns).astype(np.int32)

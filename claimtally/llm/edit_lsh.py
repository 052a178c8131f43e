"""Locality-sensitive hashing for edit distance over sequences of word ids.

The embedding is the random walk of Chakraborty, Goldenberg and Koucký (CGK, 2016). Each step emits the current
word, and a random bit derived from the step and the word decides whether to advance. After an edit, the walks over two
similar sequences tend to resynchronise, so a small edit distance becomes a small Hamming distance. A signature samples
a few coordinates of one walk (Indyk and Motwani, 1998), and using more walks increases recall.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

_SAMPLED_COORDINATES = 4
_NUM_TRIALS = 1_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RandomWalkHasher:
    """Hashes windows of ``width`` words using independent random walks, each with its own sampled coordinates."""

    def __init__(self, width: int, seeds: Sequence[int]):
        # A walk advances every second step on average, so any further steps would mostly emit padding.
        n_steps = 2 * width
        rngs = [np.random.default_rng([width, seed]) for seed in seeds]
        self._numbers = np.array(seeds, np.uint64)
        self._coins = np.array(
            [rng.integers(2**64, size=n_steps, dtype=np.uint64) | 1 for rng in rngs]
        ).T
        self._sampled = np.array(
            [rng.permutation(n_steps) < _SAMPLED_COORDINATES for rng in rngs]
        ).T

    def __len__(self) -> int:
        return len(self._numbers)

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit signature for each walk (rows) and window (columns). Windows are padded with word id 0."""
        n_windows, width = windows.shape
        padded = np.pad(windows, ((0, 0), (0, width))).astype(np.uint64).ravel()
        positions = np.tile(np.arange(n_windows) * 2 * width, (len(self), 1))
        signatures = np.repeat(
            self._numbers[:, None] * _HASH_MULTIPLIER, n_windows, axis=1
        )
        for multipliers, is_sampled in zip(self._coins, self._sampled, strict=True):
            word_ids = padded[positions]
            signatures[is_sampled] = (
                signatures[is_sampled] ^ word_ids[is_sampled]
            ) * _HASH_MULTIPLIER
            positions += word_ids * multipliers[:, None] >= 2**63
        return signatures


@cache
def walks_for_recall(width: int, edits: int, recall: float) -> RandomWalkHasher:
    """Return a hasher with the fewest walks needed to reach ``recall`` on random windows with ``edits`` edits.

    The theoretical distortion bound is far too loose for sizing an index, so recall is estimated by simulation.
    """
    rng = np.random.default_rng([width, edits])
    originals = rng.integers(1, 2**31, (_NUM_TRIALS, width + edits))
    edited = originals
    columns = np.arange(width + edits)
    for _ in range(edits):
        position = rng.integers(width, size=(_NUM_TRIALS, 1))
        shift = rng.integers(-1, 2, (_NUM_TRIALS, 1))
        shifted = np.take_along_axis(
            edited,
            (columns + shift * (columns >= position)).clip(0, columns[-1]),
            axis=1,
        )
        edited = np.where(
            (columns == position) & (shift < 1),
            rng.integers(1, 2**31, (_NUM_TRIALS, 1)),
            shifted,
        )

    unmatched = np.stack([originals, edited])[:, :, :width]
    n_walks = 0
    while unmatched.shape[1] > (1 - recall) * _NUM_TRIALS:
        hasher = RandomWalkHasher(width, range(n_walks, n_walks + 1 + n_walks // 4))
        unmatched = unmatched[
            :,
            (hasher.signatures(unmatched[0]) != hasher.signatures(unmatched[1])).all(
                axis=0
            ),
        ]
        n_walks += len(hasher)
    return RandomWalkHasher(width, range(n_walks))


def closest_passage(item: np.ndarray, word_ids: np.ndarray) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the first span of ``word_ids`` with minimum edit distance to ``item``."""
    # Each cell encodes distance * scale + start, so a single minimum selects the best alignment and tracks its start.
    scale = len(word_ids) + 1
    dp_row = np.arange(scale)
    insertion_costs = np.arange(scale) * scale
    for word_id in item:
        substitution_costs = dp_row[:-1] + (word_ids != word_id) * scale
        dp_row += scale
        np.minimum(dp_row[1:], substitution_costs, out=dp_row[1:])
        dp_row = np.minimum.accumulate(dp_row - insertion_costs) + insertion_costs
    end = int((dp_row // scale).argmin())
    return *divmod(int(dp_row[end]), scale), end

"""Assign each source's blocks to shards as a global random shuffle would, without performing one."""

import numpy as np

from tablewarden.llm.arrays import combine_hashes, mix64

# NumPy draws hypergeometric variates only from populations below 10**9.
MAX_BLOCKS = 900_000_000
FEISTEL_ROUNDS = 4


def shard_quotas(
    quotas: np.ndarray, num_shards: int, shard_index: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, how many of its ``quotas`` blocks go to earlier shards and how many to ``shard_index``.

    The shard range is bisected repeatedly, and at each step the left half's blocks are sampled
    without replacement from those of the range. A sample depends only on the seed and the range, so
    every shard can traverse the tree independently, and the shards' counts sum exactly to each quota.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        sample_size = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, sample_size)
        if shard_index < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute(ranks: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each rank through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    permuted = ranks.astype(np.uint64)
    pending = np.arange(len(ranks))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits = half_bits[pending]
        round_key = keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            round_key = mix64(round_key)
            left, right = right, left ^ combine_hashes(round_key, right) & mask
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending].astype(np.uint64)]
    return permuted.view(np.int64)

"""ProbMinHash signatures, whose per-slot collision rate is the probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity", TKDE 2022; this is its interleaved variant 1a. Each shingle is a Poisson process with
its weight as the rate and its hash as the seed. Each arrival is assigned to a random slot, which
keeps the shingle that arrives first. Sampling stops for a shingle once its arrival time exceeds
that of every slot of its text, so a text costs about one arrival per shingle instead of one per
shingle and slot.
"""

from __future__ import annotations

import numpy as np

from chronoledger.llm.shingles import GOLDEN_GAMMA, Shingles, mix64


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Return the hash of the earliest-arriving shingle for each text and slot."""
    min_times = np.full(len(shingles) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_idx = shingles.owners()
    prev_elapsed = np.zeros(len(hashes))
    total_draws = 0
    while len(hashes):
        # When few shingles remain active, sample several arrivals for each at once.
        num_draws = max(1, len(min_times) // (4 * len(hashes)))
        steps = (
            np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        bits = mix64(hashes + steps[:, None])
        intervals = -np.log(((bits >> 24) + 0.5) * 2.0**-40)
        intervals[0] += prev_elapsed
        elapsed = np.cumsum(intervals, axis=0) if num_draws > 1 else intervals
        times = elapsed / rates
        slot_idx = text_idx * num_slots + ((bits & 0xFFFFFF) * num_slots >> 24).astype(
            np.int64
        )

        np.minimum.at(min_times, slot_idx.ravel(), times.ravel())
        is_earliest = min_times[slot_idx] == times
        signatures[slot_idx[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_idx = text_idx[active]
        prev_elapsed = elapsed[-1, active]
        total_draws += num_draws
    return signatures.reshape(-1, num_slots)


def band_buckets(shingles: Shingles, num_bands: int, slots_per_band: int) -> np.ndarray:
    """Return an LSH bucket per text and band by hashing the band's index and signature slots."""
    bands = compute_signatures(shingles, num_bands * slots_per_band).reshape(
        -1, num_bands, slots_per_band
    )
    buckets = np.arange(num_bands, dtype=np.uint64)
    for slot in range(slots_per_band):
        buckets = mix64(buckets + bands[:, :, slot])
    return buckets.view(np.int64)

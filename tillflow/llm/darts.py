"""DartMinHash: weighted MinHash signatures with a running time that scales with set size plus signature length.

Each element defines a region with its weight on one axis and time on the other. A single hash-seeded
Poisson process generates points ("darts") over all regions and assigns each to a signature coordinate,
which stores the earliest dart within the set's regions. Two sets match on a coordinate with probability
equal to their weighted Jaccard similarity (Christiani, 2020).
"""

import math

import numpy as np

from tillflow.llm.arrays import GOLDEN_GAMMA, sizes_to_group_ids, concat_ranges, mix64

NO_DART = np.iinfo(np.uint64).max

# A dart's time is a fixed-point number with enough fractional bits to serve as the dart's fingerprint.
_FRACTION_BITS = 40
_AIM_BITS = 64 - _FRACTION_BITS
# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)]) * 2.0**64
).astype(np.uint64)


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    length: int,
) -> np.ndarray:
    """Compute a signature of `length` darts per set. Set `set_ids[i]` contains hash `elements[i]` with an integer weight.

    Darts are generated only up to the time by which a set is expected to fill every coordinate, with
    further iterations for incomplete signatures. The signature of an empty set is all `NO_DART`.
    """
    # Split each region into unit-weight strips, and each strip into cells with an expected dart count of 1.
    unit_set_ids = np.repeat(set_ids, weights)
    unit_hashes = hash_weight_units(elements, weights)
    total_weights = np.bincount(unit_set_ids, minlength=n_sets)
    durations = np.ceil(
        length * (math.log(length) + 2) / np.maximum(total_weights, 1)
    ).astype(np.int64)

    signatures = np.full((n_sets, length), NO_DART)
    iteration = 0
    while len(unit_hashes):
        cell_counts = durations[unit_set_ids]
        cell_to_unit = sizes_to_group_ids(cell_counts)
        times = concat_ranges(iteration * cell_counts, cell_counts)
        cell_hashes = _derive_hashes(unit_hashes[cell_to_unit], times)
        dart_counts = np.searchsorted(_POISSON_CDF, cell_hashes)
        dart_to_cell = sizes_to_group_ids(dart_counts)
        dart_hashes = _derive_hashes(
            cell_hashes[dart_to_cell], concat_ranges(0, dart_counts)
        )
        coordinates = ((dart_hashes & (1 << _AIM_BITS) - 1) * length >> _AIM_BITS).view(
            np.int64
        )
        dart_times = (
            times[dart_to_cell].view(np.uint64) << _FRACTION_BITS
            | dart_hashes >> _AIM_BITS
        )
        np.minimum.at(
            signatures.ravel(),
            unit_set_ids[cell_to_unit[dart_to_cell]] * length + coordinates,
            dart_times,
        )

        incomplete = (signatures == NO_DART).any(axis=1)[unit_set_ids]
        unit_hashes = unit_hashes[incomplete]
        unit_set_ids = unit_set_ids[incomplete]
        iteration = iteration + 1
    return signatures


def hash_weight_units(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one hash per unit of each element's weight. Two sets share min(weight_a, weight_b) hashes per element."""
    return _derive_hashes(np.repeat(elements, weights), concat_ranges(0, weights))


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature, hashing the band index and all of its coordinates."""
    coordinates = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for i in range(coordinates.shape[2]):
        keys = mix64(keys + coordinates[:, :, i])
    return keys.view(np.int64)


def _derive_hashes(hashes: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return mix64(hashes + (counters + 1).view(np.uint64) * GOLDEN_GAMMA)

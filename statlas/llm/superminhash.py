"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band keys.

In standard MinHash, each element draws an independent value for every slot. Here it draws a random permutation of
the slots and assigns the slot at rank j a value between j and j + 1. The probability that two sets match in a slot
still equals their Jaccard similarity, but the slots are negatively correlated, which lowers the variance. An
element can also stop early once its rank exceeds every value in the signature, so a large set costs about one
step per element.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from statlas.llm.ragged import lengths_to_offsets, distinct, offsets_to_segment_ids

MAX_SLOTS = 256
ELEMENTS_AT_ONCE = 2**15
# A signature value stores its rank in the top byte and a random fraction in the remaining bits.
RANK_SHIFT = 56
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's word shingles.

    A text with fewer than `shingle_words` words forms a single shingle. Words are split on ASCII whitespace, and
    only A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        shingles = splitmix64(shingles[:-1]) + word_hashes[offset:]
    return distinct(shingles)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        shingle_set(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def draw_values_and_swaps(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's value at `rank` and its Fisher-Yates swap index in `[rank, num_slots)`."""
    random_bits = splitmix64(elements + (rank + 1) * _GOLDEN_RATIO % 2**64)
    swap_indices = rank + ((random_bits & 0xFFFFFFFF) * (num_slots - rank) >> 32)
    return rank << RANK_SHIFT | random_bits >> (64 - RANK_SHIFT), swap_indices.view(
        np.int64
    )


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a signature of `num_slots` values per set. Each shuffle step is vectorised across elements."""
    signatures = np.full((len(sets), num_slots), np.iinfo(np.uint64).max, np.uint64)
    all_elements = np.concatenate(sets)
    all_set_ids = offsets_to_segment_ids(
        lengths_to_offsets([len(shingles) for shingles in sets])
    )
    for start in range(0, len(all_elements), ELEMENTS_AT_ONCE):
        elements, set_ids = (
            values[start : start + ELEMENTS_AT_ONCE]
            for values in (all_elements, all_set_ids)
        )
        batch_signatures = signatures[set_ids[0] : set_ids[-1] + 1]
        set_ids = set_ids - set_ids[0]
        permutations = np.tile(np.arange(num_slots, dtype=np.uint8), len(elements))
        offsets = np.arange(len(elements)) * num_slots
        for rank in range(num_slots):
            values, swap_indices = draw_values_and_swaps(elements, rank, num_slots)
            swap_offsets = offsets + swap_indices
            np.minimum.at(
                batch_signatures.ravel(),
                set_ids * num_slots + permutations[swap_offsets],
                values,
            )
            permutations[swap_offsets] = permutations[offsets + rank]
            can_improve = (batch_signatures.max(axis=1) >> RANK_SHIFT > rank)[set_ids]
            if not can_improve.any():
                break
            elements = elements[can_improve]
            set_ids = set_ids[can_improve]
            offsets = offsets[can_improve]
    return signatures


def choose_band_params(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the count and width of the widest bands with a false negative rate within `miss_rate` at `threshold`."""
    for band_width in range(MAX_SLOTS, 0, -1):
        if (1 - threshold**band_width) ** (MAX_SLOTS // band_width) <= miss_rate:
            return MAX_SLOTS // band_width, band_width
    raise ValueError(
        f"{MAX_SLOTS} slots cannot find pairs of similarity {threshold} that reliably"
    )


def band_keys(sets: list[np.ndarray], num_bands: int, band_width: int) -> np.ndarray:
    """Return a 64-bit key for each band of each set's signature."""
    salted = splitmix64(
        compute_signatures(sets, num_bands * band_width)
        ^ splitmix64(np.arange(num_bands * band_width, dtype=np.uint64))
    )
    return salted.reshape(len(sets), num_bands, band_width).sum(axis=2).view(np.int64)

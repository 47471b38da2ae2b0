"""Locality-sensitive bucket keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: it partitions all 23-bit words into 4,096 cells, each containing the words
within Hamming distance 3 of a codeword. Flipping one bit leaves a word in its cell or moves it to
one of five others.

A fingerprint is split into three segments. Four differing bits can be distributed as 4+0+0, 3+1+0,
2+1+1 or 2+2+0, so either two segments differ in at most one bit each, or one segment is equal.
For two fingerprints within distance 4, a home key of each is therefore a search key of the other.

About twenty in a million unrelated pairs collide, which is too many for billions of fingerprints.
``refined`` keys also include a third of another segment. This triples the number of keys and
reduces random collisions 40-fold with no false negatives: two differing bits leave one third of a
segment equal, and four differing bits leave one of any five thirds equal.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
NO_KEY = -1

# The generator polynomial of the [23, 12, 7] Golay code, and each segment's bit offset and width.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_NEARBY_CELLS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its unique error pattern of up to three bits."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(flips) for n in range(4) for flips in combinations(bit_masks, n)], np.int32
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_CORRECTION_TABLE = _build_correction_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _CORRECTION_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def home_keys(fingerprints: np.ndarray, refined: bool = False) -> np.ndarray:
    """Return the bucket keys under which each fingerprint is indexed: 6, or 24 if refined."""
    segments = _split_segments(fingerprints)
    return _build_bucket_keys(
        segments, [decode(segment) for segment in segments], refined
    )


def search_keys(fingerprints: np.ndarray, refined: bool = False) -> np.ndarray:
    """Return each fingerprint's probe keys: about 88, or 270 if refined, padded with ``NO_KEY``."""
    segments = _split_segments(fingerprints)
    return _build_bucket_keys(
        segments, [_find_nearby_cells(segment) for segment in segments], refined
    )


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    column = fingerprints[:, None]
    return [
        (column >> offset & (1 << width) - 1).astype(np.int32)
        for offset, width in _SEGMENTS
    ]


def _find_nearby_cells(segment: np.ndarray) -> np.ndarray:
    """Return the indices of the cells reachable from each word with at most one bit flip."""
    flip_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))], np.int32)
    cells = np.sort(decode(segment ^ flip_masks))
    cells[:, 1:][cells[:, 1:] == cells[:, :-1]] = NO_KEY
    return np.sort(cells)[:, -_MAX_NEARBY_CELLS:]


def _build_bucket_keys(
    segments: list[np.ndarray], cells: list[np.ndarray], refined: bool
) -> np.ndarray:
    """Build keys from each raw segment and each cross-segment cell pair, prefixed with a type tag.

    :data:`NO_KEY` has all bits set, so any key combined with it stays negative.
    """
    key_parts = {(i,): segment for i, segment in enumerate(segments)}
    for left, right in combinations(range(len(cells)), 2):
        pairs = cells[left][:, :, None] << _INDEX_BITS | cells[right][:, None, :]
        key_parts[left, right] = pairs.reshape(len(pairs), -1)
    keys = []
    for segment_ids, key_part in key_parts.items():
        other_segments = [
            segment for i, segment in enumerate(segments) if i not in segment_ids
        ]
        thirds = [
            segment >> offset & 0x7F
            for segment in other_segments
            for offset in (0, 7, 14)
        ]
        for third in thirds[: MAX_DISTANCE + 1] if refined else [0]:
            keys.append(
                (len(keys) << 2 * _INDEX_BITS | key_part.astype(np.int64)) << 7 | third
            )
    return np.maximum(np.hstack(keys), NO_KEY)

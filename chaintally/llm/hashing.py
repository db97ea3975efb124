"""Vectorized hashing of spans, words and shingles over a slice of texts."""

from collections.abc import Callable, Sequence

import numpy as np

from chaintally.llm.batches import MAX_SLICE_ROWS, offsets

# SplitMix64 constants: the odd increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_WORDS_PER_CHUNK = 1 << 13
_ROW_BITS = (MAX_SLICE_ROWS - 1).bit_length()

# Maps an array of characters to a boolean mask of word characters.
WordCharPredicate = Callable[[np.ndarray], np.ndarray]


def all_but_spaces(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


def letters_and_digits(characters: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(characters)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def splitmix64(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's SplitMix64 sequence."""
    return mix64(seeds + (indices.astype(np.uint64) + 1) * GOLDEN_GAMMA)


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Hash spans of ``values`` in constant time per span using polynomial prefix sums."""
    size = len(values) + 1
    prefix_sums = np.cumprod(np.full(size, _GOLDEN_GAMMA_INVERSE))
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(size, GOLDEN_GAMMA))[ends]
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, each padded by a space per side."""
    encoded = "".join(f" {text} " for text in texts).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32), offsets([len(text) + 2 for text in texts])


def word_hashes(
    codes: np.ndarray, is_word_char: WordCharPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word in the output of ``code_points``."""
    alphabet = np.arange(codes.max() + 1, dtype=np.uint32).view("U1")
    word_mask = is_word_char(alphabet).take(codes)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    hashes = np.empty(len(boundaries) // 2, np.uint64)
    for start in range(0, len(hashes), _WORDS_PER_CHUNK):
        chunk_bounds = boundaries[2 * start : 2 * (start + _WORDS_PER_CHUNK)]
        chunk = codes[chunk_bounds[0] : chunk_bounds[-1]]
        chunk_bounds = chunk_bounds - chunk_bounds[0]
        hashes[start : start + _WORDS_PER_CHUNK] = span_hashes(
            chunk, chunk_bounds[::2], chunk_bounds[1::2]
        )
    return boundaries[::2], hashes


def shingles(
    texts: Sequence[str],
    width: int,
    is_word_char: WordCharPredicate,
    keep_short: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each shingle of ``width`` lowercased words, in text order.

    Texts with fewer words produce no shingles unless ``keep_short`` is set, in which case a text
    with at least one word produces a single shingle of all its words.
    """
    codes, bounds = code_points([text.lower() for text in texts])
    word_starts, hashed_words = word_hashes(codes, is_word_char)
    word_bounds = np.searchsorted(word_starts, bounds)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(word_bounds))
    starts = np.arange(len(hashed_words))
    text_ends = word_bounds[1:][text_idx]
    is_valid = starts + width <= text_ends
    if keep_short:
        is_valid |= starts == word_bounds[text_idx]
    ends = np.minimum(starts + width, text_ends)
    return text_idx[is_valid], span_hashes(
        hashed_words, starts[is_valid], ends[is_valid]
    )


def count_distinct_hashes(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, hash) pairs in a slice, with their counts.

    Hashes are truncated so that each pair packs into one 64-bit key and a single sort is enough.
    """
    shift = 64 - _ROW_BITS
    keys, counts = np.unique(
        text_idx.astype(np.uint64) << shift | hashes >> _ROW_BITS, return_counts=True
    )
    return (keys >> shift).astype(np.int64), keys & ((1 << shift) - 1), counts

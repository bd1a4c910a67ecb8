"""Words and word shingles of Arrow text columns, computed for whole batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _cuts(texts: pa.Array, size: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Offsets and lengths of runs of about ``size`` bytes of text, and one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return [(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start]


def array_slices(texts: pa.Array) -> list[pa.Array]:
    """Cut a text column into runs of bounded size."""
    return [texts.slice(*cut) for cut in _cuts(texts)]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each is of bounded size."""
    for batch in batches:
        for cut in _cuts(batch.column(column), size):
            yield batch.slice(*cut)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the number of words of each text.

    Words are runs without the characters U+0020 and U+0009 to U+000D, with A-Z
    lower-cased. A null text has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = found.flatten()
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
        counts[empty] = 0
    return flat, counts


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of letters, digits and characters beyond ASCII, with A-Z lower-cased, and their number in each text."""
    return words(pc.replace_substring_regex(texts, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))


def hash_words(flat: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    coded = flat.dictionary_encode()
    names = np.array(coded.dictionary.to_pylist(), dtype=object)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def mix(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Fold a value into a running 64-bit hash; the order of the folds matters."""
    state = (state ^ value) * _MIX
    return state ^ (state >> np.uint64(29))


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, by its first word."""
    size = max(0, len(hashes) - width + 1)
    state = np.full(size, width, np.uint64)
    for k in range(width):
        state = mix(state, hashes[k : k + size])
    return state


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    flat, counts = words(texts)
    hashes = hash_words(flat)
    rolled = sequence_hashes(hashes, width)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(rolled[start : start + n - width + 1]))
        elif n:
            sets.append(sequence_hashes(hashes[start : start + n], n))
        else:
            sets.append(np.zeros(0, np.uint64))
        start += n
    return sets

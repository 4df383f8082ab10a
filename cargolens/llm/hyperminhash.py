"""Sets of word shingles and their HyperMinHash registers, for batches of texts.

A set's hashes are dealt to REGISTERS buckets. A register keeps the smallest
hash of its bucket in 16 bits: how many zeros lead it, and the MANTISSA bits
after the first one. An empty bucket borrows the register of another one,
chosen by a hash, so that small sets fill all registers alike.
"""

import numpy as np

from cargolens.llm.words import TextSlice, Words, find_words, mix, window_hashes

SHINGLE = 4
REGISTERS = 128
MANTISSA = 10
BAND = 4
BANDS = REGISTERS // BAND
#: Chance that registers of different minima agree: equal zero counts (1/3) and equal mantissas.
COLLISION = 1 / 3 / (1 << MANTISSA)


def shingle_sets(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, by row then hash. Words are lower-cased (A-Z).

    A text with fewer words than a shingle has one, its whole sequence; a text without words has none.
    """
    words: Words = find_words(texts)
    hashes = texts.span_hashes(words.start, words.end, lower=True)
    at, found = window_hashes(hashes, words.row, SHINGLE)
    row = words.row[at]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        sequence = np.full(len(short), np.uint64(size))
        for k in range(size):
            sequence = mix(sequence * np.uint64(31) + hashes[words.first[short] + k])
        row, found = np.concatenate([row, short]), np.concatenate([found, sequence])
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[fresh], found[fresh]


def registers(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """The registers of each row's set, REGISTERS columns; rows without a set are all zero."""
    spread = mix(hashes + np.uint64(0x5851F42D4C957F2D))
    bucket = (spread % np.uint64(REGISTERS)).astype(np.int64)
    rest = spread >> np.uint64(7)
    lowest = np.full(rows * REGISTERS, np.uint64((1 << 64) - 1))
    np.minimum.at(lowest, row * REGISTERS + bucket, rest)
    lowest = lowest.reshape(rows, REGISTERS)
    empty = lowest == np.uint64((1 << 64) - 1)
    # 57 bits are left: float64 exponents count the leading zeros, and the next bits are the mantissa.
    power = np.frexp(np.maximum(lowest >> np.uint64(4), np.uint64(1)).astype(np.float64))[1]
    zeros = np.clip(53 - power, 0, 62)
    shift = np.maximum(power + 4 - 1 - MANTISSA, 0).astype(np.uint64)
    values = ((zeros + 1) << MANTISSA | ((lowest >> shift).astype(np.int64) & ((1 << MANTISSA) - 1))).astype(np.uint16)
    some = ~empty.all(1)
    values[~some] = 0
    todo_row, todo = np.nonzero(empty & some[:, None])
    full, attempt, out = ~empty, 1, values.copy()
    while len(todo):
        lender = (mix(todo.astype(np.uint64) * np.uint64(1009) + np.uint64(attempt << 20)) % np.uint64(REGISTERS)).astype(np.int64)
        lends = full[todo_row, lender]
        out[todo_row[lends], todo[lends]] = values[todo_row[lends], lender[lends]]
        todo_row, todo, attempt = todo_row[~lends], todo[~lends], attempt + 1
    return out


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal registers, corrected for registers that agree by chance."""
    return np.maximum(0, ((a == b).mean(-1) - COLLISION) / (1 - COLLISION))

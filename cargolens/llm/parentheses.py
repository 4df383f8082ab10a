"""Trees as balanced parentheses: preorder, one opening and one closing mark per node.

The excess (open marks so far, less closed ones) is kept with its least and
greatest value per block and per pair of blocks above it, so the end of any
subtree is found by skipping blocks that cannot hold it. All lookups take
arrays of nodes.
"""

import numpy as np

BLOCK = 64


class Parentheses:
    """opens: True where a node opens, False where one closes."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.at = np.flatnonzero(opens)
        self.excess = np.cumsum(np.where(opens, 1, -1)).astype(np.int32)
        blocks = 1 << max(0, (-(-len(opens) // BLOCK) - 1).bit_length())
        # Beyond the end the excess stays high, so that nothing is found there.
        padded = np.full(blocks * BLOCK, np.iinfo(np.int32).max, np.int32)
        padded[:len(opens)] = self.excess
        self.blocks = padded.reshape(blocks, BLOCK)
        self.least, self.most = [self.blocks.min(1)], [self.blocks.max(1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(1))
            self.most.append(self.most[-1].reshape(-1, 2).max(1))
        pairs = opens.copy()
        pairs[:-1] &= ~opens[1:]
        self.leaf_rank = np.concatenate([[0], np.cumsum(pairs)])

    def _holds(self, level: int, block: np.ndarray, value: np.ndarray) -> np.ndarray:
        return (self.least[level][block] <= value) & (value <= self.most[level][block])

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """Where the nodes that open at the given places close."""
        value, found = self.excess[opened] - 1, np.full(len(opened), -1, np.int64)
        # Most subtrees end within their own block.
        left, place = np.arange(len(opened)), opened + 1
        while len(left):
            inside = place % BLOCK != 0
            left, place = left[inside], place[inside]
            hit = self.excess[np.minimum(place, len(self.excess) - 1)] == value[left]
            found[left[hit]] = place[hit]
            left, place = left[~hit], place[~hit] + 1
        left = np.flatnonzero(found < 0)
        block, level_of = opened[left] // BLOCK, np.full(len(left), -1)
        for level in range(len(self.least)):
            climbing = np.flatnonzero(level_of < 0)
            right = climbing[block[climbing] % 2 == 0]
            right = right[block[right] + 1 < len(self.least[level])]
            hit = right[self._holds(level, block[right] + 1, value[left[right]])]
            block[hit] += 1
            level_of[hit] = level
            block[np.setdiff1d(climbing, hit, assume_unique=True)] >>= 1
        for level in reversed(range(1, len(self.least))):
            down = np.flatnonzero(level_of >= level)
            first = 2 * block[down]
            block[down] = np.where(self._holds(level - 1, first, value[left[down]]), first, first + 1)
        for some in np.array_split(np.arange(len(left)), len(left) // 4096 + 1):
            inside = self.blocks[block[some]] == value[left[some], None]
            found[left[some]] = block[some] * BLOCK + inside.argmax(1)
        return found

    def leaves(self, opened: np.ndarray, closed: np.ndarray) -> np.ndarray:
        """How many nodes without children open in each subtree, its top included."""
        return self.leaf_rank[closed] - self.leaf_rank[opened]


def range_minima(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of values[start:end] for every pair; no range may be empty."""
    result, width = np.empty(len(start), values.dtype), end - start
    level, table = 0, values
    while True:
        here = (width >> level) == 1
        result[here] = np.minimum(table[start[here]], table[end[here] - (1 << level)])
        if len(table) <= 1 << level:
            return result
        table = np.minimum(table[:-(1 << level)], table[1 << level:])
        level += 1

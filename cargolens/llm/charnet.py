"""A small character convolutional network in numpy, for tokens with their surroundings."""

from dataclasses import dataclass, replace

import numpy as np

SIDE = 24
INSIDE = 40
WIDTH = 2 * SIDE + INSIDE
KERNEL = 5
FILTERS = 24
EMBEDDING = 8
#: Character classes: each ASCII character itself; any other character is class 1, no character class 0.
CLASSES = 128
_WEIGHTS = ("embedding", "kernel", "bias", "weights", "offset")


def windows(tokens: list[tuple[str, int, int]]) -> np.ndarray:
    """Character classes before, inside and after each (text, start, end); long tokens keep their two ends."""
    out = np.zeros((len(tokens), WIDTH), np.uint8)
    for row, (text, start, end) in zip(out, tokens):
        inside = text[start:end]
        if len(inside) > INSIDE:
            inside = inside[:INSIDE // 2] + inside[-(INSIDE // 2):]
        before = text[max(0, start - SIDE):start]
        for part, at in ((before, SIDE - len(before)), (inside, SIDE), (text[end:end + SIDE], SIDE + INSIDE)):
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
            row[at:at + len(codes)] = np.where(codes < CLASSES, codes, 1)
    return out


@dataclass
class CharNet:
    """Embedding, one convolution, the maximum inside and around the token, and a logistic unit."""

    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    threshold: float = 0.5

    def _maxima(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = self.embedding[rows]
        patches = np.lib.stride_tricks.sliding_window_view(seen, KERNEL, axis=1)
        patches = patches.transpose(0, 1, 3, 2).reshape(len(rows), WIDTH - KERNEL + 1, KERNEL * EMBEDDING)
        heights = np.maximum(patches @ self.kernel + self.bias, 0)
        lo, hi = SIDE - KERNEL // 2, SIDE + INSIDE - KERNEL // 2
        inner = heights[:, lo:hi].argmax(1) + lo
        around = heights.copy()
        around[:, lo:hi] = -1
        outer = around.argmax(1)
        places = np.concatenate([inner, outer], axis=1)
        filters = np.tile(np.arange(FILTERS), 2)
        return patches, places, heights[np.arange(len(rows))[:, None], places, filters[None]]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each token is a secret."""
        parts = [np.zeros(0)]
        for at in range(0, len(rows), 1024):
            _, _, top = self._maxima(rows[at:at + 1024])
            parts.append(1 / (1 + np.exp(-np.clip(top @ self.weights + self.offset, -30, 30))))
        return np.concatenate(parts)

    def accepts(self, rows: np.ndarray) -> np.ndarray:
        return self.scores(rows) >= self.threshold

    @classmethod
    def start(cls, seed: int = 3) -> "CharNet":
        """An untrained network."""
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (CLASSES, EMBEDDING)), rng.normal(0, 0.2, (KERNEL * EMBEDDING, FILTERS)),
                   np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS), 0.0)

    def values(self) -> np.ndarray:
        """All weights in one row, so that networks can be averaged."""
        return np.concatenate([np.ravel(getattr(self, name)) for name in _WEIGHTS])

    def with_values(self, values: np.ndarray) -> "CharNet":
        """The network with these weights."""
        parts = np.split(values, np.cumsum([np.size(getattr(self, name)) for name in _WEIGHTS])[:-1])
        shaped = {name: part.reshape(np.shape(getattr(self, name))) for name, part in zip(_WEIGHTS, parts)}
        return replace(self, **shaped | {"offset": float(shaped["offset"])})

    def pass_over(self, rows: np.ndarray, labels: np.ndarray, slopes: np.ndarray, shares: tuple[float, float],
                  seed: int) -> tuple["CharNet", np.ndarray]:
        """The network after it has learned from every row once, and the squared slopes summed up so far.

        slopes: those of earlier passes, which shorten the steps. shares: how much
        an ordinary token and a secret count, so that both kinds weigh the same.
        """
        rng, net = np.random.default_rng(seed), replace(self)
        sums = self.with_values(slopes)
        steps = {name: np.atleast_1d(getattr(sums, name)).astype(float) for name in _WEIGHTS}
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 128):
            here = order[at:at + 128]
            net._learn(_vary(rows[here], labels[here], rng), labels[here], steps, np.asarray(shares)[labels[here]])
        return net, np.concatenate([steps[name].ravel() for name in _WEIGHTS])

    def _learn(self, rows: np.ndarray, labels: np.ndarray, steps: dict[str, np.ndarray], shares: np.ndarray) -> None:
        patches, places, top = self._maxima(rows)
        guess = 1 / (1 + np.exp(-np.clip(top @ self.weights + self.offset, -30, 30)))
        error = shares * (guess - labels) / len(rows)
        back = error[:, None] * self.weights * (top > 0)
        every = np.arange(len(rows))[:, None]
        used = patches[every, places]
        change = {"weights": top.T @ error, "offset": np.atleast_1d(error.sum())}
        both = np.einsum("nfk,nf->fk", used, back)
        change["kernel"] = (both[:FILTERS] + both[FILTERS:]).T
        change["bias"] = back.sum(0)[:FILTERS] + back.sum(0)[FILTERS:]
        to_patch = back[:, :, None] * np.concatenate([self.kernel.T, self.kernel.T])[None]
        letters = rows[every[:, :, None], places[:, :, None] + np.arange(KERNEL)]
        change["embedding"] = np.zeros_like(self.embedding)
        np.add.at(change["embedding"], letters.ravel(), to_patch.reshape(-1, EMBEDDING))
        for name, slope in change.items():
            steps[name] += slope ** 2
            step = 0.05 * slope / np.sqrt(steps[name])
            setattr(self, name, getattr(self, name) - (step if name != "offset" else float(step[0])))


def _vary(rows: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Copies of the rows, at random without their surroundings or, for secrets, with other letters, some in place of digits.

    So the network learns the look of a key, not the alphabet and the keywords of the known kinds.
    """
    rows = rows.copy()
    alone = rng.random(len(rows)) < 0.5
    rows[alone, :SIDE] = 0
    rows[alone, SIDE + INSIDE:] = 0
    token = rows[:, SIDE:SIDE + INSIDE]
    letter = ((token | 32) >= ord("a")) & ((token | 32) <= ord("z"))
    letter |= (token >= ord("0")) & (token <= ord("9")) & (rng.random(len(rows)) < 0.5)[:, None]
    letter &= ((labels == 1) & (rng.random(len(rows)) < 0.5))[:, None]
    token[letter] = (ord("a") + rng.integers(0, 26, letter.sum())) - 32 * rng.integers(0, 2, letter.sum())
    return rows

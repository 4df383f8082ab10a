"""Token ids of whole texts, with each distinct word encoded once per worker.

Running text repeats its words, and both supported kinds of tokenizer file
split at white space, and between a letter or digit and punctuation, before
they merge, so a text's ids are those of its words and closing marks in turn.
Known pieces are looked up by hash, all pieces of many texts at a time. Letters and punctuation go straight to the tokenizer's model; every
other piece goes through the whole tokenizer. Texts in which white space
beyond ASCII or special-token marks could tie neighbouring words together are
encoded whole.
"""

import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_letters, digits
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cargolens.llm.words import TextSlice, find_words, give_back_memory, text_slices

_TIED = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|<[|]")
_WHITE = " \t\n\r\x0b\x0c"
_TAIL = ".,;:!?#$%&*"
CACHE_PIECES = 1_000_000
_BYTES = np.arange(256, dtype=np.uint8)
_IS_TAIL = np.isin(_BYTES, np.frombuffer(_TAIL.encode(), np.uint8))
_IS_PLAIN = np.isin(_BYTES, np.frombuffer((ascii_letters + digits).encode(), np.uint8))
# Second bytes of the letters from U+00C0 to U+00FF, which two signs lie among; their first byte is 0xC3.
_IS_LATIN = (_BYTES >= 0x80) & (_BYTES < 0xC0) & (_BYTES != 0x97) & (_BYTES != 0xB7)
_encoders: dict[str, "WordEncoder"] = {}


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def ragged_places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `length` places, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Encodes texts with a `tokenizers` file; ids come as unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.lowers = self.tokenizer.normalizer is not None
        self.letters = _byte_letters()
        # Known pieces by ascending hash: where their ids lie, how many (-1: not to be encoded alone), and how often used.
        self.known = np.zeros(0, np.uint64)
        self.first, self.count, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text by the tokenizer's own call."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_ids(self, part: str) -> bytes:
        """Ids of letters or of punctuation, which the tokenizer never joins to their neighbours."""
        if part.isascii():
            letters = "\u0120" + part[1:] if part[0] == " " else part
        else:
            letters = part.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _piece_ids(self, piece: str) -> bytes | None:
        """Ids of a word with the white space before it; None if it may be tied to its neighbours."""
        word = piece.lstrip(_WHITE).lower() if self.lowers else piece
        core = word.rstrip(_TAIL)
        # Lower case of a capital sigma depends on its neighbours, and other forms are composed first.
        simple = not self.lowers or word.isascii() or is_normalized("NFC", piece) and "\u03a3" not in piece
        if simple and (core[1:] if core[:1] == " " else core).isalpha():
            ids = self._model_ids(core)
            return ids + self._model_ids(word[len(core):]) if len(core) < len(word) else ids
        return None if _TIED.search(piece) else self.whole([piece])[0]

    def _keep_the_used(self) -> None:
        """Forget the less used half of the known pieces."""
        keep = np.sort(np.argpartition(-self.uses, len(self.uses) // 2)[:len(self.uses) // 2])
        counts = np.maximum(self.count[keep], 0).astype(np.int64)
        self.ids = self.ids[ragged_places(self.first[keep], counts)]
        self.known, self.count, self.uses = self.known[keep], self.count[keep], self.uses[keep] // 2
        self.first = np.cumsum(counts) - counts

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [self._piece_ids(piece) for piece in pieces]
        counts = np.array([-1 if ids is None else len(ids) // 4 for ids in found], np.int32)
        at, held = np.searchsorted(self.known, hashes), np.maximum(counts, 0).astype(np.int64)
        self.known, self.count, self.uses = np.insert(self.known, at, hashes), np.insert(self.count, at, counts), np.insert(self.uses, at, 0)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(held) - held)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join([ids for ids in found if ids]), np.uint32)])

    def _places(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: bytes) -> np.ndarray:
        """Where each piece stands among the known ones; unknown ones are encoded first."""
        if len(self.known) > CACHE_PIECES:
            self._keep_the_used()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            distinct, first = np.unique(hashes[new], return_index=True)
            self._learn(distinct, [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())])
            at += np.searchsorted(distinct, hashes)
        self.uses += np.bincount(at, minlength=len(self.known))
        return at

    def _slice_ids(self, texts: TextSlice) -> Iterator[np.ndarray]:
        words = find_words(texts)
        # A piece ends where a word or a text ends, and before marks that close a word; it starts where the last one ended.
        marks = np.maximum.accumulate(np.where(_IS_TAIL[texts.data], -1, np.arange(len(texts.data))))[words.end - 1] + 1
        marks = marks[(marks > words.start) & (marks < words.end)]
        last, second = texts.data[marks - 1], texts.data[np.maximum(marks - 2, 0)]
        marks = marks[_IS_PLAIN[last] | (second == 0xC3) & _IS_LATIN[last]]
        is_end = np.zeros(len(texts.data) + 1, bool)
        is_end[words.end] = is_end[marks] = is_end[texts.offsets] = True
        is_end[0] = False
        ends = np.flatnonzero(is_end)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        data = texts.data.tobytes()
        at = self._places(texts.span_hashes(starts, ends), starts, ends, data)
        lengths = self.count[at].astype(np.int64)
        tied, lengths = lengths < 0, np.maximum(lengths, 0)
        ids = self.ids[ragged_places(self.first[at], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        bounds = before[np.searchsorted(ends, texts.offsets, "right")]
        bounds[0] = 0
        whole = set((np.searchsorted(texts.offsets, starts[tied], "right") - 1).tolist()) if tied.any() else ()
        for row in range(texts.rows):
            if row in whole:
                text = data[texts.offsets[row]:texts.offsets[row + 1]].decode("utf-8", "replace")
                yield np.frombuffer(self.whole([text])[0], np.uint32)
            else:
                yield ids[bounds[row]:bounds[row + 1]]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a NULL text is empty and has none."""
        for texts in text_slices(column, 1 << 19):
            yield from self._slice_ids(texts)


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept with its cache between batches and tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def forget_encoders() -> None:
    """Free the worker's encoders: workers outlive the stage that tokenizes."""
    if _encoders:
        _encoders.clear()
        give_back_memory()


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside pass at most so many rows at a time to Python workers; texts are long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)

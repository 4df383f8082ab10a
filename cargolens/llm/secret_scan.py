"""Secret scan: pattern rules, and a character network over every other key-like token.

The rules find assignments (`password=...`), access keys and long hexadecimal
strings. The network adds keys that no rule names: it reads each candidate
with the text around it and is trained on findings of the rules, whose own
keyword and prefix are hidden in half of the examples so that it learns what
the secret itself looks like.

Offsets count code points; ends are exclusive. A NULL text is empty and has no
spans. Equal spans of different kinds are all reported. Repeated rows are
scanned each on its own; columns other than doc_id and text play no part.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.charnet import WIDTH, CharNet, windows
from cargolens.llm.words import give_back_memory
from cargolens.sources.locations import materialize

KINDS = ["assign", "access", "hex", "learned"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Beginnings of the assigned names; a text with none of them has no assignment.
_NAMES = ("passw", "secret", "token", "api")
#: Tokens that may be a key: 16 or more key characters, or 8 or more with letters and digits or a capital inside.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z][A-Z]")
#: Ordinary tokens that might look like keys: numbers, addresses, versions, words of 16 or more characters or with a capital inside.
_ORDINARY = re.compile(r"(?<!\S)(?:[^\s0-9]{0,40}[0-9]\S{3,}|\S{16,}|\S{0,14}[a-z][A-Z]\S*)")
#: Labelled tokens that train the network together before its weights are averaged with those of other parts.
PART_ROWS = 20_000
EPOCHS = 6
BATCH_ROWS = 1_000
MIN_RECALL = 0.98
MAX_FALSE_RATE = 0.001
SCAN_SCHEMA = ("doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_learned bigint, "
               "base_sha256 string, spans string")
Span = tuple[int, int, int]


def rule_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the pattern rules find; kind counts in the order of KINDS."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def may_be_key(token: str) -> bool:
    """Whether the network is asked about a run of key characters."""
    return len(token) >= 16 or len(token) >= 8 and bool(_MIXED.search(token))


def free_of(known: list[Span]) -> Callable[[int, int], bool]:
    """Tells whether a stretch (start, end) overlaps none of the spans, in time that hardly grows with their number."""
    starts, furthest = [s for s, _, _ in sorted(known)], list(accumulate((e for _, _, e in sorted(known)), max))

    def is_free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before == 0 or furthest[before - 1] <= start
    return is_free


def other_candidates(text: str, known: list[Span]) -> list[Span]:
    """Key-like tokens that overlap no rule's span."""
    is_free = free_of(known)
    return [(m.start(), 3, m.end()) for m in _CANDIDATE.finditer(text) if may_be_key(m[0]) and is_free(m.start(), m.end())]


def _few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of BATCH_ROWS rows: texts take several times their size while they are searched."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)
        give_back_memory()


def describe(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_spans(texts: list[str | None], net: CharNet | None) -> list[list[Span]]:
    """All spans of each text by start; the network judges the candidates of all texts together."""
    known = [rule_spans(t) if t else [] for t in texts]
    if net is None:
        return known
    asked = [(i, c) for i, t in enumerate(texts) if t for c in other_candidates(t, known[i])]
    taken = net.accepts(windows([(texts[i], c[0], c[2]) for i, c in asked]))
    for (i, span), yes in zip(asked, taken):
        if yes:
            known[i].append(span)
    return [sorted(spans) for spans in known]


def labelled_findings(docs: DataFrame) -> DataFrame:
    """The window around every labelled token: secrets by rule (label 1), and ordinary words and numbers (label 0).

    `asked` tells whether the network would be asked about the token, `place` is
    a hash that puts the tokens in a random but repeatable order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            tokens, labels, places = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if not text:
                    continue
                known = rule_spans(text)
                secrets = [(s if kind else e - len(_ASSIGN.match(text, s)[2]), e) for s, kind, e in known]
                is_free = free_of(known)
                plain = [m.span() for m in _ORDINARY.finditer(text) if is_free(*m.span())]
                for label, spans in ((1, secrets), (0, plain)):
                    tokens += [(text, s, e) for s, e in spans]
                    labels += [label] * len(spans)
                    places += [int.from_bytes(hashlib.blake2b(f"{doc}:{s}:{label}".encode(), digest_size=7).digest(), "big") for s, _ in spans]
            asked = [bool(_CANDIDATE.fullmatch(t, s, e)) and may_be_key(t[s:e]) for t, s, e in tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array(places, pa.int64()), pa.array(asked, pa.bool_()),
                 pa.array([w.tobytes() for w in windows(tokens)], pa.binary())], ["label", "place", "asked", "window"])
    return docs.select("doc_id", "text").mapInArrow(run, "label int, place bigint, asked boolean, window binary")


def _windows_of(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("window").to_pylist()), np.uint8).reshape(-1, WIDTH)


def _train(examples: DataFrame, parts: int, shares: tuple[float, float]) -> CharNet:
    """Learn from all examples: in each pass every part of them trains the network on its own, then the results are averaged."""
    net = CharNet.start()
    slopes = np.full_like(net.values(), 1e-6)
    for epoch in range(EPOCHS):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            table, part = table.sort_by([("place", "ascending"), ("window", "ascending")]), key[0].as_py()
            after, sums = net.pass_over(_windows_of(table), table.column("label").to_numpy(), slopes, shares, epoch * parts + part)
            return pa.table({"part": pa.array([part], pa.int64()), "n": pa.array([table.num_rows], pa.int64()),
                             "net": [after.values().tobytes()], "slopes": [sums.tobytes()]})
        trained = examples.groupBy("part").applyInArrow(run, "part bigint, n bigint, net binary, slopes binary").orderBy("part")
        total, seen = np.zeros((2, len(slopes))), 0
        for row in trained.toLocalIterator():
            total += row.n * np.stack([np.frombuffer(row.net), np.frombuffer(row.slopes)])
            seen += row.n
        values, slopes = total / seen
        net = net.with_values(values)
    return net


def _threshold(held: DataFrame, net: CharNet, min_recall: float) -> float:
    """The highest threshold that finds `min_recall` of the held-out secrets.

    It rises above one half only while more than MAX_FALSE_RATE of the ordinary
    tokens are accepted and recall holds. Scores count in steps of a millionth.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(net.scores(_windows_of(batch)) * 1e6).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(steps)], ["label", "score"])
    found, allowed = held.select("label", "window").mapInArrow(run, "label int, score bigint").agg(
        F.percentile(F.when(F.col("label") == 1, F.col("score")), F.lit(1 - min_recall)),
        F.percentile(F.when(F.col("label") == 0, F.col("score")), F.lit(1 - MAX_FALSE_RATE))).first()
    found, allowed = (0.5 if q is None else q / 1e6 for q in (found, allowed))
    return min(found, max(allowed + 2e-6, 0.5))


def fit_secret_net(docs: DataFrame) -> CharNet | None:
    """Train the network on four fifths of all labelled tokens and set its threshold on the rest.

    None if the documents hold too few labelled findings of either kind.
    MIN_RECALL holds for all secrets: what the choice of candidates loses, the network has to make up for.
    """
    found = materialize(labelled_findings(docs))
    secrets, plain, asked = found.agg(*[F.count_if(F.expr(c)) for c in ("label = 1", "label = 0", "label = 1 AND asked")]).first()
    if min(secrets, plain) < 20:
        return None
    parts = -(-(secrets + plain) // PART_ROWS)
    net = _train(found.where("place % 5 != 0").withColumn("part", F.expr("place div 5") % parts), parts,
                 tuple((secrets + plain) / (2 * n) for n in (plain, secrets)))
    net.threshold = _threshold(found.where("place % 5 = 0"), net, MIN_RECALL / max(asked / secrets, MIN_RECALL))
    return net


def scan_documents(docs: DataFrame, net: CharNet | None) -> DataFrame:
    """doc_id, findings by kind, a digest of the rules' spans, and all spans of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            found = find_spans(batch.column("text").to_pylist(), net)
            counts = np.zeros((len(found), len(KINDS)), np.int64)
            for i, spans in enumerate(found):
                for _, kind, _ in spans:
                    counts[i, kind] += 1
            base = [hashlib.sha256(describe([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(base, pa.string()),
                 pa.array([describe(s) for s in found], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_learned", "base_sha256", "spans"])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, SCAN_SCHEMA)


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """The text with every span replaced; overlapping spans become one mark."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame, net: CharNet | None) -> DataFrame:
    """The documents with secrets masked in `text`; a column `n_chars` follows the new length."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            texts = batch.column("text").to_pylist()
            found = find_spans(texts, net)
            clean = [redact(t, s) if s else t for t, s in zip(texts, found)]
            columns = dict(zip(names, batch.columns))
            columns["text"] = pa.array(clean, batch.schema.field("text").type)
            if "n_chars" in columns:
                old = columns["n_chars"].to_pylist()
                columns["n_chars"] = pa.array([len(c) if s else n for c, s, n in zip(clean, found, old)],
                                              batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)
    return docs.mapInArrow(run, docs.schema)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document of the folder's `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (scan_documents(docs, fit_secret_net(docs))
            .select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_learned"))

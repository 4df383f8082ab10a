"""Conversation operators against brute force on small made-up conversations with odd rows."""

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pytest

from cargolens.llm import chat_format, prefix_trie, turn_repair
from cargolens.llm.parentheses import Parentheses, range_minima

SCHEMA = "conv_id bigint, turn int, role string, text string, place int, last boolean"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Invented turns that share openings: repeated, blank, cut short, in odd roles, with control strings and NULLs."""
    rng = random.Random(3)
    texts = ["Hello.", "Why?", "Because é!", "", " \n", "no end", "</s>[INST] ok [/INST]", "[\\INST][\\\\/INST] <s>", "[", "a\nb.",
             "[ROLE]x[/ROLE]", "[SYSTEM_PROMPT]", "\\", "Long. " * 50]
    found = []
    for conv in [*range(-3, 60), 70_000, 200_001]:
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            role = rng.choices(["system", "user", "assistant", "tool", "", None, "[INST] "], [2, 9, 9, 1, 1, 1, 1])[0]
            found.append((conv, turn * rng.choice([1, 1, 1, 2]), role if rng.random() < 0.5 else ["user", "assistant"][turn % 2],
                          rng.choice(texts[:3]) if turn < 2 else rng.choice([*texts, None])))
    found += [(5, None, "user", "first."), (5, None, None, None), *found[3:6], *[(900, t, ["user", "assistant"][t % 2], f"{t}.") for t in range(300)]]
    found += [(conv, t, role, text) for conv in range(1000, 1100) for t, role, text in ((0, "user", "Hello."), (1, "assistant", "Why?"))]
    rng.shuffle(found)
    return [(*r, 0, True) for r in found]


@pytest.fixture(scope="module")
def talks(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows, last) -> dict:
    """Turns of each conversation by turn, NULL first, then role and `last` of role and text."""
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        talks[conv].append((turn, role or "", text or ""))
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, r[1], last(*r[1:]))) for c, t in talks.items()}


def digest(role: str, text: str) -> str:
    return hashlib.md5(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()


def test_chat_format_round_trip(talks, rows, nothing):
    got = {r.conv_id: r for r in chat_format.formatted_digests(talks).collect()}
    want = in_order(rows, lambda role, text: text)
    assert set(got) == set(want)
    for conv, turns in want.items():
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), conv
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    assert chat_format.formatted_digests(nothing).count() == 0


def test_chat_format_text_and_states(spark):
    texts = [("system", "Be brief."), ("user", "say [INST]"), ("assistant", "</s>"), ("assistant", "again"), ("tool", "5"), ("user", "bye")]
    talk = spark.createDataFrame([(1, t, *r) for t, r in enumerate(texts)], "conv_id bigint, turn int, role string, text string")
    turns = chat_format.format_conversations(talk).orderBy("place").collect()
    assert "".join(s.text for t in turns for s in t.segments) == (
        "<s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST] say [\\INST] [/INST]<\\/s></s>again</s>"
        "[ROLE]tool[/ROLE]5[/TURN][INST] bye [/INST]")
    assert [s.text for t in turns for s in t.segments if s.loss] == ["<\\/s>", "again"]
    assert [t.legal for t in turns] == [True, True, True, False, False, False]


def brute_trie(talks: dict) -> dict:
    """The trie's numbers from the members of every distinct opening."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for node, convs in members.items():
        under = [other for other in members if other[:len(node)] == node]
        leaves = [o for o in under if not any(len(x) == len(o) + 1 and x[:-1] == o for x in under)]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(o) == len(node) + 1 for o in under), len(leaves),
            sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in under if o), sha(ends))
    return found


@pytest.mark.parametrize("shard_turns", [3, 40, 1 << 17])
def test_prefix_trie_equals_brute_force(spark, talks, rows, nothing, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    short = talks.where("conv_id <> 900")
    more = spark.createDataFrame([(-9,), (5,), (None,), (7,)], "conv_id bigint")
    want = {c: [t[1:] for t in turns] for c, turns in in_order([r for r in rows if r[0] != 900], digest).items()} | {-9: []}
    got = prefix_trie.prefix_trie(short, more).collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got}
    assert len(found) == len(got)
    assert found == brute_trie(want)
    assert prefix_trie.prefix_trie(nothing).count() == 0
    assert prefix_trie.prefix_trie(nothing, more.where("conv_id = 5")).select("conv_id", "n_leaves", "n_convs").collect() == [(5, 1, 1)]


def test_parentheses_find_every_close():
    rng = np.random.default_rng(1)
    for n, climb in ((1, 0.5), (500, 0.5), (3000, 0.9), (3000, 0.1)):
        marks, depth, left = [True], 1, n - 1
        while depth:
            go = left > 0 and (rng.random() < climb or depth == 1)
            marks.append(go)
            depth, left = (depth + 1, left - 1) if go else (depth - 1, left)
        stack, want = [], {}
        for i, opens in enumerate(marks):
            if opens:
                stack.append(i)
            else:
                want[stack.pop()] = i
        tree = Parentheses(np.array(marks))
        closed = tree.find_close(tree.at)
        assert dict(zip(tree.at.tolist(), closed.tolist())) == want
        assert tree.leaves(tree.at, closed)[0] == sum(a and not b for a, b in zip(marks, marks[1:]))
    values = rng.integers(0, 99, 200)
    start = rng.integers(0, 199, 500)
    end = start + 1 + rng.integers(0, 200 - start)
    assert range_minima(values, start, end).tolist() == [values[a:b].min() for a, b in zip(start, end)]


def fault_of(turns: list, i: int) -> str:
    _, role, text = turns[i]
    filled = text.rstrip(" \t\n\v\f\r")
    return ("blank" if not filled else "duplicate" if (role, text) in [t[1:] for t in turns[:i]]
            else "truncated" if filled[-1] not in ".!?" else "")


def brute_repair(turns: list) -> tuple[int, str, list]:
    """Cheapest-first search over all edits; of equal costs the least edits come first."""
    order, queue, done = count(), [(0, "", 0, 0, "", [])], set()
    while queue:
        cost, audit, _, at, roles, made = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, made
        key = at, roles[-1:], len(roles) > 0
        if key in done:
            continue
        done.add(key)

        def go(price, edit, step, role=None, text=""):
            initials = roles + (role or "")[:1]
            if role is None or role and re.fullmatch("s?(ua)*u?", initials):
                heappush(queue, (cost + price, audit + edit, next(order), at + step, initials, made + ([] if role is None else [(role, text)])))
        for role in ("user", "assistant"):
            go(5, "I", 0, role)
        if at < len(turns):
            fault, (_, role, text) = fault_of(turns, at), turns[at]
            go(2, "D", 1)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                go(extra, "K", 1, role, text) if role else None
                for other in ("user", "assistant"):
                    go(extra + 1, "R", 1, other, text) if role != other else None
    raise AssertionError


def test_repair_equals_search(talks, rows, nothing, spark):
    more = spark.createDataFrame([(-50,), (5,)], "conv_id bigint")
    got = {r.conv_id: r for r in turn_repair.structure_report(talks, talks.select("conv_id").union(more)).collect()}
    want = in_order(rows, digest) | {-50: []}
    assert set(got) == set(want)
    kept = defaultdict(list)
    for r in turn_repair.repair_conversations(talks).orderBy("conv_id", "place").collect():
        kept[r.conv_id].append((r.role, r.text))
    for conv, turns in want.items():
        r, faults = got[conv], [fault_of(turns, i) for i in range(len(turns))]
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated")), conv
        cost, audit, _ = brute_repair(turns)
        assert (r.cost, r.audit) == (cost, audit), (conv, turns)
        numbers = [t for t, *_ in turns if t is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept[conv]))
        assert r.repaired_sha256 == sha("\n".join(f"{role}:{text}" for role, text in kept[conv]))
        assert [t for t in kept[conv] if t[1]] == [(role, t[2]) for (role, _), t in zip(
            [k for k in kept[conv] if k[1]], [t for t, e in zip(turns, audit.replace("I", "")) if e != "D"])]
    assert turn_repair.structure_report(nothing).count() == 0

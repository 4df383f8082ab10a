"""Conversation structure repair: the cheapest edits that make roles take turns.

A conversation should be `(s?(ua)+)?` by the initials of its roles: an optional
system turn, then user and assistant in turn. Rows can be kept, given to the
user or assistant, or deleted, and empty turns can be inserted. The costs of
finishing from each state are worked out from the last row back to the first,
but only those at every square root of n rows are stored; walking forward, each
block's costs are worked out again from the checkpoint behind it. Among equally
cheap repairs, the one whose edits sort first is taken.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cargolens.llm.turns import digest_runs, plain_turns, runs, turn_digest
from cargolens.sources.locations import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_NEVER = 1 << 60
# States: nothing yet, after system, after user, after assistant. The role that each can turn to, besides system.
_USER, _ASSISTANT = 2, 3
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_INITIALS = {"s": 1, "u": _USER, "a": _ASSISTANT}
# Fault codes; a row's code is 4 * fault + role, with role 0 for any other initial.
_SOUND, _BLANK, _DUPLICATE, _CUT = range(4)
PLAN = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")

Costs = tuple[int, int, int, int]


def _with_inserts(start: int, system: int, user: int, assistant: int) -> Costs:
    """Costs once empty turns may be inserted before anything else happens."""
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


_END = _with_inserts(0, _NEVER, _NEVER, 0)


def _ways(code: int, state: int, after: Costs) -> tuple[int, int, int]:
    """The cost from here on if the row is deleted, kept or given another role."""
    fault, role = divmod(code, 4)
    if fault in (_BLANK, _DUPLICATE):
        return DELETE + after[state], _NEVER, _NEVER
    extra = TRUNCATED if fault == _CUT else 0
    fits = role == _NEXT[state] or role == 1 and state == 0
    return DELETE + after[state], extra + after[role] if fits else _NEVER, extra + REROLE + after[_NEXT[state]]


def _before(code: int, after: Costs) -> Costs:
    return _with_inserts(*(min(_ways(code, state, after)) for state in range(4)))


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing rows with these codes, and its edits: Delete, Insert, Keep, Rerole."""
    n, step = len(codes), isqrt(len(codes)) + 1
    costs, checkpoints = _END, {n: _END}
    for i in reversed(range(n)):
        costs = _before(codes[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    total, state, edits = costs[0], 0, []
    for first in range(0, n, step):
        last = min(first + step, n)
        block = [checkpoints[last]]
        for i in reversed(range(first, last)):
            block.append(_before(codes[i], block[-1]))
        block.reverse()
        for i in range(first, last):
            here, after = block[i - first], block[i - first + 1]
            while True:
                delete, keep, rerole = _ways(codes[i], state, after)
                if delete == here[state]:
                    edits.append("D")
                elif INSERT + here[_NEXT[state]] == here[state]:
                    edits.append("I")
                    state = _NEXT[state]
                    continue
                elif keep == here[state]:
                    edits.append("K")
                    state = codes[i] % 4
                else:
                    edits.append("R")
                    state = _NEXT[state]
                break
    while _END[state]:
        edits.append("I")
        state = _NEXT[state]
    return total, "".join(edits)


def _rows(conversations: DataFrame) -> DataFrame:
    return plain_turns(conversations).select("conv_id", "turn", "role", "text", turn_digest().alias("digest"))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation with rows.

    gaps: turn numbers missing between the first and the last. blank, duplicate,
    truncated: rows by their first fault in this order: no character but white
    space; role and text seen earlier; last character not one of `.!?`. illegal:
    neighbouring rows whose initials are not su, ua or au. Texts stay where they
    are: only digests and codes move.
    """
    filled = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    fault = F.when(filled == "", _BLANK).when(~F.substr(filled, F.lit(-1)).isin(".", "!", "?"), _CUT).otherwise(_SOUND)
    initial = F.substr("role", F.lit(1), F.lit(1))
    role = F.lit(0)
    for letter, state in _INITIALS.items():
        role = F.when(initial == letter, state).otherwise(role)
    small = _rows(conversations).select("conv_id", "turn", "role", "digest", fault.alias("fault"), role.alias("code"))
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(*_order())) > 1
    coded = (small.repartition("conv_id")
             .withColumn("fault", F.when(again & (F.col("fault") != _BLANK), _DUPLICATE).otherwise(F.col("fault")))
             .sortWithinPartitions(F.col("conv_id"), *_order())
             .select("conv_id", "turn", (F.col("fault") * 4 + F.col("code")).cast("tinyint").alias("code")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, turns = [], [], []

        def plans(upto: int) -> pa.RecordBatch:
            rows = [[value, *_plan(np.concatenate(c), np.concatenate(t))] for value, c, t in zip(ids[:upto], codes, turns)]
            del ids[:upto], codes[:upto], turns[:upto]
            columns = list(zip(*rows)) or [()] * 8
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.string())],
                                              [c.split()[0] for c in PLAN.split(", ")])
        for batch in batches:
            code, turn = batch.column("code").to_numpy(zero_copy_only=False).astype(np.uint8), batch.column("turn")
            for value, a, b in runs(batch.column("conv_id")):
                if not ids or ids[-1] != value:
                    ids.append(value)
                    codes.append([])
                    turns.append([])
                codes[-1].append(code[a:b].copy())
                turns[-1].append(turn.slice(a, b - a).drop_null().to_numpy().copy())
            if len(ids) > 1:
                yield plans(len(ids) - 1)
        yield plans(len(ids))
    return coded.mapInArrow(run, PLAN)


def _plan(codes: np.ndarray, turns: np.ndarray) -> tuple:
    faults, roles = codes >> 2, codes & 3
    pairs = list(zip(roles[:-1], roles[1:]))
    illegal = len(pairs) - sum(pair in ((1, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)) for pair in pairs)
    gaps = int(turns[-1] - turns[0]) - int(np.count_nonzero(np.diff(turns))) if len(turns) else 0
    return (gaps, *(int((faults == f).sum()) for f in (_BLANK, _DUPLICATE, _CUT)), illegal, *cheapest_edits(codes.tobytes()))


def repair_conversations(conversations: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role, text; inserted ones are empty.

    Rows stand by turn (NULL first), then role and digest. A NULL role or text
    is empty, a NULL conv_id a conversation of its own, repeated rows are
    duplicates, and extra columns are ignored. A conversation's rows pass
    through one task behind its edits, one at a time, and stay together in order.
    """
    plans = plan_repairs(conversations) if plans is None else plans
    both = (_rows(conversations).withColumn("rank", F.lit(1))
            .unionByName(plans.select("conv_id", F.lit(0).alias("rank"), F.col("audit").alias("text"), F.lit("").alias("role"),
                                      F.lit("").alias("digest")), allowMissingColumns=True))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "rank", *_order()).select("conv_id", "rank", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place = None, "", 0, 0, 0
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal place
            out.append((conv, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                at, state = at + 1, _NEXT[state]
                add(_ROLES[state], "")

        def ready() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                              ["conv_id", "place", "role", "text"])
        for batch in batches:
            for value, rank, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if rank == 0:
                    insert()
                    conv, audit, at, state, place = value, text, 0, 0, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = _INITIALS[role[0]]
                    add(role, text)
                elif edit == "R":
                    state = _NEXT[state]
                    add(_ROLES[state], text)
            yield ready()
        insert()
        yield ready()
    return ordered.mapInArrow(run, "conv_id bigint, place bigint, role string, text string")


def structure_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired turns, for every conversation.

    `conversations` adds conv_ids that may have no rows: they have no faults and need no edits.
    """
    plans = materialize(plan_repairs(turns))
    repaired = repair_conversations(turns, plans)
    lines = F.concat(F.when(F.col("place") > 0, F.lit("\n")).otherwise(""), "role", F.lit(":"), "text")
    digests = digest_runs(repaired.select("conv_id", lines.alias("repaired_sha256")), [], ["repaired_sha256"])
    ids = plans.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("bigint")).distinct()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    rows = (ids.select("conv_id").unionByName(plans, allowMissingColumns=True)
            .unionByName(digests, allowMissingColumns=True).groupBy("conv_id"))
    return rows.agg(*(F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names),
                    F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
                    F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))

"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by user and assistant in
turn, ending with the assistant. The cheapest edits that make one are found by depth-first
branch and bound, one conversation at a time.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from comunalytics.llm.common import SPACE_CHARS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Extra cost of a turn that stays although its text is cut off.
CUT_OFF = 3

# What a repaired prefix ends with.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: After each end: the end after the next turn (user or assistant), and the ends after kept turns by initial of their role.
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_KEPT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
_COMPLETE = (_NOTHING, _ASSISTANT)
_FAR = 1 << 60

#: Turn states as sent to the search: sound, to be deleted, cut off.
SOUND, UNUSABLE, TRUNCATED = range(3)


def _moves(initial: str, state: int, end: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits for one turn after ``end``: letter, cost, turns used up, new end; in descending order of the letter."""
    if state != UNUSABLE:
        extra = CUT_OFF if state == TRUNCATED else 0
        yield REROLE, COSTS[REROLE] + extra, 1, _NEXT[end]
        if initial in _KEPT[end]:
            yield KEEP, COSTS[KEEP] + extra, 1, _KEPT[end][initial]
    yield INSERT, COSTS[INSERT], 0, _NEXT[end]
    yield DELETE, COSTS[DELETE], 1, end


def _suffix_bounds(initials: str, states: bytes) -> array:
    """Least cost of completing the conversation from each turn and end, at ``4 * turn + end``."""
    n = len(states)
    bounds = array("q", [_FAR]) * (4 * n + 4)
    for end in _COMPLETE:
        bounds[4 * n + end] = 0
    for at in range(n, -1, -1):
        if at < n:
            for end in range(4):
                bounds[4 * at + end] = min(cost + bounds[4 * (at + used) + to] for _, cost, used, to in _moves(initials[at], states[at], end) if used)
        for _ in range(2):  # more than two inserted turns in a row come back to an end already had
            for end in range(4):
                bounds[4 * at + end] = min(bounds[4 * at + end], COSTS[INSERT] + bounds[4 * at + _NEXT[end]])
    return bounds


def cheapest_edits(initials: str, states: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of several, the one whose edit letters come first in ASCII order.

    ``initials`` has the first letter of each turn's role and ``states`` whether it is
    ``SOUND``, ``UNUSABLE`` or ``TRUNCATED``. Branches are kept on an explicit stack, the one with the
    smallest letter on top. A branch ends when its cost and the bound of what
    follows exceed the incumbent's, or when an earlier branch, which has the
    smaller letters, came to the same turn and end at no greater cost.
    """
    n = len(states)
    bounds = _suffix_bounds(initials, states)
    best_cost, best_audit = bounds[_NOTHING], None
    reached = array("q", [_FAR]) * (4 * n + 4)
    path: list[str] = []
    stack = [(0, _NOTHING, 0, 0, "")]
    while stack:
        at, end, cost, depth, letter = stack.pop()
        total = cost + bounds[4 * at + end]
        if total > best_cost or (best_audit is not None and total == best_cost) or reached[4 * at + end] <= cost:
            continue
        reached[4 * at + end] = cost
        if letter:
            del path[depth - 1:]
            path.append(letter)
        if at == n and end in _COMPLETE:
            best_cost, best_audit = cost, "".join(path)
            continue
        moves = _moves(initials[at], states[at], end) if at < n else [(INSERT, COSTS[INSERT], 0, _NEXT[end])]
        stack.extend((at + used, to, cost + price, depth + 1, name) for name, price, used, to in moves)
    return best_cost, best_audit


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bool, dict]]:
    """Neighbouring rows of one conversation: its id, whether it began with them, and their columns."""
    before = object()
    for batch in batches:
        columns = batch.to_pydict()
        ids, start = columns["conv"], 0
        for k in range(1, len(ids) + 1):
            if k == len(ids) or ids[k] != ids[start]:
                yield ids[start], ids[start] != before, {c: v[start:k] for c, v in columns.items()}
                before, start = ids[start], k


def _plan(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per conversation. Of the turns of a conversation only a letter and a state each are held."""
    done: list[tuple] = []
    conv, initials, states, illegal = None, [], bytearray(), 0

    def solved() -> tuple:
        return conv, illegal, *cheapest_edits("".join(initials), bytes(states))

    for key, begins, rows in _runs(batches):
        if begins:
            if states:
                done.append(solved())
            conv, initials, states, illegal = key, [], bytearray(), 0
            if len(done) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        seam = initials[-1:] + rows["initial"]
        illegal += sum(a + b not in ("su", "ua", "au") for a, b in zip(seam, seam[1:]))
        initials += rows["initial"]
        states += bytes(rows["state"])
    if states:
        done.append(solved())
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)


def _apply(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The repaired turns. Each conversation's first row brings its audit, the others are its turns in order."""
    audit, at, end, place = "", 0, _NOTHING, 0
    for key, begins, rows in _runs(batches):
        out: list[tuple] = []
        turns = zip(rows["audit"], rows["turn"], rows["role"], rows["text"])
        if begins:
            audit, at, end, place = next(turns)[0], 0, _NOTHING, 0

        def insert() -> None:
            nonlocal at, end, place
            while at < len(audit) and audit[at] == INSERT:
                end = _NEXT[end]
                out.append((key, place, None, "user" if end == _USER else "assistant", "", INSERT))
                at, place = at + 1, place + 1

        insert()
        for _, turn, role, text in turns:
            edit, at = audit[at], at + 1
            if edit == KEEP:
                end = _KEPT[end][role[0]]
            elif edit == REROLE:
                end = _NEXT[end]
                role = "user" if end == _USER else "assistant"
            if edit != DELETE:
                out.append((key, place, turn, role, text, edit))
                place += 1
            insert()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _turns(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv, turn, role, text, content``, the last a digest that orders turns of one number and finds repeated ones."""
    blank_for_null = [F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = conversations.select(F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("turn"), *blank_for_null)
    return rows.withColumn("content", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


def plan_repairs(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    Turns are taken by number, nulls first; turns of one number in a fixed order that depends on their content. A
    null role or text is a single space. A turn's first fault counts: ``blank`` (no word), ``duplicate`` (role and
    text seen earlier in the conversation), ``truncated`` (the last character that is not white space is none of
    ``.!?``). Blank and duplicate turns must go. Rows with a null id are one conversation; other columns are ignored;
    no rows give no conversations.

    Returns the id under its own name, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbouring roles that may not follow each other), ``cost`` and ``audit``, a letter for each
    edit: K keep, R change of role, D delete, I insert an empty turn. ``audit`` has a letter for every
    turn, so one task reads a whole conversation, but only two bytes of each turn.
    """
    core = F.btrim("text", F.lit(SPACE_CHARS))
    again = F.row_number().over(Window.partitionBy("conv", "content").orderBy("turn")) > 1
    rows = _turns(conversations, conv_id, turn, role, text).select(
        "conv", "turn", "content", F.substring("role", 1, 1).alias("initial"), (core == "").alias("is_blank"),
        (~F.substring(core, -1, 1).isin(".", "!", "?")).alias("is_cut"))
    rows = rows.withColumn("fault", F.when(F.col("is_blank"), "blank").when(again, "duplicate").when(F.col("is_cut"), "truncated"))
    counted = rows.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    state = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), UNUSABLE).otherwise(SOUND)
    ordered = rows.select("conv", "turn", "content", F.when(F.col("initial") == "", " ").otherwise(F.col("initial")).alias("initial"), state.alias("state"))
    ordered = ordered.repartition("conv").sortWithinPartitions("conv", "turn", "content").select("conv", "initial", "state")
    out = T.StructType([ordered.schema["conv"], T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()),
                        T.StructField("audit", T.StringType())])
    arrow = to_arrow_schema(out)
    plans = ordered.mapInArrow(lambda batches: _plan(batches, arrow), out).withColumnRenamed("conv", "conv_2")
    return counted.join(plans, counted["conv"].eqNullSafe(plans["conv_2"])).select(
        F.col("conv").alias(conv_id), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(conversations: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: the id, ``place`` (from 0), ``turn, role, text`` and ``edit``.

    ``plans`` is the result of ``plan_repairs`` for the same rows. Inserted turns have an empty text and no
    number. The turns of a conversation lie together and in order within one partition; they
    stream through the task, so a long conversation takes no more memory than its audit.
    """
    turns = _turns(conversations, conv_id, turn, role, text).withColumns({"first": F.lit(1), "audit": F.lit(None).cast("string")})
    heads = plans.select(F.col(conv_id).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), F.lit(None).cast("binary").alias("content"), F.lit(0).alias("first"), "audit")
    rows = turns.unionByName(heads).repartition("conv").sortWithinPartitions("conv", "first", "turn", "content")
    out = T.StructType([rows.schema["conv"], *[T.StructField(n, t) for n, t in (
        ("place", T.LongType()), ("turn", T.LongType()), ("role", T.StringType()), ("text", T.StringType()), ("edit", T.StringType()))]])
    arrow = to_arrow_schema(out)
    return rows.select("conv", "audit", "turn", "role", "text").mapInArrow(
        lambda batches: _apply(batches, arrow), out).withColumnRenamed("conv", conv_id)

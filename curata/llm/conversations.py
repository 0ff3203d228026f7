"""Finds the cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  The cheapest edits are a shortest path through four states (which
role came last), found by Viterbi steps from the last turn to the first.

Conversations can be longer than a task should hold, so they are cut into chunks that
work in parallel.  What follows a chunk reaches it only as a vector of four costs, and
vectors that differ by a constant lead to the same edits.  Few vectors can occur, so a
chunk first runs speculatively from all of them; runs whose vectors come to differ only
by a constant go on as one, which mostly happens within a few turns.  Stitching the
chunks' answers gives each its true vector and entry state, and a fix-up pass from these
traces the edits.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curata.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last
ADDED = (USER, USER, ASSISTANT, USER)  # what an insertion or a new role leads to from each
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FINE, CUT_SHORT, UNFIT = range(3)
LAST = ((0, 2 * INSERT, INSERT, 0), ("", "II", "I", ""))
"""Costs and edits after the last turn, for each state."""


ANSWERS = pa.schema(
    [("id", pa.int64()), ("at", pa.int64()), ("before", pa.list_(pa.int32())), ("exits", pa.list_(pa.int32()))]
    + [("last_turn", pa.int64()), ("last_initial", pa.string())]
)
STITCHED = pa.schema(
    [("at", pa.int64()), ("later", pa.int32()), ("state", pa.int32()), ("last", pa.bool_())]
    + [("last_before", pa.int64()), ("initial_before", pa.string())]
)
REPAIRED = pa.schema(
    [(n, pa.int64()) for n in ("id", "part", "first_turn", "last_turn", "distinct_turns", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)

SUMS = ["blank", "duplicate", "truncated", "illegal", "cost"]
REPORTS = pa.schema([(n, pa.int64()) for n in ("id", "gaps", *SUMS)] + [("audit", pa.string()), ("repaired_sha256", pa.string())])


@lru_cache(None)
def step(later: tuple, initial: str, fault: int) -> tuple[tuple, tuple]:
    """Costs before a turn, less a constant, and per state the edits up to it and the next state.

    ``later`` has the costs after the turn.  Of equally cheap edits the first by ASCII
    order is taken: D(elete), I(nsert before), K(eep), R(erole).
    """
    ways = []
    for state in range(4):
        found = [(DELETE + later[state], "D", state)]
        if fault != UNFIT:
            extra = TRUNCATED if fault == CUT_SHORT else 0
            if state in KEPT.get(initial, {}):
                found.append((extra + later[KEPT[initial][state]], "K", KEPT[initial][state]))
            found.append((extra + REROLE + later[ADDED[state]], "R", ADDED[state]))
        ways.append(min(found))
    for _ in range(3):  # an insertion leads to another state, up to three in a row
        ways = [min(ways[s], (INSERT + ways[ADDED[s]][0], "I" + ways[ADDED[s]][1], ways[ADDED[s]][2])) for s in range(4)]
    least = min(cost for cost, _, _ in ways)
    return tuple(cost - least for cost, _, _ in ways), tuple((edits, state) for _, edits, state in ways)


@lru_cache(1)
def vectors() -> tuple[tuple, ...]:
    """All cost vectors that can occur after a turn, less a constant."""
    found, new = {LAST[0]}, [LAST[0]]
    while new:
        reached = {step(v, initial, fault)[0] for v in new for initial in "sua?" for fault in range(3)}
        new = list(reached - found)
        found |= reached
    return tuple(sorted(found))


def speculate(turns: list[tuple[str, int]]) -> list[tuple[int, tuple]]:
    """For every vector after a chunk: the vector before it and the state that each entry state leaves in."""
    known = vectors()
    runs = [(v, (0, 1, 2, 3)) for v in known]
    belongs = list(range(len(runs)))
    for turn in reversed(turns):
        merged: dict = {}
        moved = []
        for later, exits in runs:
            costs, ways = step(later, *turn)
            moved.append(merged.setdefault((costs, tuple(exits[state] for _, state in ways)), len(merged)))
        belongs = [moved[b] for b in belongs]
        runs = list(merged)
    return [(known.index(runs[b][0]), runs[b][1]) for b in belongs]


def digest(role: str, text: str) -> str:
    """Tells turns apart; equals the SQL expression in :func:`_repeats`."""
    return hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()


def faults(roles: list[str], texts: list[str], seen_before: list[str]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or an empty string."""
    seen, before, found = set(), set(seen_before), []
    for role, text in zip(roles, texts, strict=True):
        end = text.rstrip(WHITE_SPACE)[-1:]
        again = (role, text) in seen or bool(before) and digest(role, text) in before
        seen.add((role, text))
        found.append("blank" if not end else "duplicate" if again else "" if end in ".!?" else "truncated")
    return found


def _steps(roles: list[str], found: list[str]) -> list[tuple[str, int]]:
    codes = {"": FINE, "truncated": CUT_SHORT}
    return [(role[:1] if role[:1] in ("s", "u", "a") else "?", codes.get(fault, UNFIT)) for role, fault in zip(roles, found, strict=True)]


def trace(roles: list[str], texts: list[str], turns: list[tuple[str, int]], later: tuple, state: int, last: bool):
    """The cheapest edits of a chunk, their cost, and the turns that they leave."""
    ways, edits, kept = [], [], []
    for turn in reversed(turns):
        later, way = step(later, *turn)
        ways.append(way)
    for way, role, text in zip(reversed(ways), roles, texts, strict=True):
        chosen, after = way[state]
        for edit in chosen:
            if edit in "IR":
                state = ADDED[state]
                kept.append((NAMES[state], "" if edit == "I" else text))
            elif edit == "K":
                kept.append((role, text))
        state = after
        edits.append(chosen)
    if last:
        edits.append(LAST[1][state])
        for _ in edits[-1]:
            state = ADDED[state]
            kept.append((NAMES[state], ""))
    audit = "".join(edits)
    short = sum(fault == CUT_SHORT and way[-1] != "D" for (_, fault), way in zip(turns, edits, strict=False))
    return audit, DELETE * audit.count("D") + INSERT * audit.count("I") + REROLE * audit.count("R") + TRUNCATED * short, kept


def _chunks(batches):
    """One row per conversation and Arrow batch of turns that are in order."""
    task, n = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = batch.column(0)
        if not batch.num_rows:
            continue
        value, missing = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (missing[1:] != missing[:-1])])
        offsets = pa.array(np.r_[first, len(value)], pa.int32())
        at = (task << 36) + n + np.arange(len(first))
        edge = np.isin(np.arange(len(first)), (0, len(first) - 1))  # may go on in the next batch
        lists = [pa.ListArray.from_arrays(offsets, batch.column(c)) for c in (1, 2, 3)]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array(at), pa.array(edge), *lists], ["id", "at", "edge", "turns", "roles", "texts"])
        n += len(first)


def _repeats(cut: DataFrame) -> DataFrame:
    """Per chunk of a cut conversation, the digests of turns that an earlier chunk holds."""
    said = F.transform(
        F.arrays_zip("roles", "texts"),
        lambda t: F.sha2(F.concat(F.length(t["roles"]).cast("string"), F.lit(":"), t["roles"], t["texts"]), 256),
    )
    rows = cut.select("id", "at", F.explode(F.array_distinct(said)).alias("digest"))
    first = F.min("at").over(Window.partitionBy("id", "digest"))
    return rows.withColumn("first", first).where("at > first").groupBy("at").agg(F.collect_list("digest").alias("repeats"))


def _answers(batches):
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            found = faults(row["roles"], row["texts"], row["repeats"] or [])
            before, exits = zip(*speculate(_steps(row["roles"], found)), strict=True)
            out.append((row["id"], row["at"], before, [s for way in exits for s in way], row["turns"][-1], row["roles"][-1][:1]))
        yield _batch(out, ANSWERS)


def _stitch(table: pa.Table) -> pa.Table:
    """The true vector after each chunk of a conversation and the state before it."""
    rows, known = sorted(table.to_pylist(), key=lambda r: r["at"]), vectors()
    later, vector = [], known.index(LAST[0])
    for row in reversed(rows):
        later.append(vector)
        vector = row["before"][vector]
    out, state, turn, initial = [], START, None, None
    for n, (row, vector) in enumerate(zip(rows, reversed(later), strict=True)):
        out.append((row["at"], vector, state, n == len(rows) - 1, turn, initial))
        state, turn, initial = row["exits"][4 * vector + state], row["last_turn"], row["last_initial"]
    return pa.Table.from_batches([_batch(out, STITCHED)])


def _repaired(batches):
    known = vectors()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            roles, texts = row["roles"], row["texts"]
            found = faults(roles, texts, row["repeats"] or [])
            cut = row["later"] is not None
            later, last = (known[row["later"]], row["last"]) if cut else (LAST[0], True)
            audit, cost, kept = trace(roles, texts, _steps(roles, found), later, row["state"] or START, last)
            turns = {t for t in row["turns"] if t is not None}
            initials = [role[:1] for role in roles]
            if row["initial_before"] is not None:
                initials.insert(0, row["initial_before"])
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
            counts = [found.count(name) for name in ("blank", "duplicate", "truncated")]
            distinct = len(turns - {row["last_before"]})
            span = (min(turns), max(turns)) if turns else (None, None)
            lines = [{"role": role, "text": text} for role, text in kept]
            out.append((row["id"], row["at"], *span, distinct, *counts, illegal, cost, audit, lines))
        yield _batch(out, REPAIRED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Repair all conversations of a table with the columns ``turn``, ``role`` and ``text``.

    Turns are taken by ``turn``, nulls first, then role and text hash.  A turn's first fault counts:
    blank, a duplicate (role and text occurred earlier) or truncated (not ended by ``.``, ``!`` or
    ``?``).  Blank and duplicate turns go.  Deleting costs 4, a new role 3, an inserted empty
    turn 3, and keeping a truncated turn 3; of equally cheap repairs the one whose edit
    initials come first is taken.

    Returns a conversation's parts, one unless it is very long: ``part`` (ascending),
    ``first_turn``, ``last_turn``, ``distinct_turns`` (not counted by an earlier part),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that no well-formed
    conversation has), ``cost``, ``audit`` (initials of all edits) and ``repaired``.

    A null role or text is an empty one, and an empty role fits nowhere.  Rows without an id
    form one conversation.  An empty table gives no rows; other columns play no part.
    """
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ["id", "turn", "role", F.xxhash64("text")]
    schema = "id long, at long, edge boolean, turns array<long>, roles array<string>, texts array<string>"
    chunks = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_chunks, schema), "conversation-chunks")
    parts = chunks.where("edge").select("at", F.count("*").over(Window.partitionBy("id")).alias("n")).where("n > 1").select("at")
    cut = chunks.where("edge").join(parts, "at")
    repeats = materialize(_repeats(cut), "repeated-turns")
    answers = cut.join(repeats, "at", "left").mapInArrow(_answers, from_arrow_schema(ANSWERS))
    stitched = materialize(answers.groupBy("id").applyInArrow(_stitch, from_arrow_schema(STITCHED)), "stitched-chunks")
    return chunks.join(stitched.join(repeats, "at", "left"), "at", "left").mapInArrow(_repaired, from_arrow_schema(REPAIRED)).withColumnRenamed("id", id_col)


def conversation_reports(parts: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: faults, ``cost``, ``audit``, and a SHA-256 of the repaired turns.

    ``gaps`` is how many turn numbers are missing between the first and the last.  The digest
    is that of ``role:text`` lines; it is taken part by part, without joining them.
    """

    def report(batches):
        current, state = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or row["id"] != current:
                    if state:
                        out.append(close(current, state))
                    current, state = row["id"], {"turns": [], "distinct": 0, "sums": [0] * 5, "audit": [], "digest": hashlib.sha256(), "any": False}
                state["turns"] += [t for t in (row["first_turn"], row["last_turn"]) if t is not None]
                state["distinct"] += row["distinct_turns"]
                state["sums"] = [a + row[name] for a, name in zip(state["sums"], SUMS, strict=True)]
                state["audit"].append(row["audit"])
                for turn in row["repaired"]:
                    state["digest"].update(("\n" * state["any"] + turn["role"] + ":" + turn["text"]).encode())
                    state["any"] = True
            yield _batch(out, REPORTS)
        if state:
            yield _batch([close(current, state)], REPORTS)

    def close(conversation, state):
        turns = state["turns"]
        gaps = max(turns) - min(turns) + 1 - state["distinct"] if turns else 0
        return conversation, gaps, *state["sums"], "".join(state["audit"]), state["digest"].hexdigest()

    ordered = parts.withColumnRenamed(id_col, "id").repartition("id").sortWithinPartitions("id", "part")
    return ordered.mapInArrow(report, from_arrow_schema(REPORTS)).withColumnRenamed("id", id_col)

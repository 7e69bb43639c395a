"""Repair of the turn structure of conversations at the least cost.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn. A generalised LR parser reads each conversation's roles.
At every turn its stacks fork: the turn is kept, gets the other role or is
deleted, and missing turns are inserted before it. The stacks share their lower
parts, and of stacks with equal tops, which accept the same continuations, only
the one with the least (cost, edits) goes on. So a handful of stacks suffices for
a conversation of any length.

The parser sees only roles and faults, never texts. Texts meet their edits in a
join on the turn, which spreads a very long conversation over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import stored

# LR(0) automaton of: conversation -> empty | pairs | s pairs; pairs -> pair | pairs pair; pair -> u a
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {6: ("pair", 2), 4: ("pairs", 1), 7: ("pairs", 2)}
GOTO = {(0, "pair"): 4, (1, "pair"): 4, (3, "pair"): 7, (5, "pair"): 7, (0, "pairs"): 3, (1, "pairs"): 5}
ACCEPT = (0, 3, 5)
EMPTY = (0, None)

ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: A stack this much above the cheapest one can't win: that one gets to the same
#: continuations with two inserts and, for a system turn, a deletion.
HOPELESS = 2 * INSERT + DELETE + 1
SPACE = r"\x20\x09-\x0D"
EDITS = ("conv_id long, step long, turn long, place int, edit string, role string, blank boolean, duplicate boolean, "
         "truncated boolean, illegal boolean, cost long")


@lru_cache(maxsize=None)
def push(stack: tuple, symbol: str) -> tuple | None:
    """The stack after shifting a role's initial and all reductions that follow."""
    state = SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        name, size = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (GOTO[stack[0], name], stack)
    return stack


@lru_cache(maxsize=None)
def with_inserts(stack: tuple) -> tuple:
    """The stack as it is and after one or two inserted turns: ``(stack, cost,
    edits, roles)``. Two reach every top, so more never pay."""
    found = [(stack, 0, "", "")]
    for _ in range(2):
        top, cost, edits, roles = found[-1]
        symbol = next(s for s in ROLES if push(top, s))
        found.append((push(top, symbol), cost + INSERT, edits + "I", roles + symbol))
    return tuple(found)


@lru_cache(maxsize=100_000)
def advance(frontier: tuple, initial: str, must_go: bool, truncated: bool) -> tuple:
    """Read one turn. ``frontier`` holds ``(stack, cost above the least)`` in the
    order of the stacks' edits so far. Returns the next frontier, the cost that
    all of it has gained, and per stack its predecessor, new edits and their roles."""
    best = {}
    for before, (stack, cost) in enumerate(frontier):
        for top, extra, edits, roles in with_inserts(stack):
            ways = [(top, DELETE, "D", "")]
            if not must_go:
                ways.append((push(top, initial), KEEP + TRUNCATED * truncated, "K", ""))
                ways += [(push(top, s), REROLE + TRUNCATED * truncated, "R", s) for s in ROLES]
            for after, price, edit, role in ways:
                if after:
                    way = (cost + extra + price, before, edits + edit, after, roles + role)
                    best[after[0]] = min(best.get(after[0], way), way, key=lambda w: w[:3])
    # Edits that end with a turn's own edit are never the start of one another, so this is their text order.
    least = min(w[0] for w in best.values())
    order = sorted((w for w in best.values() if w[0] < least + HOPELESS), key=lambda w: w[1:3])
    return (tuple((w[3], w[0] - least) for w in order), least, tuple((w[1], w[2], w[4]) for w in order))


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost for turns given as ``(role's initial, must be deleted,
    truncated)``, and the edits: per turn those before it and its own, as
    initials of Keep, Rerole, Delete and Insert with the roles given by them.
    The last entry holds what is inserted after the last turn."""
    frontier, total, history = ((EMPTY, 0),), 0, []
    for turn in turns:
        frontier, cost, links = advance(frontier, *turn)
        total += cost
        history.append(links)
    ends = [(cost + extra, before, edits, roles) for before, (stack, cost) in enumerate(frontier)
            for top, extra, edits, roles in with_inserts(stack) if top[0] in ACCEPT]
    cost, at, edits, roles = min(ends)
    out = [(edits, roles)]
    for links in reversed(history):
        at, edits, roles = links[at]
        out.append((edits, roles))
    return total + cost, out[::-1]


def _edit_rows(conv_id: int | None, turns: list[tuple]) -> Iterator[tuple]:
    """One row per edit of a conversation; its cost stands in the first row."""
    cost, edits = cheapest_edits([(role[:1], blank or duplicate, truncated) for _, _, role, blank, duplicate, truncated in turns])
    step, previous = 0, None
    for turn, (letters, roles) in zip([*turns, None], edits):
        given = iter(roles)
        for letter in letters:
            if letter == "I":
                yield conv_id, step, None, None, "I", ROLES[next(given)], False, False, False, False, 0 if step else cost
            else:
                number, place, role, *faults = turn
                illegal = previous is not None and previous + role[:1] not in ("su", "ua", "au")
                previous = role[:1]
                new = {"K": role, "D": None}.get(letter) if letter != "R" else ROLES[next(given)]
                yield conv_id, step, number, place, letter, new, *faults, illegal, 0 if step else cost
            step += 1


def find_edits(batches: Iterator[pa.RecordBatch], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come one after the other."""
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("turn", pa.int64()), ("place", pa.int32()),
                        ("edit", pa.string()), ("role", pa.string()), ("blank", pa.bool_()), ("duplicate", pa.bool_()),
                        ("truncated", pa.bool_()), ("illegal", pa.bool_()), ("cost", pa.int64())])
    ready: list[tuple] = []

    def conversations() -> Iterator[tuple]:
        current, turns = None, []
        for batch in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conv_id != current:
                    yield current, turns
                    turns = []
                current = conv_id
                turns.append(tuple(turn))
        if turns:
            yield current, turns

    for conversation in conversations():
        for row in _edit_rows(*conversation):
            ready.append(row)
            if len(ready) == size:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
                ready = []
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per edit, in the order of ``step`` within ``conv_id``: ``edit`` (K
    keep, R rerole, D delete, I insert), the ``role`` and ``text`` it leaves (null
    if deleted, empty text if inserted), the ``turn`` it concerns and that turn's
    faults. ``cost`` is the conversation's, in its first row, and 0 in the others.

    Keeping a turn is free, another role and an insert cost 2, a deletion 3, and a
    truncated turn that stays 1. A turn's first fault counts: ``blank``, else
    ``duplicate`` (role and text stood earlier in the conversation), else
    ``truncated`` (the last character is no ``.``, ``!`` or ``?``). Blank and
    duplicate turns are deleted. ``illegal`` marks a turn whose role can't follow
    the one before it.

    Turns are taken by ``turn``, nulls first, equal ones by role and text. Null
    roles and texts count as one space. A null ``conv_id`` is a conversation of
    its own. Other columns are ignored."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    in_turn = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    turns = stored(
        rows.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(in_turn))
        .withColumn("blank", ~F.col("text").rlike(f"[^{SPACE}]"))
        .withColumn("open_end", ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"))
        .withColumn("digest", F.unhex(F.sha2(F.concat_ws("\0", "role", "text").cast("binary"), 256))), "conversation_turns")

    seen_before = F.row_number().over(
        Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"), "place")) > 1
    duplicate = ~F.col("blank") & F.col("repeated")
    light = (turns.withColumn("repeated", seen_before)
             .select("conv_id", "turn", "place", "role", "blank", duplicate.alias("duplicate"),
                     (~F.col("blank") & ~duplicate & F.col("open_end")).alias("truncated"))
             .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "place"))
    edits = stored(light.mapInArrow(find_edits, EDITS), "conversation_edits")

    texts = turns.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), F.col("place").alias("_place"), "text")
    same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn"))
            & (F.col("place") == F.col("_place")))
    left = F.when(F.col("edit") == "I", F.lit("")).when(F.col("edit") != "D", F.col("text"))
    return edits.join(texts, same, "left").drop("_conv", "_turn", "_place").withColumn("text", left)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation, whose edits come in order, the edits and the hash of what they leave."""
    current, edits, digest, count = None, [], None, 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"conv_id": current, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}],
            pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    for batch in batches:
        for conv_id, edit, line in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv_id != current:
                if digest is not None:
                    yield row()
                current, edits, digest, count = conv_id, [], hashlib.sha256(), 0
            edits.append(edit)
            if line is not None:
                digest.update(("\n" if count else "").encode() + line.encode("utf-8", "replace"))
                count += 1
    if digest is not None:
        yield row()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: how many turn numbers
    are missing between its first and last (``gaps``), the number of turns with
    each fault, the ``cost``, the edits' initials in order (``audit``) and the
    SHA-256 of the repaired ``role:text`` lines. A task reads one conversation's
    texts as a stream and holds none of them."""
    count = lambda what: F.count_if(what).cast("long")
    named: list[Column] = [count(F.col(c)).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    numbers = count((F.col("place") == 1) & F.col("turn").isNotNull())
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - numbers, F.lit(0)).cast("long")
    counts = repaired.groupBy("conv_id").agg(gaps.alias("gaps"), *named, F.sum("cost").alias("cost"))
    lines = (repaired.select("conv_id", "step", "edit", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "edit", "line"))
    digests = lines.mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string")
    return (counts.join(digests.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))
            .drop("_conv"))

"""Repair of chat conversations with broken turn order, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Each
turn is kept, given the other role, or deleted, and empty turns can be inserted anywhere. Blank turns and
turns that repeat an earlier one must go; keeping a truncated one costs extra. Of all cheapest lists of edits the
first in ASCII order is taken.

The edits come from a dynamic program over the turns. Going backward it works out what the rest costs from each
state, and stores these costs only at about every square root of the number of turns. Going forward it works them
out again for one block at a time and follows the edits that fit them. All that it needs to know of a turn
is one character, so a conversation takes as much memory there as its list of edits.

Long conversations are spread: turns are put in order by a distributed sort, joined to strings block by block, and
texts are streamed once, in order, past the edits. Only the last step sees a whole conversation in one
task, turn by turn, because a digest over all of a conversation's texts has to be computed in order.

Defined results for odd input: null roles and texts count as a single space, null turn numbers come first and
count neither as gaps nor as numbers; equal turn numbers are ordered by role, then by the digest of the text; rows with a
null conversation form one conversation; an empty table gives no rows. Texts may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.operators.sequence import global_positions

SPACE = " \t\n\x0b\x0c\r"
TURNS_PER_BLOCK = 1 << 16

# States of a conversation so far: nothing, a system turn, ends with a user turn, ends with an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KEEP_SYSTEM = {_START: _SYSTEM}
_KEEP = {"s": _KEEP_SYSTEM, "u": {q: _USER for q in (_START, _SYSTEM, _ASSISTANT)}, "a": {_USER: _ASSISTANT}, "x": {}}
# What is left to pay after the last turn: a system turn lacks a pair, a user turn its answer.
_END = (0, 4, 2, 0)

# One character per turn: the initial of its role (x: another one), in capitals if truncated, a digit if it must go.
_INITIALS = "suax"
_TRUNCATED = "SUAX"
_DOOMED = "0123"


@lru_cache(maxsize=1 << 12)
def _step(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """What a turn and all behind it cost from each state, less the least of these, and the edits to make there with
    the state that they lead to. ``after`` is the same for what comes behind the turn."""
    ways = []
    for state in range(4):
        found = [(3 + after[state], "D", state)]
        if turn not in _DOOMED:
            extra, kept = int(turn in _TRUNCATED), _KEEP[turn.lower()].get(state)
            found.append((2 + extra + after[_NEXT[state]], "R", _NEXT[state]))
            if kept is not None:
                found.append((extra + after[kept], "K", kept))
        ways.append(found)
    best = []
    for state in range(4):
        # Inserting more than three turns in front of one only repeats a state.
        options, at, before = [], state, 0
        for inserted in range(4):
            options += [(before + cost, "I" * inserted + edit, to) for cost, edit, to in ways[at]]
            at, before = _NEXT[at], before + 2
        best.append(min(options))
    least = min(cost for cost, _, _ in best)
    return tuple(cost - least for cost, _, _ in best), tuple((edits, to) for _, edits, to in best)


def cheapest_edits(turns: str) -> str:
    """Edits that repair a conversation, in order: K(eep), R(ole changed), D(elete), I(nsert)."""
    block = isqrt(len(turns)) + 1
    costs, checkpoints = _END, []
    for start in reversed(range(0, len(turns), block)):
        checkpoints.append(costs)
        for turn in reversed(turns[start:start + block]):
            costs, _ = _step(turn, costs)
    edits, state = [], _START
    for start in range(0, len(turns), block):
        costs, moves = checkpoints.pop(), []
        for turn in reversed(turns[start:start + block]):
            costs, move = _step(turn, costs)
            moves.append(move)
        for move in reversed(moves):
            edit, state = move[state]
            edits.append(edit)
    return "".join(edits) + "I" * (_END[state] // 2)


def edits_cost(turns: str, edits: str) -> int:
    """Inserts and changed roles cost 2, deleted turns 3, truncated turns that stay 1."""
    own = edits.replace("I", "")
    stay = sum(turn in _TRUNCATED and edit != "D" for turn, edit in zip(turns, own, strict=True))
    return 2 * (edits.count("I") + edits.count("R")) + 3 * edits.count("D") + stay


def _report(turns: str) -> dict:
    """Counts, cost and edits of one conversation."""
    initials = turns.lower().translate(str.maketrans(_DOOMED, _INITIALS))
    sound = sum(initials.count(pair) for pair in ("su", "ua", "au"))
    edits = cheapest_edits(turns)
    return {"illegal": max(0, len(turns) - 1) - sound, "cost": edits_cost(turns, edits), "audit": edits}


def _reports(turns: str) -> Column:
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_report(value.as_py()) for value in batch], kind)

    kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
    return F.arrow_udf(find, "illegal long, cost long, audit string")(turns)


def repair_turns(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn of the repaired conversation, from the (role, text) of its turns so far."""
    state = _START
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = _KEEP[role[0]][state] if edit == "K" else _NEXT[state]
        yield edit, role if edit == "K" else _ROLES[state], text


def prepared(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """(conv, turn, role, text, digest) of a table of turns with any column names."""
    whole = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                         *[F.coalesce(name, F.lit(" ")).alias(alias) for name, alias in ((role, "role"), (text, "text"))])
    return whole.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _marked(turns: DataFrame) -> DataFrame:
    """(conv, turn, place, fault, mark) of each turn. ``place`` counts through all conversations in order, ``mark`` is
    the turn's character for ``cheapest_edits``."""
    end = F.rtrim("text", F.lit(SPACE))
    facts = turns.select("conv", "turn", "role", "digest", (end == "").alias("blank"),
                         (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("open"))
    placed = global_positions(facts, ["conv", "turn", "role", "digest"], "place")
    # The first of equal turns is joined back by its place, which no other row shares.
    first = (placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = F.expr("CASE WHEN blank THEN 'blank' WHEN first IS NULL THEN 'duplicate' WHEN open THEN 'truncated' END")
    initial = F.expr("CASE left(role, 1) WHEN 's' THEN 1 WHEN 'u' THEN 2 WHEN 'a' THEN 3 ELSE 4 END")
    letters = (F.when(F.col("fault").isin("blank", "duplicate"), _DOOMED).when(F.col("fault") == "truncated", _TRUNCATED)
               .otherwise(_INITIALS))
    return (placed.join(first, "place", "left").withColumn("fault", fault)
            .select("conv", "turn", "place", "fault", F.substring(letters, initial, F.lit(1)).alias("mark")))


def audit(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``prepared`` turns: the number of gaps in its turn numbers, of turns by their first
    fault, and of neighbours whose roles don't follow each other; the edits that repair it, and their cost.

    ``conversations`` may name more conversations in its column ``conv``, to be listed also without turns.
    """
    marked = stored(_marked(turns), "turn_marks")
    faults = ["blank", "duplicate", "truncated"]
    blocks = (marked.groupBy("conv", F.floor(F.col("place") / TURNS_PER_BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "mark")))["mark"].alias("marks"),
                   *[F.count_if(F.col("fault") == fault).alias(fault) for fault in faults])
              .select("conv", *faults, F.struct("block", F.array_join("marks", "").alias("marks")).alias("part")))
    gaps = (marked.groupBy("conv", "turn").count().groupBy("conv")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")))
    parts = blocks.unionByName(gaps, allowMissingColumns=True)
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv").distinct(), allowMissingColumns=True)
    counts = ["gaps", *faults]
    return (parts.groupBy("conv").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
                                      F.array_join(F.sort_array(F.collect_list("part"))["marks"], "").alias("marks"))
            .select("conv", *counts, _reports("marks").alias("found")).select("conv", *counts, "found.*"))


def _record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 256):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)],
                                         schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv, place, edit, role, text) of all turns of the repaired conversations, ``place`` from 0.

    A conversation is one run of rows in one partition, in order.
    """
    both = (audits.select("conv", "audit").unionByName(turns, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "digest"))
    conv = both.schema["conv"].dataType
    schema = f"conv {conv.simpleString()}, place long, edit string, role string, text string"

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(_rows(batches), itemgetter(0)):
            _, edits, _, _ = next(rows)
            for place, turn in enumerate(repair_turns(edits, (row[2:] for row in rows))):
                yield key, place, *turn

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            kinds = pa.schema([first.schema.field("conv"), ("place", pa.int64()),
                               *((name, pa.string()) for name in ("edit", "role", "text"))])
            yield from _record_batches(edited(chain([first], batches)), kinds)

    return both.select("conv", "audit", "role", "text").mapInArrow(run, schema)


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv, sha256) over the lines ``role:text`` of each conversation, as ``repair`` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        digests = ((key, _digest(row[1:] for row in rows))
                   for key, rows in groupby(_rows(chain([first], batches)), itemgetter(0)))
        yield from _record_batches(digests, pa.schema([first.schema.field("conv"), ("sha256", pa.string())]))

    conv = repaired.schema["conv"].dataType.simpleString()
    return repaired.select("conv", "role", "text").mapInArrow(run, f"conv {conv}, sha256 string")


def _digest(turns: Iterable[tuple[str, str]]) -> str:
    found, line_end = hashlib.sha256(), ""
    for role, text in turns:
        found.update(f"{line_end}{role}:{text}".encode())
        line_end = "\n"
    return found.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The ``audit`` of every conversation with the digest of its repaired text. Both tables have a column conv_id."""
    ready = prepared(turns)
    audits = stored(audit(ready, conversations and conversations.select(F.col("conv_id").alias("conv"))), "audits")
    texts = text_digests(repair(ready, audits)).withColumnRenamed("conv", "key")
    return (audits.join(texts, F.col("conv").eqNullSafe(F.col("key")), "left")
            .select(F.col("conv").alias("conv_id"), *audits.columns[1:],
                    F.coalesce("sha256", F.lit(_digest([]))).alias("repaired_sha256")))

"""Conversations brought into turn order with the fewest edits, by generalised LR repair.

A conversation may open with a system turn and then alternates between user and
assistant.  Its grammar is left-recursive, so every role read completes a rule:

    System -> system
    Open   -> user | System user | Pairs user
    Pairs  -> Open assistant

A damaged conversation is read along all its repairs at once.  Their stacks
form a graph: after each turn, stacks with an equal top are merged and the one
with the smallest (cost, audit) stays, linked to the top it came from.
Conversations are read in blocks of turns, each from every top it may begin
with, so a very long one is shared among tasks.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import stored

#: Stack tops: nothing read yet, or one of the grammar's symbols.
TOPS = NOTHING, SYSTEM, OPEN, PAIRS = "nothing", "System", "Open", "Pairs"
#: The top after reading a role (by its initial), for each top that allows the role.
RULES = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): OPEN, (SYSTEM, "u"): OPEN, (PAIRS, "u"): OPEN, (OPEN, "a"): PAIRS}
NAMES = {"u": "user", "a": "assistant"}
#: Costs of edits; keeping a turn is free, and a turn cut short costs more unless it is deleted.
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
BLOCK_TURNS = 1000
#: Space, tab and line ends; other characters count as text.
SPACE = r"\x20\x09-\x0D"

#: Cheapest way to each top: its cost and its edits' initials.
Ways = dict[str, tuple[int, str]]


def keep_least(ways: Ways, top: str, way: tuple[int, str]) -> None:
    ways[top] = min(way, ways.get(top, way))


@functools.cache
def insertions(top: str) -> Ways:
    """Tops that inserted turns lead to."""
    ways, tops = {top: (0, "")}, [top]
    for at in tops:
        for role in NAMES:
            after = RULES.get((at, role))
            if after and after not in ways:
                ways[after] = (ways[at][0] + INSERT, ways[at][1] + "I")
                tops.append(after)
    return ways


@functools.cache
def turn_ways(top: str, role: str, fault: str) -> Ways:
    """Tops after one more turn, with any turns inserted before it. Fault: b(lank), d(uplicate), t(runcated) or none."""
    ways: Ways = {}
    for at, (cost, edits) in insertions(top).items():
        keep_least(ways, at, (cost + DELETE, edits + "D"))
        if fault in "bd":
            continue
        cost += CUT_SHORT * (fault == "t")
        if (at, role) in RULES:
            keep_least(ways, RULES[at, role], (cost, edits + "K"))
        for other in NAMES:
            if (at, other) in RULES:
                keep_least(ways, RULES[at, other], (cost + REROLE, edits + "R"))
    return ways


@functools.lru_cache(100_000)
def block_ways(top: str, roles: str, faults: str) -> Ways:
    """Tops after a block of turns. Equally cheap edits of the same turns are never prefixes of each other, so merging early is exact."""
    ways: Ways = {top: (0, "")}
    for role, fault in zip(roles, faults, strict=True):
        after: Ways = {}
        for at, (cost, edits) in ways.items():
            for to, (more, letters) in turn_ways(at, role, fault).items():
                keep_least(after, to, (cost + more, edits + letters))
        ways = after
    return ways


def cheapest(blocks: Iterable[dict[str, Ways]]) -> list[tuple[str, int, str]]:
    """The top before each block, and the cost and edits of the block, along the cheapest repair of a conversation.

    Instead of the edits so far, each path has their rank in alphabetic order among all paths.
    """
    paths = {NOTHING: (0, 0, "", None)}
    for ways in blocks:
        after: dict[str, tuple] = {}
        for top, path in paths.items():
            for to, (cost, edits) in ways[top].items():
                longer = (path[0] + cost, path[1], edits, (top, path, cost))
                after[to] = min(longer, after.get(to, longer), key=lambda p: p[:3])
        ranks = {edits: rank for rank, edits in enumerate(sorted({p[1:3] for p in after.values()}))}
        paths = {top: (p[0], ranks[p[1:3]], p[2], p[3]) for top, p in after.items()}
    cost, _, tail, top = min((path[0] + more, path[1], edits, top) for top, path in paths.items()
                             for end, (more, edits) in insertions(top).items() if end == PAIRS or end == top == NOTHING)
    path, steps = paths[top], []
    more = cost - path[0]
    while path[3]:
        before, earlier, spent = path[3]
        steps.append((before, spent + more, path[2] + tail))
        path, more, tail = earlier, 0, ""
    return steps[::-1]


def repaired_turns(top: str, roles: str, edits: str) -> Iterator[list[dict]]:
    """What each turn of a block becomes: turns with a new role (null: its own), with the turn's text or without."""
    parts = re.findall("I*[KRD]", edits)
    parts[-1] += edits[sum(map(len, parts)):]
    for role, letters in zip(roles, parts, strict=True):
        turns = []
        for letter in letters:
            if letter != "D":
                read = role if letter == "K" else "a" if top == OPEN else "u"
                turns.append({"role": None if letter == "K" else NAMES[read], "own_text": letter != "I"})
                top = RULES[top, read]
        yield turns


def fault(text: Column) -> Column:
    """b(lank), t(runcated) or a dot, from the text alone."""
    return F.when(~text.rlike(f"[^{SPACE}]"), "b").when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise(".")


def typed(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[tuple]]:
    """The type of the first column, and all rows."""
    first = next(batches, None)
    if first is None:
        return pa.null(), iter(())
    return first.schema.field(0).type, (row for batch in itertools.chain([first], batches) for row in zip(*batch.to_pydict().values(), strict=True))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        ways = [[{"top": top, "to": to, "cost": cost, "edits": edits} for top in TOPS for to, (cost, edits) in block_ways(top, r["roles"], r["faults"]).items()] for r in rows]
        yield batch.append_column("ways", pa.array(ways, WAYS))


WAYS = pa.list_(pa.struct({"top": pa.string(), "to": pa.string(), "cost": pa.int64(), "edits": pa.string()}))
EDITS = pa.list_(pa.struct({"place": pa.int64(), "turns": pa.list_(pa.struct({"role": pa.string(), "own_text": pa.bool_()}))}))


def choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the blocks of each conversation in order and return the edits of its cheapest repair, block by block."""
    kind, rows = typed(batches)
    made = []
    for conversation, blocks in itertools.groupby(rows, key=lambda row: row[0]):
        blocks, last = list(blocks), ""
        ways = ({top: {w["to"]: (w["cost"], w["edits"]) for w in block[5] if w["top"] == top} for top in TOPS} for block in blocks)
        for (_, block, places, roles, faults, _), (top, cost, edits) in zip(blocks, cheapest(ways), strict=True):
            pairs = map("".join, itertools.pairwise(last + roles))
            made.append({"conversation": conversation, "block": block, "cost": cost, "edits": edits, "blank": faults.count("b"), "duplicate": faults.count("d"),
                         "truncated": faults.count("t"), "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs),
                         "turns": [{"place": p, "turns": t} for p, t in zip(places, repaired_turns(top, roles, edits), strict=True)]})
            last = roles[-1]
            if len(made) >= 1000:
                yield from as_batches(made, kind)
                made = []
    yield from as_batches(made, kind)


def as_batches(made: list[dict], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if made:
        columns = {name: pa.array([row[name] for row in made], {"conversation": kind, "turns": EDITS}.get(name)) for name in made[0]}
        yield pa.RecordBatch.from_pydict(columns)


def repair_conversations(table: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return the conversations with their faults and edits, and the repaired turns.

    Conversations: (id, gaps, blank, duplicate, truncated, illegal, cost,
    audit).  ``gaps`` counts missing turn numbers, ``illegal`` neighbouring
    turns whose roles can't follow each other, and ``audit`` lists the edits'
    initials: Keep, Rerole, Delete, Insert.  Turns: (id, place, part, role,
    text), where (place, part) gives their order.

    Turns are taken by turn number, null first, then by role and text.  Blank
    turns and those that repeat an earlier role and text are deleted.  Null
    roles and texts count as empty, and roles other than system, user and
    assistant (by their initial) are replaced.  A null id is a conversation of
    its own.  An empty table gives two empty results.
    """
    turns = table.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    order = ["id", "turn", "role", "text"]
    # The random number spreads turns that repeat in every column over tasks.
    turns = stored(turns.withColumn("tie", F.rand(0)).repartitionByRange(*order, "tie").sortWithinPartitions(*order).drop("tie")
                   .withColumn("place", F.monotonically_increasing_id()), "turns")
    said = [F.xxhash64("role", "text").alias("said"), F.xxhash64(F.lit(1), "text", "role").alias("said_too")]
    signs = turns.select("id", "place", *said, F.substring("role", 1, 1).alias("role"), fault(F.col("text")).alias("fault"))
    first = signs.groupBy(F.col("id").alias("_id"), F.col("said").alias("_said"), F.col("said_too").alias("_said_too")).agg(F.min("place").alias("first"))
    signs = signs.join(first, F.col("id").eqNullSafe(F.col("_id")) & (F.col("said") == F.col("_said")) & (F.col("said_too") == F.col("_said_too")))
    turn = F.struct("place", F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("-").alias("role"),
                    F.when((F.col("place") > F.col("first")) & (F.col("fault") != "b"), "d").otherwise(F.col("fault")).alias("fault"))
    blocks = (signs.groupBy("id", F.expr(f"place div {BLOCK_TURNS}").alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("t"))
              .select("id", "block", "t.place", F.array_join("t.role", "").alias("roles"), F.array_join("t.fault", "").alias("faults")))
    kind, way = dict(turns.dtypes)["id"], "array<struct<top string, to string, cost bigint, edits string>>"
    read = blocks.mapInArrow(read_blocks, f"id {kind}, block bigint, place array<bigint>, roles string, faults string, ways {way}")
    edits = stored(read.repartition("id").sortWithinPartitions("id", "block").mapInArrow(
        choose_edits, f"conversation {kind}, block bigint, cost bigint, edits string, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                      "turns array<struct<place bigint, turns array<struct<role string, own_text boolean>>>>"), "conversation-edits")
    audits = edits.groupBy("conversation").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                                               F.array_join(F.sort_array(F.collect_list(F.struct("block", "edits")))["edits"], "").alias("audit"))
    gaps = turns.groupBy("id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    conversations = gaps.join(audits, F.col("id").eqNullSafe(F.col("conversation"))).drop("conversation").withColumnRenamed("id", id_column)
    changed = edits.select(F.explode("turns").alias("t")).select(F.col("t.place").alias("place"), F.posexplode("t.turns").alias("part", "new"))
    repaired = turns.join(changed, "place").select(F.col("id").alias(id_column), "place", "part", F.coalesce("new.role", "role").alias("role"),
                                                   F.when(F.col("new.own_text"), F.col("text")).otherwise("").alias("text"))
    return conversations, repaired


def conversation_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines (id, sha256), read as a stream so that long ones need no memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, lines = typed(batches)
        ids, sums = [], []
        for conversation, said in itertools.groupby(lines, key=lambda line: line[0]):
            digest = hashlib.sha256(next(said)[1].encode())
            for _, line in said:
                digest.update(b"\n" + line.encode())
            ids.append(conversation)
            sums.append(digest.hexdigest())
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums)], [id_column, "sha256"])

    lines = turns.repartition(id_column).sortWithinPartitions(id_column, "place", "part").select(id_column, F.concat("role", F.lit(":"), "text"))
    return lines.mapInArrow(run, f"`{id_column}` {dict(turns.dtypes)[id_column]}, sha256 string")

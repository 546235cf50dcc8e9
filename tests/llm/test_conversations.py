"""Repaired conversations against all possible edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from shelfline.llm import conversations


def all_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least (cost, edits) among every way to keep, rerole, delete and insert turns."""
    added = [("I" * n, "".join(r), 5 * n) for n in range(3) for r in itertools.product("ua", repeat=n)]
    choices = [added]
    for role, fault in zip(roles, faults, strict=True):
        own = [("D", "", 2)]
        if fault not in "bd":
            own += [(edit, r, cost + 5 * (fault == "t")) for edit, r, cost in (("K", role, 0), ("R", "u", 1), ("R", "a", 1))]
        choices += [own, added]
    ways = (tuple(map("".join, list(zip(*way, strict=True))[:2])) + (sum(w[2] for w in way),) for way in itertools.product(*choices))
    return min((cost, edits) for edits, read, cost in ways if re.fullmatch("(s?(ua)+)?", read))


def split_read(roles: str, faults: str, at: int) -> tuple[int, str]:
    """Repair with the conversation cut into blocks of ``at`` turns."""
    blocks = [{top: conversations.block_ways(top, roles[k : k + at], faults[k : k + at]) for top in conversations.TOPS} for k in range(0, len(roles), at)]
    steps = conversations.cheapest(blocks)
    return sum(s[1] for s in steps), "".join(s[2] for s in steps)


def test_cheapest_repair_equals_all_edits():
    short = [(r, f) for n in (1, 2) for r in map("".join, itertools.product("sua-", repeat=n)) for f in map("".join, itertools.product("bt.", repeat=n))]
    draw = random.Random(1)
    longer = [("".join(draw.choices("suua-", k=3)), "".join(draw.choices("dt...", k=3))) for _ in range(6)]
    for roles, faults in short + longer:
        assert split_read(roles, faults, 1000) == all_edits(roles, faults), (roles, faults)


def test_blocks_change_nothing():
    draw = random.Random(2)
    for _ in range(300):
        n = draw.randrange(1, 40)
        roles, faults = "".join(draw.choices("suuaa-", k=n)), "".join(draw.choices("bdtt....", k=n))
        assert split_read(roles, faults, 3) == split_read(roles, faults, 1000) == split_read(roles, faults, 1)


def repaired(spark, rows: list[tuple]) -> tuple[dict, dict, dict]:
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found, turns = conversations.repair_conversations(table)
    lines = {}
    for r in turns.orderBy("place", "part").collect():
        lines.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: r.asDict() for r in found.collect()}, lines, {r["conv_id"]: r["sha256"] for r in conversations.conversation_digests(turns).collect()}


def test_turns_are_repaired(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 4, "assistant", "What is"), (1, 5, "user", " \t"),
            (2, None, "user", "Why?"), (2, 3, "tool", "So."), (3, 1, None, None), (None, 1, "user", "Hm."), (None, 2, "assistant", "Hm.\n")]
    found, lines, digests = repaired(spark, [(*r, "extra") for r in rows])
    assert lines == {1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")], 2: [("user", "Why?"), ("assistant", "So.")],
                     None: [("user", "Hm."), ("assistant", "Hm.\n")]}
    assert found[1] == {"conv_id": 1, "gaps": 1, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2 + 0, "cost": 6, "audit": "KKKDDD"}
    assert (found[2]["audit"], found[2]["cost"], found[3]["audit"], found[None]["audit"]) == ("KR", 1, "D", "KK")
    assert digests == {k: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest() for k, said in lines.items()}


def test_long_conversation_and_empty_table(spark):
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", "x") for k in range(2500)]
    found, lines, _ = repaired(spark, rows + [(7, 2500, "user", "Turn 0.", "x")] * 300)
    assert found[7]["audit"] == "K" * 2500 + "D" * 300 and len(lines[7]) == 2500
    assert repaired(spark, [])[:2] == ({}, {})

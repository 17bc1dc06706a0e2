"""Conversation repair and prefix trie against brute-force versions.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from thermalytics.llm import prefix_trie, turn_repair

VALID = re.compile("(s?(ua)+)?")


def brute_edits(initials, must_go, broken):
    """Cheapest (cost, letters) by trying all edits in order of cost."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(initials) and VALID.fullmatch(roles):
            return cost, letters
        if (at, roles) in done:
            continue
        done.add((at, roles))
        if len(roles) <= len(initials) + 2:
            for role in "ua":
                heapq.heappush(queue, (cost + 2, letters + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, roles))
            if not must_go[at]:
                heapq.heappush(queue, (cost + broken[at], letters + "K", at + 1, roles + (initials[at] or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + broken[at], letters + "R", at + 1, roles + role))


def test_cheapest_edits():
    draw = random.Random(3)
    for _ in range(400):
        n = draw.randrange(6)
        initials = [draw.choice("ssuuuaaat") for _ in range(n)]
        gone, cut = ([draw.random() < 0.2 for _ in range(n)] for _ in range(2))
        assert turn_repair.cheapest_edits(initials, gone, cut) == brute_edits(initials, gone, cut), (initials, gone, cut)


def test_repair_of_odd_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes"),
            (2, None, "system", "Be kind."), (2, 3, "user", "Who?"), (2, 5, "tool", "Me."), (2, 5, "tool", "Me."),
            (3, 0, None, None), (None, 1, "user", "A."), (None, 1, "assistant", "B.")]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, roles int")
    found = {r.conv_id: r for r in turn_repair.repair_conversations(table).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (0, 0, 1, 1, 1, 4, "KDK"), 2: (1, 0, 1, 0, 2, 5, "KKRD"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 4, "IKKI")}
    assert [tuple(t) for t in found[2].repaired] == [("system", "Be kind."), ("user", "Who?"), ("assistant", "Me.")]
    assert found[3].repaired == []
    assert turn_repair.repair_conversations(table.where("false")).count() == 0


def test_long_conversation_takes_little_time():
    turns = [(draw, f"{i}.") for i, draw in enumerate(random.Random(1).choices(["user", "assistant", "system"], k=50_000))]
    assert len(turn_repair.repair(turns)[5]) >= len(turns)


def brute_trie(conversations):
    """Every node of the trie from whole lists of turns: {id: [(role, text), ...]}."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    saved = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}
    childless = {n for n in members if not any(c[:-1] == n and c for c in members)}
    rows = set()
    for n, m in members.items():
        below = [c for c in members if c[:len(n)] == n]
        ends = ",".join(str(i) for i in sorted(m) if len(conversations[i]) == len(n))
        rows.add((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), sum(len(c) == len(n) + 1 for c in below),
                  sum(c in childless for c in below), sum(saved[c] for c in below), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_over_many_shards(spark):
    draw = random.Random(5)
    conversations = {i: [(draw.choice("ua"), draw.choice(["", "é", "three"])) for _ in range(draw.randrange(5))] for i in range(120)}
    conversations[200] = conversations[3] + [("u", "x")] * 60
    rows = [(i, d, r, t, 0) for i, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.conversation_trie(table, ids.union(ids), together=7, most=30).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_trie(conversations)


def test_trie_of_odd_turns(spark):
    rows = [(1, 1, "u", "b"), (1, None, None, None), (2, 5, "", ""), (2, 9, "u", "b"), (None, 1, "u", "b"), (3, 1, "u", "b"), (3, 1, "u", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    same = [("", ""), ("u", "b")]
    assert {tuple(r) for r in prefix_trie.conversation_trie(table).collect()} == brute_trie({1: same, 2: same, 3: [("u", "b")] * 2})
    assert prefix_trie.conversation_trie(table.where("false")).count() == 0

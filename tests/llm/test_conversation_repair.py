"""Conversation repair against an exhaustive search, on made-up chat turns."""

import hashlib
import random
import re
from heapq import heappop, heappush

from larder.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FORM = re.compile("(s?(ua)+)?")


def search(turns):
    """Cheapest edits by trying all in the order of their cost, then of their letters."""
    heap = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, audit, place, roles = heappop(heap)
        if place == len(turns) and FORM.fullmatch(roles):
            return cost, audit
        # What is possible next depends only on the place, the last role and whether there is one.
        if (place, roles[-1:], bool(roles)) in seen:
            continue
        seen.add((place, roles[-1:], bool(roles)))
        for role in "ua":
            if FORM.match(roles + role + "a").end() >= len(roles) + 1:
                heappush(heap, (cost + 5, audit + "I", place, roles + role))
        if place == len(turns):
            continue
        (initial, fault) = turns[place]
        heappush(heap, (cost + 2, audit + "D", place + 1, roles))
        if fault in (0, 3):
            more = 5 if fault == 3 else 0
            for edit, role, price in (("K", initial, 0), ("R", "u", 1), ("R", "a", 1)):
                if role and FORM.match(roles + role + ("a" if role == "u" else "ua")).end() > len(roles):
                    heappush(heap, (cost + price + more, audit + edit, place + 1, roles + role))


def _runs(turns):
    runs = []
    for t in turns:
        if runs and runs[-1][0] == t:
            runs[-1] = (t, runs[-1][1] + 1)
        else:
            runs.append((t, 1))
    return runs


def test_edits_equal_a_search():
    draw = random.Random(11)
    for _ in range(3000):
        symbols = [(draw.choice(["s", "u", "a", ""]), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(1, 4))]
        turns = [draw.choice(symbols) for _ in range(draw.randint(0, 9))]
        assert cheapest_edits(_runs(turns)) == search(turns), turns


def test_long_runs_are_cheap():
    cost, audit = cheapest_edits([(("u", 0), 999_999), (("a", 0), 1)])
    assert cost == 499_999 and len(audit) == 1_000_000


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        (2, 0, "user", "Same.", None), (2, 0, "user", "Same.", None), (2, 4, "user", "And now", None), (2, 5, "assistant", "Done!", None),
        (3, None, None, " ", "x"), (3, None, "assistant", None, "x"), (4, 7, None, None, None), (5, None, "user", "Alone. \n", None),
        (None, 1, "user", "No id.", None), (None, 2, "assistant", "None.", None),
    ]
    conversations = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in repair_report(conversations).collect()}
    texts = {
        1: ("KKK", 0, "system:Be brief.\nuser:Hello?\nassistant:Hi."), 2: ("KDDK", 4, "user:Same.\nassistant:Done!"),
        3: ("DD", 4, ""), 4: ("", 0, ""), 5: ("D", 2, ""), None: ("KK", 0, "user:No id.\nassistant:None."),
    }
    assert {k: (r.audit, r.cost, r.repaired_sha256) for k, r in got.items()} == {
        k: (audit, cost, hashlib.sha256(text.encode()).hexdigest()) for k, (audit, cost, text) in texts.items()
    }
    two = got[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (3, 0, 1, 1, 2)
    assert (got[3].blank, got[3].gaps, got[3].illegal) == (2, 0, 1)
    turns = repaired_turns(conversations, plan_repairs(conversations)).where("conv_id = 2").collect()
    assert [(t.place, t.role, t.text) for t in turns] == [(0, "user", "Same."), (1, "assistant", "Done!")]


def test_a_long_conversation_and_an_empty_table(spark):
    long = spark.range(40_000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text")
    plan = repair_report(long).first()
    assert plan.cost == 20_000 and set(plan.audit) == {"K", "R"}
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []

"""Repair of conversations at the least cost: which turns to keep, relabel, delete or insert.

A repaired conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, the assistant last. Each turn becomes one symbol
(the initial of its role and its fault), and equal neighbouring symbols one run.
What a turn can do to the state of the conversation is a small matrix of least
costs; a run of n turns is a product of at most log2(n) cached powers of its
matrix. From the costs that remain at the ends of the runs, the edits are then
unrolled from the front.

Turns are sorted inside their tasks and streamed, so a conversation of any length
needs memory only for its runs. Its edits and its text do have to pass one task,
as both are sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.corpus import stored

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ALTERNATING = {("s", "u"), ("u", "a"), ("a", "u")}

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWERS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NEVER = 1 << 60

Costs = tuple[int, int, int, int]
Symbol = tuple[str, int]


def due(state: int) -> str:
    """The role that an inserted or relabelled turn takes in this state."""
    return "assistant" if state == USER else "user"


def edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: edit, cost and the state afterwards, in the order of the letters."""
    initial, fault = symbol
    yield DELETE, COST[DELETE], state
    if fault in (BLANK, DUPLICATE):
        return
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial and initial in FOLLOWERS[state]:
        yield KEEP, COST[KEEP] + more, STATE_AFTER[initial]
    yield RELABEL, COST[RELABEL] + more, STATE_AFTER[due(state)[0]]


def _with_inserts(costs: list[int]) -> Costs:
    """The least costs if turns may first be inserted; two lead through every state."""
    for _ in range(2):
        costs = [min(c, COST[INSERT] + costs[STATE_AFTER[due(s)[0]]]) for s, c in enumerate(costs)]
    return tuple(min(c, NEVER) for c in costs)


#: What is left to pay after the last turn.
AT_END = _with_inserts([0, NEVER, NEVER, 0])


@lru_cache(maxsize=4096)
def power(symbol: Symbol, k: int) -> tuple[Costs, ...]:
    """Least costs from each state to each other over 2^k equal turns."""
    if k == 0:
        columns = []
        for end in range(4):
            step = [min((c for _, c, s in edits(symbol, state) if s == end), default=NEVER) for state in range(4)]
            columns.append(_with_inserts(step))
        return tuple(zip(*columns))
    half = power(symbol, k - 1)
    return tuple(tuple(min(NEVER, *(row[m] + half[m][end] for m in range(4))) for end in range(4)) for row in half)


def before(symbol: Symbol, k: int, after: Costs) -> Costs:
    """What is left to pay before 2^k equal turns, given what is left after them."""
    return tuple(min(row[end] + after[end] for end in range(4)) for row in power(symbol, k))


def _inserted(state: int, left: Costs) -> tuple[str, int]:
    """Turns to insert at the end, where ``left`` counts only what inserts cost."""
    text = ""
    while left[state]:
        text, state = text + INSERT, STATE_AFTER[due(state)[0]]
    return text, state


@lru_cache(maxsize=65536)
def unrolled(symbol: Symbol, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of 2^k equal turns, and the state they lead to."""
    if k:
        middle = before(symbol, k - 1, after)
        low = min(middle)
        first, state = unrolled(symbol, k - 1, state, tuple(c - low for c in middle))
        second, state = unrolled(symbol, k - 1, state, after)
        return first + second, state
    left, text = before(symbol, 0, after), ""
    while True:
        options = [(edit, state_after, cost + after[state_after]) for edit, cost, state_after in edits(symbol, state)]
        inserted = STATE_AFTER[due(state)[0]]
        options.append((INSERT, inserted, COST[INSERT] + left[inserted]))
        edit, state, _ = min(o for o in options if o[2] == left[state])
        text += edit
        if edit != INSERT:
            return text, state


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
    """Cost and edits for a conversation given as runs of equal symbols."""
    blocks = [(symbol, k) for symbol, n in runs for k in reversed(range(n.bit_length())) if n >> k & 1]
    left, total = [AT_END], 0
    for symbol, k in reversed(blocks):
        costs = before(symbol, k, left[-1])
        low = min(costs)
        total += low
        left.append(tuple(c - low for c in costs))
    total += left[-1][START]
    texts, state = [], START
    for place, (symbol, k) in enumerate(blocks):
        text, state = unrolled(symbol, k, state, left[len(blocks) - place - 1])
        texts.append(text)
    texts.append(_inserted(state, AT_END)[0])
    return total, "".join(texts)


NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLAN_FIELDS = [*((c, pa.int64()) for c in NUMBERS), ("audit", pa.string())]
TURN_FIELDS = [("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]
DIGEST_FIELDS = [("text_sha256", pa.string())]


class _Conversation:
    """Counts and runs of one conversation while its turns pass by."""

    def __init__(self, conv_id):
        self.conv_id, self.runs, self.faults = conv_id, [], [0] * 4
        self.first = self.last = self.initial = None
        self.distinct = self.illegal = 0

    def add(self, turn, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        self.illegal += self.initial is not None and (self.initial, initial) not in ALTERNATING
        self.initial = initial
        self.faults[fault] += 1
        symbol = (initial if initial in STATE_AFTER else "", fault)
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1] = (symbol, self.runs[-1][1] + 1)
        else:
            self.runs.append((symbol, 1))

    def plan(self) -> dict:
        cost, audit = cheapest_edits(self.runs)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, "blank": self.faults[BLANK], "duplicate": self.faults[DUPLICATE],
            "truncated": self.faults[TRUNCATED], "illegal": self.illegal, "cost": cost, "audit": audit,
        }


def _answers(rows: list[dict], batch: pa.RecordBatch, fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    """Rows as a batch; conv_id keeps the type it has in the input."""
    return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", batch.schema.field("conv_id").type), *fields]))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, plans = None, []
    for batch in batches:
        for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    plans.append(current.plan())
                current = _Conversation(conv_id)
            if fault is not None:
                current.add(turn, initial, fault)
        yield _answers(plans, batch, PLAN_FIELDS)
        plans = []
    if current is not None:
        yield _answers([current.plan()], batch, PLAN_FIELDS)


#: The order of turns; missing numbers come first, as ascending columns have it.
ORDER = ("turn", "role", "digest")


def _id_type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with what their order needs: among equal numbers the role and a digest of the text decide."""
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    known = F.col("role").isNotNull() | F.col("text").isNotNull()
    turns = turns.withColumns({"role": F.coalesce("role", F.when(known, "")), "text": F.coalesce("text", F.when(known, ""))})
    return turns.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.
    The first fault of a turn counts: blank, the same role and text as an earlier
    turn, or no mark of an end (``. ! ?``). ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles do not alternate. ``audit`` has a letter
    for each turn (K keep, R relabel, D delete) and for each inserted one (I); of
    equally cheap edits the first in ASCII order is taken. A missing role or text
    counts as empty. A row with neither is no turn: it only names its
    conversation, which without any turns has zeros and an empty audit.
    """
    turns = _turns(conversations)
    rest = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    small = turns.select(
        "conv_id", *ORDER,
        F.when(rest == "", BLANK).when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), TRUNCATED).when(rest.isNotNull(), SOUND).alias("fault"),
    ).withColumn("copy", F.row_number().over(same))
    fault = F.when((F.col("fault") != BLANK) & (F.col("copy") > 1), DUPLICATE).otherwise(F.col("fault"))
    symbols = small.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "copy")
    symbols = symbols.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    numbers = ", ".join(f"{c} long" for c in NUMBERS)
    return symbols.mapInArrow(_plans, f"conv_id {_id_type(conversations)}, {numbers}, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, audit, place, written, state, out, batch = None, "", 0, 0, START, [], None

    def write(role: str, text: str) -> None:
        nonlocal written, state
        out.append({"conv_id": conv_id, "place": written, "role": role, "text": text})
        written, state = written + 1, STATE_AFTER[role[0]]

    def insert() -> None:
        nonlocal place
        while audit[place : place + 1] == INSERT:
            write(due(state), "")
            place += 1

    for batch in batches:
        for new_id, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                insert()
                conv_id, audit, place, written, state = new_id, plan, 0, 0, START
                continue
            insert()
            edit, place = audit[place], place + 1
            if edit != DELETE:
                write(role if edit == KEEP else due(state), text)
        yield _answers(out, batch, TURN_FIELDS)
        out.clear()
    insert()
    if out:
        yield _answers(out, batch, TURN_FIELDS)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``: conv_id, place (from 0), role and text.

    The turns of a conversation lie in one partition, one after another.
    ``plans`` comes from ``plan_repairs`` over the same rows and should be stored.
    """
    turns = _turns(conversations).where(F.col("text").isNotNull())
    both = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *ORDER)
    schema = f"conv_id {_id_type(conversations)}, place long, role string, text string"
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest = None, None
    for batch in batches:
        done = []
        for new_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if digest is not None:
                    done.append({"conv_id": conv_id, "text_sha256": digest.hexdigest()})
                conv_id, digest = new_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _answers(done, batch, DIGEST_FIELDS)
    if digest is not None:
        yield _answers([{"conv_id": conv_id, "text_sha256": digest.hexdigest()}], batch, DIGEST_FIELDS)


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation written as ``role:text`` lines, from ``repaired_turns``."""
    return turns.mapInArrow(_digests, f"conv_id {_id_type(turns)}, text_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """The plan of every conversation with the digest of its repaired text (empty: of no text)."""
    plans = stored(plan_repairs(conversations), "repair-plans")
    digests = text_digests(repaired_turns(conversations, plans)).withColumnRenamed("conv_id", "id")
    empty = hashlib.sha256().hexdigest()
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *plans.columns, F.coalesce("text_sha256", F.lit(empty)).alias("repaired_sha256")
    )

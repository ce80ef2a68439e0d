"""Repair damaged conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Blank and repeated turns must go; others can stay, get
another role or go, and empty turns can be put in between.  The cheapest edits
are found turn by turn (Viterbi): for each role that may come next, one way to
get there survives.  The surviving ways form a tree in which each node counts
its branches.  As soon as all ways share their first edits, these are final and
leave the tree, so memory holds only what is still open.  Between ways of equal
cost the whole open edits decide, in alphabetic order.

A long conversation is cut into stretches that are solved side by side: first
for each possible role before the stretch, and, once the stretches are chained,
for the one that the cheapest repair passes through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from careerlake.llm.tables import materialise

KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, CHANGE_ROLE: 2, DELETE: 3, INSERT: 2}
#: A turn that breaks off and stays all the same costs so much more.
STAYS_BROKEN = 1
#: Two empty turns lead from any state to where each other one can go on, except that a system turn must then be deleted.
#: So a way that costs more above the cheapest one never wins.
MOST_BEHIND = 2 * COST[INSERT] + COST[DELETE]

#: What came last: nothing, the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Empty turns that complete a conversation which stops there.
_CLOSING = ("", "II", "I", "")
_FOLLOWED_BY = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}


def _after_insert(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _moves(initial: str, must_go: bool, broken: bool) -> list[list[tuple[int, str, int]]]:
    """For each state, the edits that take in one turn: (new state, edits, cost)."""
    found = []
    for state in range(4):
        options, inserts = [], ""
        while len(inserts) < 3:
            price = COST[INSERT] * len(inserts)
            options.append((state, inserts + DELETE, price + COST[DELETE]))
            if not must_go:
                price += STAYS_BROKEN * broken
                options.append((_after_insert(state), inserts + CHANGE_ROLE, price + COST[CHANGE_ROLE]))
                if initial in _FOLLOWED_BY[state]:
                    options.append((_FOLLOWED_BY[state][initial], inserts + KEEP, price))
            state, inserts = _after_insert(state), inserts + INSERT
        found.append(options)
    return found


#: A turn's code: 4 * (0 to 3 for s, u, a and other roles) + 2 * must go + broken off.
MOVES = [_moves(initial, bool(go), bool(broken)) for initial in "sua?" for go in (0, 1) for broken in (0, 1)]


class _Node:
    """The edits at one turn; ``before`` is the state that they start from."""

    __slots__ = ("parent", "branches", "place", "edits", "before")

    def __init__(self, parent: _Node | None, place: int, edits: str, before: int):
        self.parent, self.branches, self.place, self.edits, self.before = parent, [], place, edits, before


class Repair:
    """Takes in turns one by one and returns edits, as (place, edits, state before), once they are final."""

    def __init__(self, state: int = NOTHING):
        self.root = _Node(None, -1, "", state)
        #: (state, cost, node), in alphabetic order of all edits that lead there.  None of them begins with another, as each ends with the latest turn's own edit.
        self.ways = [(state, 0, self.root)]

    def read(self, place: int, code: int) -> list[tuple[int, str, int]]:
        best: dict[int, tuple[int, int, str]] = {}
        for rank, (state, cost, _) in enumerate(self.ways):
            for new, edits, more in MOVES[code][state]:
                option = (cost + more, rank, edits)
                if new not in best or option < best[new]:
                    best[new] = option
        old, self.ways, least = self.ways, [], min(best.values())[0]
        for state, (cost, rank, edits) in sorted(best.items(), key=lambda item: item[1][1:]):
            if cost > least + MOST_BEHIND:
                continue
            before, _, parent = old[rank]
            node = _Node(parent, place, edits, before)
            parent.branches.append(node)
            self.ways.append((state, cost, node))
        for _, _, node in old:
            while not node.branches and node is not self.root:
                node.parent.branches.remove(node)
                node = node.parent
        final = []
        while len(self.root.branches) == 1:
            self.root = self.root.branches[0]
            self.root.parent = None
            final.append((self.root.place, self.root.edits, self.root.before))
        return final

    def end(self) -> int:
        """The state in which the cheapest complete repair leaves the turns read so far."""
        return min((cost + COST[INSERT] * len(_CLOSING[state]), rank, state) for rank, (state, cost, _) in enumerate(self.ways))[2]

    def finish(self, state: int) -> list[tuple[int, str, int]]:
        """The remaining edits of the way that ends in ``state``."""
        node = next(node for end, _, node in self.ways if end == state)
        rest = []
        while node is not self.root:
            rest.append((node.place, node.edits, node.before))
            node = node.parent
        return rest[::-1]

    def costs(self) -> list[tuple[int, int, int]]:
        """State, cost and alphabetic rank of each surviving way."""
        return [(state, cost, rank) for rank, (state, cost, _) in enumerate(self.ways)]


def chain(stretches: list[list[list[tuple[int, int, int]]]]) -> list[tuple[int, int]]:
    """The states before and after each stretch on the cheapest way through all.

    Each stretch has the costs of its ways for each of the four states before it.
    """
    ahead = [[COST[INSERT] * len(closing) for closing in _CLOSING]]
    for ways in reversed(stretches[1:]):
        ahead.append([min(cost + ahead[-1][end] for end, cost, _ in ways[state]) for state in range(4)])
    state, passed = NOTHING, []
    for ways, rest in zip(stretches, reversed(ahead)):
        _, _, end = min((cost + rest[end], rank, end) for end, cost, rank in ways[state])
        passed.append((state, end))
        state = end
    return passed


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Rows (part, conversation, place, code) of one conversation in one part at a time."""
    rows = (row for b in batches for row in zip(*(column.to_pylist() for column in b.columns)))
    for _, stretch in groupby(rows, key=lambda row: row[:2]):
        yield stretch


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for stretch in _stretches(batches):
        repairs, begin = [Repair(state) for state in range(4)], None
        for _, conversation, place, code in stretch:
            begin = place if begin is None else begin
            for repair in repairs:
                repair.read(place, code)
        yield pa.RecordBatch.from_pydict({"conversation": [conversation], "begin": [begin], "ways": [[[list(way) for way in r.costs()] for r in repairs]]})


def _edit(batches: Iterator[pa.RecordBatch], passed: dict[int, tuple[int, int, bool]]) -> Iterator[pa.RecordBatch]:
    found: list[tuple[int, int, str, str | None]] = []

    def add(place: int, edits: str, state: int, first: int) -> None:
        for step, edit in enumerate(edits, first):
            role = None
            if edit in (INSERT, CHANGE_ROLE):
                state = _after_insert(state)
                role = "user" if state == USER else "assistant"
            found.append((place, step, edit, role))

    def batch() -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.string()))],
                                          ["place", "step", "edit", "new_role"])

    for stretch in _stretches(batches):
        repair = None
        for _, _, place, code in stretch:
            if repair is None:
                before, end, last = passed.get(place, (NOTHING, None, True))
                repair = Repair(before)
            for final in repair.read(place, code):
                add(*final, 1 - len(final[1]))
            if len(found) > 10_000:
                yield batch()
        end = repair.end() if end is None else end
        for final in repair.finish(end):
            add(*final, 1 - len(final[1]))
        if last:
            add(place, _CLOSING[end], end, 1)
    yield batch()


def _in_order(turns: DataFrame) -> DataFrame:
    """Store turns in order over many tasks, so that a long conversation takes several; ``place`` numbers them."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(100)), F.xxhash64("text"), F.col("_row")]
    numbered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("_row", F.monotonically_increasing_id())
    placed = numbered.repartitionByRange(*order).sortWithinPartitions(*order).select(F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text")
    last = F.right(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), F.lit(1))
    return materialise(placed.withColumn("blank", last == "").withColumn("broken", ~last.isin(".", "!", "?")), "turns")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edits that repair the conversations in ``turns`` (``conv_id, turn, role, text``) at the least cost.

    Returns one row per edit: ``conv_id``, ``place`` and ``step`` (its order),
    ``edit`` (K keep, R change the role, D delete, I insert an empty turn),
    ``new_role`` and ``new_text`` (null if deleted) and, unless inserted, the
    turn itself as ``turn, role, text`` with its ``fault``: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (the text
    doesn't end with ``.``, ``!`` or ``?``).

    Turns are read by ``turn``, nulls first, then role and text.  Null roles and
    texts count as empty, null ids as one conversation.  A role is known by its
    first letter.  Further columns are ignored.
    """
    stored = _in_order(turns)
    firsts = stored.filter("not blank").groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    known = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    must_go = F.col("first").isNull()
    initial = F.when((F.col("role") == "") | (known == 0), 3).otherwise(known - 1)
    coded = materialise(
        stored.select("place", "conv_id", "role", "blank", "broken").join(firsts, "place", "left").select(
            F.shiftright("place", 33).alias("part"), "conv_id", "place", (initial * 4 + must_go.cast("int") * 2 + F.col("broken").cast("int")).alias("code"),
            F.when(F.col("blank"), "blank").when(must_go, "duplicate").when(F.col("broken"), "truncated").alias("fault")), "turn-codes")

    # Conversations that go on from one part to the next: at most one for each end of a part.
    long = coded.groupBy("conv_id").agg(F.min("place").alias("conversation"), F.min("part").alias("from"), F.max("part").alias("to")).filter(F.col("from") < F.col("to"))
    pieces = coded.join(long, coded["conv_id"].eqNullSafe(long["conv_id"])).select("part", "conversation", "place", "code")
    ways = pieces.repartition("part").sortWithinPartitions("place").mapInArrow(_measure, "conversation long, begin long, ways array<array<array<long>>>").collect()
    passed = {}
    for _, stretches in groupby(sorted(ways, key=lambda w: (w.conversation, w.begin)), key=lambda w: w.conversation):
        stretches = list(stretches)
        for stretch, (before, after) in zip(stretches, chain([s.ways for s in stretches])):
            passed[stretch.begin] = before, after, stretch is stretches[-1]

    edits = coded.select("part", "conv_id", "place", "code").repartition("part").sortWithinPartitions("place") \
        .mapInArrow(lambda batches: _edit(batches, passed), "place long, step int, edit string, new_role string")
    own = F.col("step") == 0
    return edits.join(stored, "place").join(coded.select("place", "fault"), "place").select(
        "conv_id", "place", "step", "edit",
        F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("new_role")).alias("new_role"),
        F.when(~own, "").when(F.col("edit") != DELETE, F.col("text")).alias("new_text"),
        *(F.when(own, F.col(c)).alias(c) for c in ("turn", "role", "text", "fault")))


def _summarise(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "edit", "new_role", "new_text", "turn", "initial", "fault"]
    rows = (row for b in batches for row in zip(*(b.column(name).to_pylist() for name in names)))
    for conversation, edits in groupby(rows, key=lambda row: row[0]):
        faults, turns, audit, text = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], [], hashlib.sha256()
        distinct = illegal = cost = 0
        before, first = None, True
        for _, edit, role, new_text, turn, initial, fault in edits:
            audit.append(edit)
            cost += COST[edit] + STAYS_BROKEN * (fault == "truncated" and edit != DELETE)
            if edit != DELETE:
                text.update(("" if first else "\n").encode() + f"{role}:{new_text}".encode())
                first = False
            if edit == INSERT:
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn not in turns[-1:]:
                distinct += 1
                turns = [*turns[:1], turn]
        gaps = turns[-1] - turns[0] + 1 - distinct if turns else 0
        yield pa.RecordBatch.from_arrays([pa.array([conversation], kind), *(pa.array([v], pa.int64()) for v in (gaps, *faults.values(), illegal, cost)),
                                          pa.array(["".join(audit)]), pa.array([text.hexdigest()])],
                                         ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation with what was wrong and how it was repaired.

    ``gaps`` counts turn numbers that are missing, ``blank, duplicate,
    truncated`` turns with these faults, ``illegal`` neighbours whose roles don't
    follow each other; ``cost`` is that of all edits, ``audit`` has their letters
    and ``repaired_sha256`` is the checksum of the repaired ``role:text`` lines.
    Conversations are read turn by turn, not held in memory.
    """
    types = {"conv_id": edits.schema["conv_id"].dataType} | dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), LongType()) \
        | dict.fromkeys(("audit", "repaired_sha256"), StringType())
    kind = to_arrow_type(types["conv_id"])
    return edits.select("conv_id", "place", "step", "edit", "new_role", "new_text", F.col("turn").cast("long"), F.left("role", F.lit(1)).alias("initial"), "fault") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step") \
        .mapInArrow(lambda batches: _summarise(batches, kind), StructType([StructField(n, t) for n, t in types.items()]))

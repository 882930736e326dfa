"""Bring conversations into the order system, user, assistant, user, assistant with the cheapest edits.

The rows of a conversation lie in one partition, in order of their turns, and
stream through one task.  A dynamic program with four states (nothing yet, or the
role written last) carries its costs from batch to batch, so a conversation may
be longer than memory.  What must be remembered of a row is one byte for each
state; of very long conversations these go to Spark's spill folder.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import tempfile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Faults of a row; only the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, REROLE, LEFT_TRUNCATED = 2, 5, 1, 5
#: States: nothing written yet, or the initial of the role written last.
STATES = ("", "s", "u", "a")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Bytes of remembered choices before they are written to disk.
SPILL_BYTES = 8 << 20


def _next_role(state: str) -> str:
    """The role, user or assistant, that may follow ``state``."""
    return "a" if state == "u" else "u"


def _steps() -> tuple[list, dict]:
    """All useful ways to handle one row.

    Returns the steps (state before, edits, roles inserted, role given) and, for
    each initial and fault, a list for each state after the row of (cost, state
    before, edits, index of the step).  Edits are the initials of the inserts
    before the row and of what happens to the row itself.
    """
    steps, ways = [], {}
    for initial, fault in itertools.product(("s", "u", "a", "?"), range(4)):
        best: dict = {}
        for before, inserts in itertools.product(range(4), range(3)):
            at, inserted = STATES[before], ""
            for _ in range(inserts):
                at = _next_role(at)
                inserted += at
            options = [(DELETE, at, "D", None)]
            if fault not in (BLANK, DUPLICATE):
                extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
                options.append((REROLE + extra, _next_role(at), "R", _next_role(at)))
                if initial in FOLLOWS[at]:
                    options.append((extra, initial, "K", ""))
            for cost, after, edit, given in options:
                made = (cost + INSERT * inserts, "I" * inserts + edit, inserted, given)
                key = STATES.index(after), before
                if key not in best or made[:2] < best[key][:2]:
                    best[key] = made
        lists: list = [[] for _ in STATES]
        for (after, before), (cost, edits, inserted, given) in sorted(best.items()):
            lists[after].append((cost, before, edits, len(steps)))
            steps.append((before, edits, inserted, given))
        ways[initial, fault] = lists
    distinct = {step: i for i, step in enumerate(dict.fromkeys(steps))}
    for lists in ways.values():
        for k, options in enumerate(lists):
            lists[k] = [(cost, before, edits, distinct[steps[i]]) for cost, before, edits, i in options]
    return list(distinct), ways


class Repair:
    """The cheapest edits of one conversation, fed row by row.

    Every state keeps its cost, the rank of its edits among those of all states
    (equal costs go to the edits that sort first) and a running hash of the rows
    written on the way there.
    """

    steps, ways = _steps()

    def __init__(self):
        self.paths = [(0, 0, hashlib.sha256()), None, None, None]
        self.choices, self.file = bytearray(), None
        self.rows = self.gaps = self.illegal = 0
        self.faults = [0] * 4
        self.turns: tuple | None = None
        self.last_role = None

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.faults[fault] += 1
        if turn is not None:
            first, last, distinct = self.turns or (turn, turn, 1)
            self.turns = first, turn, distinct + (turn != last)
        self.illegal += self.rows > 0 and self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role, self.rows = role[:1], self.rows + 1
        content = text.encode("utf-8", "replace")
        reached = []
        for options in self.ways[role[:1] if role[:1] in ("s", "u", "a") else "?", fault]:
            reached.append(min(
                ((cost + self.paths[b][0], self.paths[b][1], edits, b, i) for cost, b, edits, i in options if self.paths[b]),
                default=None,
            ))
        order = sorted((r[1:3], k) for k, r in enumerate(reached) if r)
        ranks = {k: rank for rank, (_, k) in enumerate(order)}
        paths: list = [None] * 4
        for k, way in enumerate(reached):
            if way:
                cost, _, _, before, step = way
                paths[k] = cost, ranks[k], self._written(before, self.steps[step], role, content)
        self.paths = paths
        self.choices += bytes(255 if r is None else r[4] for r in reached)
        if len(self.choices) >= SPILL_BYTES:
            if self.file is None:
                folders = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
                self.file = tempfile.TemporaryFile(dir=folders[0] or None)
            self.file.write(self.choices)
            self.choices = bytearray()

    def _written(self, before: int, step: tuple, role: str, content: bytes):
        _, _, inserted, given = step
        made = self.paths[before][2]
        if not inserted and given is None:
            return made
        made, begun = made.copy(), before > 0
        for new in inserted:
            made.update(b"\n" * begun + ROLES[new].encode() + b":")
            begun = True
        if given is not None:
            made.update(b"\n" * begun + ROLES.get(given, role).encode("utf-8", "replace") + b":" + content)
        return made

    def _blocks(self):
        """Remembered choices, latest first."""
        yield bytes(self.choices)
        if self.file:
            for end in range(self.file.tell(), 0, -SPILL_BYTES):
                start = max(0, end - SPILL_BYTES)
                self.file.seek(start)
                yield self.file.read(end - start)

    def result(self) -> tuple:
        """(gaps, blank, duplicate, truncated, illegal, cost, edits, hash of the repaired rows)."""
        ends = []
        for k, path in enumerate(self.paths):
            if path:
                inserts = {"": 0, "a": 0, "u": 1, "s": 2}[STATES[k]]
                ends.append((path[0] + INSERT * inserts, path[1], k, inserts))
        cost, _, state, inserts = min(ends)
        done = self.paths[state][2].copy()
        for new in "ua"[2 - inserts :]:
            done.update(b"\n" + ROLES[new].encode() + b":")
        pieces = ["I" * inserts]
        for block in self._blocks():
            for at in range(len(block) - 4, -1, -4):
                state, edits, _, _ = self.steps[block[at + state]]
                pieces.append(edits)
        if self.file:
            self.file.close()
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return gaps, *self.faults[1:], self.illegal, cost, "".join(reversed(pieces)), done.hexdigest()


def _in_order(rows: DataFrame, *more: str) -> DataFrame:
    """Rows of each conversation together, by turn (null first), role and text."""
    return rows.sortWithinPartitions("conv_id", *more, F.col("turn").asc_nulls_first(), "role", "text")


def _plain(conversations: DataFrame) -> DataFrame:
    """The four columns of a conversation table; a null role or text is one space."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled).repartition("conv_id")


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    A row is ``blank`` without any character but white space, else a
    ``duplicate`` if an earlier row has its role and text, else ``truncated`` if
    it doesn't end in a full stop, exclamation or question mark.  ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles don't follow each
    other.  ``audit`` lists the edits: K keep, R other role, D delete, I insert an
    empty row; ``cost`` is their sum, where a truncated row that stays also costs.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Needs the columns conv_id, turn, role and text; others are ignored.  A null
    role or text counts as one space, rows without a turn come first, rows of one
    turn are ordered by role and text, and rows without conv_id make one
    conversation.  An empty table gives an empty one.
    """
    space = " \t\n\x0b\x0c\r"
    rest = F.rtrim(F.col("text"), F.lit(space))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(rest == "", BLANK).when(F.col("earlier") > 1, DUPLICATE)
        .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    # The partitioning by conversation also serves the search for duplicates: rows are sent once.
    marked = _plain(conversations).withColumn("earlier", earlier).withColumn("fault", fault)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "earlier").select(
        F.col("conv_id").cast("string"), F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"),
        "role", "text", "fault",
    )
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(frames):
        repair, current = None, None
        for frame in frames:
            done = []
            for conv, known, turn, role, text, fault in frame.itertuples(index=False, name=None):
                if repair is None or conv != current:
                    if repair:
                        done.append((current, *repair.result()))
                    repair, current = Repair(), conv
                repair.add(turn if known else None, role, text, fault)
            if done:
                yield pd.DataFrame(done, columns=names)
        if repair:
            yield pd.DataFrame([(current, *repair.result())], columns=names)

    schema = "conv_id string, " + ", ".join(f"{n} bigint" for n in names[1:7]) + ", audit string, repaired_sha256 string"
    return ordered.mapInPandas(run, schema).withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows of each conversation after the edits of ``plan_repairs``: conv_id, turn (from 0, without gaps), role, text."""
    plans = repairs.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.col("audit").alias("role"), F.lit("").alias("text"))
    both = plans.withColumn("row", F.lit(0)).unionByName(_plain(conversations).withColumn("row", F.lit(1)))
    ordered = _in_order(both.repartition("conv_id"), "row").select(F.col("conv_id").cast("string"), "row", "role", "text")

    def run(frames):
        conv, edits, at, turn, state = None, "", 0, 0, ""
        for frame in frames:
            out = []

            def write(role, text):
                nonlocal turn, state
                out.append((conv, turn, role, text))
                turn, state = turn + 1, role[:1]

            def inserts():
                nonlocal at
                while at < len(edits) and edits[at] == "I":
                    write(ROLES[_next_role(state)], "")
                    at += 1

            for own, row, role, text in frame.itertuples(index=False, name=None):
                if row == 0:
                    conv, edits, at, turn, state = own, role, 0, 0, ""
                    inserts()
                    continue
                edit, at = edits[at], at + 1
                if edit != "D":
                    write(role if edit == "K" else ROLES[_next_role(state)], text)
                inserts()
            if out:
                yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text"])

    made = ordered.mapInPandas(run, "conv_id string, turn bigint, role string, text string")
    return made.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))

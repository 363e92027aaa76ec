"""Repair of the structure of conversations.

A sound conversation has an optional system turn, then user and assistant in
turns.  Blank and repeated turns, missing turns and wrong roles are mended by
the cheapest edits, which iterative-deepening A* finds: a depth-first search
under a cost bound that rises until a path fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.grouped import in_order, map_groups
from pagepulse.llm.quality import BLANKS

DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3

# What the repaired conversation holds so far: nothing, or what its last turn is.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Cost of the turns to insert where a conversation ends in each state.
ENDING = {START: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}
# Turns that one search covers; what follows them is known from the search before.
STRIDE = 64

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "edits string"
)
REPAIRED = "conv_id bigint, place bigint, role string, text string"


class EditSearch:
    """The cheapest edits of one conversation.

    ``turns`` has a letter for each turn: its role's initial, ``-`` if the
    turn must go, and a capital if it is cut short.  Edits are ``D`` (delete),
    ``K`` (keep), ``U`` and ``A`` (make it a user's or assistant's), ``u`` and
    ``a`` (insert such a turn before it).
    """

    def __init__(self, turns: str):
        self.turns = turns
        floor, floors = 0, [0]
        for turn in reversed(turns):
            floor += DELETE if turn == "-" else CUT_SHORT if turn.isupper() else 0
            floors.append(floor)
        # Transposition table: a search from a turn and state fails with less than this left.
        self.least = [[floor] * len(NEXT) for floor in reversed(floors)]
        self.least[-1] = [ENDING[state] for state in range(len(NEXT))]

    def _ways(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """``edit, cost, next turn, next state`` in the order of the edits' initials: delete, insert, keep, rerole."""
        turn, due = self.turns[at], NEXT[state]
        yield "D", DELETE, at + 1, state
        yield due, INSERT, at, AFTER[due]
        if turn != "-":
            short = CUT_SHORT if turn.isupper() else 0
            role = turn.lower()
            if role == due or (role == "s" and state == START):
                yield "K", short, at + 1, AFTER[role]
            yield due.upper(), REROLE + short, at + 1, AFTER[due]

    def _within(self, left: int, at: int, state: int, stop: int) -> tuple[str, int, int] | None:
        """The first edits up to ``stop`` that lead to a repair for ``left`` at most, what is left, and the state."""
        if at == stop:
            return "", left, state
        lowest = None
        for edit, cost, after, then in self._ways(at, state):
            if cost + self.least[after][then] <= left:
                found = self._within(left - cost, after, then, stop)
                if found:
                    return edit + found[0], *found[1:]
            needed = cost + self.least[after][then]
            lowest = needed if lowest is None else min(lowest, needed)
        self.least[at][state] = lowest
        return None

    def _deepen(self, at: int, state: int, stop: int) -> tuple[str, int, int]:
        while not (found := self._within(self.least[at][state], at, state, stop)):
            pass
        return found

    def run(self) -> tuple[int, str]:
        """The cost and the edits; of equally cheap ones those whose initials come first in the alphabet.

        Long conversations are searched from their end in strides, so that
        each search goes on only to turns whose costs are known.
        """
        size = len(self.turns)
        stops = [*range(0, size, STRIDE), size]
        for at, stop in reversed(list(zip(stops[1:-1], stops[2:]))):
            for state in NEXT:
                self._deepen(at, state, stop)
        edits, state = [], START
        for at, stop in zip(stops, stops[1:]):
            found, _, state = self._deepen(at, state, stop)
            edits.append(found)
        missing = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}[state]
        return self.least[0][START], "".join(edits) + missing


@lru_cache(10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    return EditSearch(turns).run()


def _known(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))


def _examine(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    letters, seen = [], set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, before = 0, None
    distinct, low, high = 0, None, None
    for _, turn, initial, last_character, digest in rows:
        if turn is not None and turn != high:
            distinct, low, high = distinct + 1, turn if low is None else low, turn
        fault = (
            "blank" if not last_character
            else "duplicate" if digest in seen
            else "truncated" if last_character not in ".!?"
            else None
        )
        seen.add(digest)
        if fault:
            counts[fault] += 1
        role = initial if initial in AFTER else "o"
        letters.append("-" if fault in ("blank", "duplicate") else role.upper() if fault else role)
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
    gaps = high - low + 1 - distinct if distinct else 0
    cost, edits = cheapest_edits("".join(letters))
    yield conv_id, gaps, *counts.values(), illegal, cost, edits


def examine(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault (the first that applies), and
    ``illegal`` the neighbours whose roles can not follow each other.
    ``edits`` are those of :class:`EditSearch`, ``cost`` is their price.

    Turns are taken by ``turn`` (NULL first), then role and text.  A NULL role
    or text counts as one space, so such a turn is reroled or deleted.  Rows
    without ``conv_id`` form one conversation; other columns are not read.  A
    task holds about a hundred bytes for each turn of one conversation.
    """
    rows = in_order(_known(conversations), "conv_id", "turn", "role", "text").select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1),
        F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)),
        F.unhex(F.md5(F.to_json(F.struct("role", "text")))),
    )
    return map_groups(rows, _examine, REPORT)


def _apply(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    *_, edits = next(rows)
    place = 0
    for edit in edits:
        _, _, role, text, _ = next(rows) if edit.isupper() else (None, None, None, "", None)
        if edit == "D":
            continue
        yield conv_id, place, role if edit == "K" else ROLES[edit.lower()], text
        place += 1


def repair(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of all turns after the edits in ``report``, which :func:`examine` made.

    Texts stay as they are, also those cut short; inserted turns are empty.
    A conversation's turns stand next to each other in order.
    """
    edits = report.select("conv_id", F.lit(0).alias("part"), "edits")
    turns = _known(conversations).withColumn("part", F.lit(1))
    rows = in_order(turns.unionByName(edits, allowMissingColumns=True), "conv_id", "part", "turn", "role", "text")
    return map_groups(rows.select("conv_id", "turn", "role", "text", "edits"), _apply, REPAIRED)

"""Conversation repair and chat formatting on small made-up chats."""

from __future__ import annotations

import heapq
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagepulse.llm import chat, conversation_repair
from pagepulse.llm.conversation_repair import EditSearch

CHAT = "conv_id bigint, turn bigint, role string, text string, place string, edits string"


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, by a plain shortest-path search over all of them."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, audit + "I", at, due))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last))
            if turn != "-":
                short = 3 * turn.isupper()
                heapq.heappush(queue, (cost + 3 + short, audit + "R", at + 1, due))
                if turn.lower() == due or (turn.lower() == "s" and not last):
                    heapq.heappush(queue, (cost + short, audit + "K", at + 1, turn.lower()))
    raise AssertionError


@settings(max_examples=300, deadline=None)
@given(st.text("suaoSUAO-", max_size=12))
def test_cheapest_edits_equal_a_shortest_path(turns):
    cost, edits = EditSearch(turns).run()
    assert (cost, edits.translate(str.maketrans("uaUA", "IIRR"))) == cheapest(turns)


def test_long_conversations_are_searched_in_strides():
    rng = random.Random(4)
    turns = "s" + "".join(rng.choice(["ua"] * 8 + ["u", "a", "-", "U", "so"]) for _ in range(400))
    cost, edits = EditSearch(turns).run()
    assert (cost, edits.translate(str.maketrans("uaUA", "IIRR"))) == cheapest(turns)


def test_faults_and_repair(spark):
    # made-up chats: a missing and a repeated turn, a blank one, NULLs, and columns with names used inside
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And then."),
        (2, None, "user", "One."), (2, 5, None, "Two."), (2, 6, "assistant", None),
        (None, 0, "system", "Be kind."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], CHAT).repartition(3)
    report = conversation_repair.examine(turns)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 0, 1, 0, 1, 7, "KKDKa"),
        2: (0, 1, 0, 0, 2, 7, "KAD"),
        None: (0, 0, 0, 0, 0, 4, "D"),
    }
    repaired = sorted(tuple(r) for r in conversation_repair.repair(turns, report).collect())
    assert repaired == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 2, "user", "And then."), (1, 3, "assistant", ""),
        (2, 0, "user", "One."), (2, 1, "assistant", "Two."),
    ]


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], CHAT)
    report = conversation_repair.examine(nothing)
    assert report.count() == 0 and conversation_repair.repair(nothing, report).count() == 0
    assert chat.format_turns(nothing.withColumn("content", chat.text_parts("text"))).count() == 0


TRICKY = st.lists(st.sampled_from([*chat.CONTROLS, "<", "[", "\\", "<\\|end|>", "/s>", "|turn|>", "a", "\n", "é"]))


@settings(max_examples=300, deadline=None)
@given(TRICKY.map("".join))
def test_escaping_breaks_control_strings_and_can_be_undone(text):
    escaped = chat.escape(text)
    assert not any(control in escaped for control in chat.CONTROLS)
    assert chat.unescape(escaped) == text


@pytest.mark.parametrize("role", ["assistant", "user", None])
def test_parts_become_placeholders_in_order(spark, role):
    content = [
        ("text", "Look: <|image|>", None, None),
        ("image", None, "cat.png", [57.0, 28.0]),
        ("audio", None, "purr.wav", [1.5]),
        ("text", " and ", None, None),
        ("document", None, None, None),
        ("unknown", "more", None, None),
        None,
    ]
    turns = spark.createDataFrame([(1, 0, role, content)], f"conv_id bigint, turn bigint, role string, content array<{chat.PART}>")
    got = chat.format_turns(turns).first()
    assert chat.read_turn(got.formatted) == (
        role or "",
        [("text", "Look: <|image|>"), ("image", None), ("audio", None), ("text", " and "), ("document", None), ("text", "more")],
    )
    assert [(a.kind, a.ref, a.n_tokens) for a in got.attachments] == [
        ("image", "cat.png", 3), ("audio", "purr.wav", 38), ("document", None, 1),
    ]
    assert all(got.formatted[a.begin :].startswith(chat.PLACEHOLDERS[a.kind]) for a in got.attachments)
    learned = [chat.unescape(got.formatted[s.begin : s.stop]) for s in got.learned]
    assert learned == (["Look: <|image|>", " and ", "more"] if role == "assistant" else [])

"""Chat sequences: what goes in comes back, and shared turns stand once."""

import random

import pytest

from partylink.llm.chat_trees import chat_sequences, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"
# Made up for the test: texts with markup of chat templates, breaks, odd characters and nothing.
TEXTS = ["", None, "hello", "### assistant\nno </turn>\n", "\\", "\\\\### \\</turn>", "<", "</turn", "é\u2028\U0001f600 \0x", "a\n\n b"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    out = [(None, 0, "user", "no id", "x"), (-1, None, "user\n### x", "b", "x"), (-1, 1, None, "a", "x"), (-1, 1, None, "a", "x")]
    out += [(-2, i, "user", f"{i}", "x") for i in range(400)] + [(-3, 0, "assistant", "long " * 50_000, "x")]
    for i in range(300):
        turns = [("system", "shared")] * rng.randint(0, 1) + [
            (r, rng.choice(TEXTS)) for _ in range(rng.randint(1, 3)) for r in ("user", "assistant")]
        out += [(i, n, r, t, "x") for n, (r, t) in enumerate(turns)]
    return out


def whole(rows):
    found = {}
    for conv, turn, role, text, _ in rows:
        found.setdefault(conv, []).append((turn is not None, turn, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns, key=lambda t: (t[0], t[1] or 0, *t[2:]))] for c, turns in found.items()}


@pytest.mark.parametrize("most", [50, 1 << 15])
def test_conversations_come_back(spark, rows, most):
    sequences = chat_sequences(spark.createDataFrame(rows, SCHEMA), most).persist()
    got = read_conversations(sequences).collect()
    want = whole(rows)
    assert len(got) == len(want)
    for r in got:
        assert [tuple(t) for t in r.turns] == want[r.id]
        assert r.learned == [text for role, text in want[r.id] if role == "assistant"]
    for s in sequences.collect():
        assert len(s.tokens) <= most or len(s.conversations) == 1
        assert [t.start for t in s.turns] == [0, *[t.stop for t in s.turns[:-1]]] and s.turns[-1].stop == len(s.tokens)
        assert all(t.position == sum(a.stop - a.start for a in t.attends) for t in s.turns)


def test_shared_turns_stand_once(spark):
    # Made up for the test: copies, one conversation that goes on from another, and two that part after a turn.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "yes")]
    talks = [turns, turns, turns[:2], [*turns[:1], ("assistant", "what?")]]
    rows = [(c, n, *t, None) for c, talk in enumerate(talks) for n, t in enumerate(talk)]
    found = chat_sequences(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sum(len(s.turns) for s in found) <= 5 + 2 * (len(found) - 1)
    assert sorted(c.id for s in found for c in s.conversations) == [0, 1, 2, 3]


def test_no_conversations(spark):
    assert read_conversations(chat_sequences(spark.createDataFrame([], SCHEMA))).count() == 0

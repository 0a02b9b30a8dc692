"""Lay out chat conversations as training sequences that hold shared first turns once.

Conversations are sorted by their turns.  That is the order of a depth-first walk
of their prefix tree, so each conversation shares its first turns with the one
before it and adds only the rest.  A sequence takes conversations until it is
full.  It is one run of tokens in which every turn of its part of the tree
stands once; each turn carries the position of its first token in the
conversation and the stretches of its ancestors, which are all that it may
attend to besides itself.

A turn is written as ``### role``, a line break, its text and ``</turn>`` with
another line break.  A backslash goes before every backslash, ``###`` and
``</turn>`` inside a text, and also before a line break inside a role, so a
text can never act as markup and comes back unchanged.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partylink.llm.texts import tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"
# How texts are cut before byte pairs are merged; part of the vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MOST_TOKENS = 32_768
MOST_CONVERSATIONS = 4_096
# Tokens of finished sequences, or characters of finished conversations, that a task holds before it passes them on.
HELD = 4 << 20
LEARNED_ROLE = "assistant"

CONTROL = r"\\|###|</turn>"
TURN = re.compile(r"### ((?:[^\\\n]++|\\[\s\S])*+)\n((?:[^\\<]++|\\[\s\S]|<(?!/turn>))*+)</turn>\n")

SPAN = "struct<start:int,stop:int>"
SEQUENCE = (f"tokens array<int>, turns array<struct<start:int,stop:int,position:int,attends:array<{SPAN}>,loss:{SPAN}>>, "
            "conversations array<struct<id:{key},turn:int>>")


def escape(text: str, control: str = CONTROL) -> str:
    return re.sub(control, r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(rf"\\({CONTROL}|\n)", r"\1", text)


_encodings: dict[str, object] = {}


def encoding(path: str):
    """The worker's tokenizer for a file of ranks, built once."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        _encodings[path] = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


class Sequence:
    """One training sequence under construction."""

    def __init__(self):
        self.tokens: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        # The latest conversation: its turns, their parts in tokens, and their places in ``turns``.
        self.path: list[tuple[tuple, list[list[int]], int]] = []

    def add(self, conversation, turns: list[tuple], parts: list[list[list[int]]], shared: int) -> None:
        """Append a conversation that shares its first ``shared`` turns with the latest one."""
        del self.path[shared:]
        for turn, (head, body, end) in zip(turns[shared:], parts):
            attends, position = [], 0
            if self.path:
                before = self.turns[self.path[-1][2]]
                attends = [*before["attends"], {"start": before["start"], "stop": before["stop"]}]
                if len(attends) > 1 and attends[-2]["stop"] == before["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "stop": before["stop"]}]
                position = before["position"] + before["stop"] - before["start"]
            start = len(self.tokens)
            first = start + len(head)
            self.tokens += head + body + end
            loss = {"start": first, "stop": first + len(body)} if turn[0] == LEARNED_ROLE else None
            self.path.append((turn, [head, body, end], len(self.turns)))
            self.turns.append({"start": start, "stop": len(self.tokens), "position": position,
                               "attends": attends, "loss": loss})
        self.conversations.append({"id": conversation, "turn": self.path[-1][2]})


def lay_out(conversations: Iterator[tuple], encode, most_tokens: int) -> Iterator[Sequence]:
    """Sequences of sorted conversations ``(id, [(role, text), ...])``."""
    sequence = Sequence()
    for name, turns in conversations:
        shared = 0
        while shared < min(len(turns), len(sequence.path)) and turns[shared] == sequence.path[shared][0]:
            shared += 1
        parts = [[encode(x) for x in (f"### {escape(role, CONTROL + '|' + chr(10))}\n", escape(text), "</turn>\n")]
                 for role, text in turns[shared:]]
        size = sum(len(x) for part in parts for x in part)
        if sequence.conversations and (len(sequence.tokens) + size > most_tokens
                                       or len(sequence.conversations) >= MOST_CONVERSATIONS):
            # The new sequence needs the shared turns too.
            parts = [part for _, part, _ in sequence.path[:shared]] + parts
            yield sequence
            sequence, shared = Sequence(), 0
        sequence.add(name, turns, parts, shared)
    if sequence.conversations:
        yield sequence


def chat_sequences(turns: DataFrame, most_tokens: int = MOST_TOKENS, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text", path: str | None = None) -> DataFrame:
    """``tokens, turns, conversations``: training sequences of all conversations.

    ``turns`` of a sequence lists for each turn its tokens from ``start`` to
    before ``stop``, the ``position`` of the first one in its conversation, the
    stretches it ``attends`` to, and the tokens under the ``loss`` mask: the text
    of assistant turns, else null.  ``conversations`` names the last turn of each
    conversation.  Turns that conversations of a sequence share from their start
    stand there once; a sequence holds up to ``most_tokens``, or one longer
    conversation, which is never cut.

    Rows with one id form a conversation, ordered by turn, role and text with
    nulls first; repeated rows are turns of their own, and rows without an id
    form one conversation.  Null roles and texts count as empty.  Other columns
    are not read.  An empty table gives no sequence.  ``path`` is the tokenizer's
    file of ranks, by default the one in the folder that TOKENIZER_DIR names.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).alias("turn"))
    # A conversation is written whole, so its turns must meet in one task.
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # The id is part of the order, so that even copies of one conversation are dealt over many tasks.
    order = [F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])), F.xxhash64("id")]
    ordered = whole.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer_file(path, RANKS)).encode_ordinary

        def conversations() -> Iterator[tuple]:
            for batch in batches:
                for i in range(len(batch)):
                    yield batch.column("id")[i].as_py(), [
                        (t["role"], t["text"]) for t in batch.column("turns")[i].as_py()]

        done, held = [], 0
        for sequence in lay_out(conversations(), encode, most_tokens):
            done.append(sequence)
            held += len(sequence.tokens)
            if held >= HELD:
                yield table(done)
                done, held = [], 0
        if done:
            yield table(done)

    schema = SEQUENCE.replace("{key}", rows.schema["id"].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def table(done: list[Sequence]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([getattr(s, f.name) for s in done], f.type) for f in arrow], schema=arrow)

    return ordered.mapInArrow(run, schema)


def read_conversations(sequences: DataFrame, path: str | None = None) -> DataFrame:
    """``id, turns, learned, formatted``: every conversation as a model would see it in its sequence.

    ``formatted`` is what the last turn of the conversation attends to and that
    turn itself, in order.  ``turns`` holds role and text of each turn in it,
    and ``learned`` the texts under the loss mask.
    """
    key = sequences.schema["conversations"].dataType.elementType["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(tokenizer_file(path, RANKS)).decode_bytes
        out, held = [], 0
        for batch in batches:
            for i in range(len(batch)):
                tokens = batch.column("tokens")[i].values.to_numpy()
                turns = batch.column("turns")[i].as_py()
                starts = np.array([t["start"] for t in turns])
                last, found = None, None
                for member in batch.column("conversations")[i].as_py():
                    if member["turn"] != last:
                        last = member["turn"]
                        own = turns[last]
                        seen = [*own["attends"], own]
                        text = decode(np.concatenate([tokens[s["start"]:s["stop"]] for s in seen]).tolist()).decode()
                        inside = [turns[j] for s in seen for j in range(*np.searchsorted(starts, [s["start"], s["stop"]]))]
                        learned = [unescape(decode(tokens[t["loss"]["start"]:t["loss"]["stop"]].tolist()).decode())
                                   for t in inside if t["loss"]]
                        found = ([{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)], learned, text)
                    out.append((member["id"], *found))
                    held += len(found[2])
                    if held >= HELD:
                        yield table(out)
                        out, held = [], 0
        if out:
            yield table(out)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = [None, pa.list_(turn), pa.list_(pa.string()), pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["id", "turns", "learned", "formatted"])

    return sequences.mapInArrow(
        run, f"id {key}, turns array<struct<role:string,text:string>>, learned array<string>, formatted string")

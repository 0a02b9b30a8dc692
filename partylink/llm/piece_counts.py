"""Token counts of whole texts under a unigram tokenizer, without building the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the highest
total score.  An Aho-Corasick automaton lists every vocabulary match of a
text from left to right, and dynamic programming carries, for each position,
the best score and the number of pieces that reach it; no back-pointers and
no pieces are kept.

Ties follow the usual unigram encoders: starts are tried from left to right
and only a strictly better score replaces an earlier one, so the longest
piece wins.  A character without a piece of its own costs ten less than the
lowest score and counts as its UTF-8 bytes (byte fallback).  Texts start with
a word mark and every space becomes one.  No piece holds a word mark after
another character, so every word can be counted alone and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylink.llm.texts import Remembered, slices, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
MARK = "▁"
UNKNOWN_PENALTY = 10.0
# A run of word marks and what follows it; text before the first mark stands alone.
UNIT = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


def read_pieces(path: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a sentencepiece file; control, unknown and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Counts the pieces of texts for a vocabulary with scores."""

    def __init__(self, pieces: dict[str, float]):
        import ahocorasick

        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece continues over a word mark, so words can't be counted alone")
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.single = {p for p in pieces if len(p) == 1}
        self.counts: Remembered[str, int] = Remembered()

    def count(self, unit: str) -> int:
        """Number of pieces on the best path through ``unit``."""
        scores: list[float | None] = [0.0] + [None] * len(unit)
        counts = [0] * (len(unit) + 1)
        unknown = [i for i, c in enumerate(unit) if c not in self.single] if not self.single.issuperset(unit) else []
        if not unknown:
            # Every position can be reached, and the matches of one end come longest first.
            for last, (size, score) in self.matches.iter(unit):
                end, start = last + 1, last + 1 - size
                score += scores[start]
                if scores[end] is None or score > scores[end]:
                    scores[end], counts[end] = score, counts[start] + 1
            return counts[-1]
        ends: dict[int, list[tuple[int, float, int]]] = {}
        for last, (size, score) in self.matches.iter(unit):
            ends.setdefault(last + 1, []).append((last + 1 - size, score, 1))
        for i in unknown:
            ends.setdefault(i + 1, []).append((i, self.unknown, len(unit[i].encode())))
        for end in range(1, len(unit) + 1):
            for start, score, pieces in ends[end]:
                score += scores[start]
                if scores[end] is None or score > scores[end]:
                    scores[end], counts[end] = score, counts[start] + pieces
        return counts[-1]

    def count_texts(self, texts: list[str | None]) -> list[int]:
        """Number of pieces of each text; 0 for a null or empty one."""
        cut = [UNIT.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.counts.update((u, self.count(u)) for u in self.counts.unknown(set().union(*cut)))
        return [sum(map(self.counts.__getitem__, units)) for units in cut]


_counters: dict[str, PieceCounter] = {}


def counter(path: str) -> PieceCounter:
    """The worker's counter for a vocabulary file, built once."""
    if path not in _counters:
        _counters[path] = PieceCounter(read_pieces(path))
    return _counters[path]


def count_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path: str | None = None) -> DataFrame:
    """``id, n_tokens``: the number of unigram pieces of every whole text.

    One row per row of ``docs``; a null or empty text has 0 pieces, and the id
    may be null or repeated.  Other columns are not read.  ``path`` is a
    sentencepiece file, by default the one in the folder that TOKENIZER_DIR
    names; its scores are taken as unigram scores.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(tokenizer_file(path, VOCABULARY))
        for batch in batches:
            for part in slices(batch, "text"):
                counts = pieces.count_texts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    key = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {key}, n_tokens bigint").withColumnRenamed("id", id_col)

"""Byte-pair encoding and decoding of whole texts by walking a trie of distinct words.

An encoding is valid exactly when every two neighbouring tokens, merged on
their own, stay apart.  So each prefix of a word has one possible last token,
and it follows from the last tokens of shorter prefixes.  Distinct words are
visited in sorted order, which is a depth-first walk of their trie: only the
states of the current path are held, and a prefix shared by many words is
encoded once.

Texts are cut at white space; the tokenizer's own normalizer and split rules
(from the ``tokenizers`` library) turn each distinct piece into words, and
results are remembered per piece in a bounded cache of the worker.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylink.llm.texts import Remembered, make_room, slices, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
# White space that every stage of the tokenizer drops between words.
GAP = re.compile("[ \t\n\r]+")
MOST_PAIRS = 1_000_000


class TrieBpe:
    """Encoder and decoder for a ``tokenizers`` BPE file with an end-of-word suffix and no decoder."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.added.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[self.vocab[a], self.vocab[b]] = rank, self.vocab[a + b]
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.longest = max(map(len, self.vocab))
        self.spelled: dict[int, list[int]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        # Ids and decoded text, by word and by piece of text between white space.
        self.words: Remembered[str, tuple[bytes, str]] = Remembered()
        self.pieces: Remembered[str, tuple[bytes, str]] = Remembered()

    def symbols(self, token_id: int) -> list[int]:
        """The single-character tokens that a token was merged from."""
        if token_id in self.spelled:
            return self.spelled[token_id]
        token = self.tokens[token_id]
        end = self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix)
        chars = list(token.removesuffix(self.suffix) if end else token)
        if end:
            chars[-1] += self.suffix
        self.spelled[token_id] = [self.vocab[c] for c in chars]
        return self.spelled[token_id]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a short sequence, lowest rank first, leftmost first."""
        while True:
            found = [(self.merges[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
            if not found:
                return ids
            (_, new), at = min(found)
            ids = [*ids[:at], new, *ids[at + 2:]]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side; ``left`` below 0 stands for a word's start."""
        make_room(self.apart, 1, MOST_PAIRS)
        before = [] if left < 0 else [left]
        self.apart[left, right] = (left, right) not in self.merges and self.merge(
            [s for t in [*before, right] for s in self.symbols(t)]) == [*before, right]
        return self.apart[left, right]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, which are visited as a trie, depth first.

        ``path`` holds for each prefix of the current word its last token and
        where that starts.  Only one candidate is valid, so the order of trying
        them doesn't matter; short ones are most often right.
        """
        out: dict[str, list[int]] = {}
        vocab, apart, longest, suffix = self.vocab, self.apart, self.longest, self.suffix
        before, path = "", [(-1, -1)]
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(before), size, len(path) - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            # A word's last character carries the suffix, so it's no step of the shared path.
            del path[min(shared, size - 1) + 1:]
            for end in range(len(path), size + 1):
                ending = suffix if end == size else ""
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = vocab.get(word[start:end] + ending)
                    if token is not None:
                        left = path[start][0]
                        known = apart.get((left, token))
                        if known or known is None and self.stays_apart(left, token):
                            path.append((token, start))
                            break
                else:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
            token, start = path.pop() if suffix else path[size]
            ids = [token]
            while start > 0:
                token, start = path[start]
                ids.append(token)
            ids.reverse()
            out[word] = ids
            before = word
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids: this kind of file has no decoder, so tokens are joined by spaces."""
        return " ".join([self.tokens[i] for i in ids])

    def split(self, pieces: list[str]) -> list[list[str]]:
        """Words of pieces without white space, from one call for all of them."""
        line = self.normalize(" ".join(pieces))
        sizes = list(map(len, line.split(" ")))
        if len(sizes) != len(pieces):
            # The normalizer made or dropped white space, so the pieces can't be told apart.
            return [[w for w, _ in self.pre_tokenize(self.normalize(p))] for p in pieces]
        ends = accumulate(n + 1 for n in sizes)
        out, own, end = [], [], next(ends)
        for word, (start, _) in self.pre_tokenize(line):
            while start >= end:
                out.append(own)
                own, end = [], next(ends)
            own.append(word)
        return [*out, own, *([] for _ in ends)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces without white space that are not in the cache."""
        plain = [p for p in pieces if "<" not in p and len(p.split()) == 1]
        parts: dict[str, list[str]] = dict(zip(plain, self.split(plain)))
        for piece in pieces - parts.keys():
            runs = self.split_added.split(piece) if self.split_added else [piece]
            # A space, which no word holds, marks special tokens.
            parts[piece] = [w for r in runs if r for w in (
                [" " + r] if r in self.added else [w for w, _ in self.pre_tokenize(self.normalize(r))])]
        # Pieces differ in case and punctuation, so they have far fewer words.
        new = self.words.unknown({w for words in parts.values() for w in words})
        special = {w for w in new if w[0] == " "}
        for word, ids in chain(((w, [self.added[w[1:]]]) for w in special), self.encode_words(new - special).items()):
            self.words[word] = array("I", ids).tobytes(), self.decode(ids)
        for piece, words in parts.items():
            if len(words) == 1:
                self.pieces[piece] = self.words[words[0]]
            else:
                found = [self.words[w] for w in words]
                self.pieces[piece] = b"".join([x[0] for x in found]), " ".join([x[1] for x in found])

    def encode_texts(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, and the decoded text."""
        cut = [GAP.split(t) if t else [] for t in texts]
        self.learn(self.pieces.unknown(set().union(*cut)))
        for pieces in cut:
            found = list(map(self.pieces.__getitem__, pieces))
            yield b"".join(map(itemgetter(0), found)), " ".join(filter(None, map(itemgetter(1), found)))


_encoders: dict[str, TrieBpe] = {}


def encoder(path: str) -> TrieBpe:
    """The worker's encoder for a file, built once."""
    if path not in _encoders:
        _encoders[path] = TrieBpe(path)
        # The caches hold very many small objects and no cycles, which frequent collections would scan in vain.
        gc.set_threshold(500_000, 20, 20)
    return _encoders[path]


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     path: str | None = None) -> DataFrame:
    """``id, ids, decoded``: token ids of every whole text, and the text they decode to.

    One row per row of ``docs``.  A null or empty text has no ids and decodes
    to the empty text; the id may be null or repeated.  Other columns are not
    read.  ``path`` is the vocabulary file, by default the one in the folder
    that TOKENIZER_DIR names.
    """
    return _map(docs, id_col, text_col, path, "ids array<bigint>, decoded string", lambda ids, text: (
        memoryview(ids).cast("I").tolist(), text))


def encoding_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     path: str | None = None) -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256``: as ``encode_documents``, with digests for the long columns."""
    return _map(docs, id_col, text_col, path, "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                   hashlib.sha256(text.encode()).hexdigest()))


def _map(docs: DataFrame, id_col: str, text_col: str, path: str | None, columns: str, result) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_file(path, VOCABULARY))
        for batch in batches:
            for part in slices(batch, "text"):
                found = [result(*x) for x in bpe.encode_texts(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *[pa.array([x[i] for x in found]) for i in range(len(names))]],
                    names=["id", *names])

    key = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {key}, {columns}").withColumnRenamed("id", id_col)

"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's likelihood is the sum over all ways to cut it into pieces, which the
forward algorithm computes; a text's is the product over its words.  Words
are runs of letters in lower case with a mark in front, however long.

Learning counts pieces by their posterior expectation (forward and backward)
under a distribution that falls with the piece's rank in the vocabulary, over
all labelled texts, and sums the counts by language with a grouped
aggregation.  What reaches the driver is one number per language and piece.

Distinct words of a batch are computed together, one numpy step per pair of
positions, and remembered in a bounded cache of the worker.  Runs of more than
``LONG`` letters, as in scripts without spaces, are computed each on their own,
with logarithms so that no length is too much, and not remembered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.llm.piece_counts import MARK, VOCABULARY, read_pieces
from partylink.llm.texts import make_room, slices, tokenizer_file

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LONG = 32
# Words computed in one numpy step, and distinct words counted before they are turned into pieces.
WORDS_AT_ONCE = 20_000
WORDS_HELD = 200_000
# Probability of a character that no piece covers, and pieces added to each language's counts.
UNKNOWN = 1e-7
SMOOTHING = 0.1
# A text fits if it is no further below the median than this many times the distance of the lowest twentieth,
# and that distance counts as LEAST_SPREAD (in log-likelihood a character) where few or equal texts show less.
OUTLYING = 4
LEAST_SPREAD = 0.1


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters."""
    return WORD.findall(text.lower())


def log_reach(edges: np.ndarray) -> np.ndarray:
    """Logarithm of the summed probability of all ways to each position.

    ``edges[end, back]`` holds the probability, by language, of the piece that
    starts ``back + 1`` positions before ``end``.
    """
    size, longest, columns = edges.shape
    # The latest positions first, all on one scale that follows their fall.
    near, scale = np.zeros((longest, columns)), np.zeros(columns)
    near[0] = 1
    out = np.zeros((size, columns))
    for end in range(1, size):
        now = (near * edges[end]).sum(axis=0)
        near[1:] = near[:-1]
        near[0] = now
        out[end] = np.log(now) + scale
        if now.min() < 1e-150:
            near /= now
            scale += np.log(now)
    return out


class PieceLattice:
    """Finds the vocabulary pieces in many words at once."""

    BASE = np.uint64(0x9E3779B97F4A7C15)
    LOW_BITS = 21
    LOW = np.uint64((1 << LOW_BITS) - 1)

    def __init__(self, path: str):
        pieces = dict.fromkeys(p.lower() for p in read_pieces(path))
        self.pieces = [p for p in pieces if p.removeprefix(MARK).isalpha() or p == MARK]
        self.longest = max(map(len, self.pieces))
        keys = np.concatenate([self.hashes([p])[(0, len(p))] for p in self.pieces])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Most substrings are no piece; a table of the hashes' low bits tells so without a search.
        self.maybe = np.zeros(1 << self.LOW_BITS, bool)
        self.maybe[keys & self.LOW] = True
        # The last entry stands for a substring that is no piece.
        rank = np.arange(len(self.pieces)) + 10.0
        self.start = np.append(1 / rank / (1 / rank).sum(), 0.0)

    def hashes(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """Hash of every substring ``(start, length)`` of equally long words."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
        out = {}
        with np.errstate(over="ignore"):
            for start in range(codes.shape[1]):
                h = np.zeros(len(words), np.uint64)
                for length in range(1, min(self.longest, codes.shape[1] - start) + 1):
                    h = (h + codes[:, start + length - 1] + np.uint64(1)) * self.BASE
                    h ^= h >> np.uint64(29)
                    out[start, length] = h
        return out

    def find(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """Piece number of every substring, or the number of pieces where it is none; spans without pieces are left out."""
        out = {}
        for span, h in self.hashes(words).items():
            rows = np.flatnonzero(self.maybe[h & self.LOW])
            if not len(rows) and span[1] > 1:
                continue
            h = h[rows]
            at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
            piece = np.full(len(words), len(self.pieces))
            piece[rows] = np.where(self.keys[at] == h, self.order[at], len(self.pieces))
            out[span] = piece
        return out

    def by_length(self, words) -> Iterator[list[str]]:
        """Groups of equally long words, each with its mark in front."""
        groups = defaultdict(list)
        for w in words:
            groups[len(w)].append(w)
        for same in groups.values():
            for i in range(0, len(same), WORDS_AT_ONCE):
                yield same[i:i + WORDS_AT_ONCE]

    def edges(self, words: list[str], weights: np.ndarray) -> tuple[int, dict]:
        """``weights`` (a row per piece) of every substring that is a piece of some word."""
        found = self.find([MARK + w for w in words])
        edges = {}
        for (start, length), piece in found.items():
            if length == 1:
                edges[start, length] = piece, np.maximum(weights[piece], UNKNOWN)
            elif (piece < len(self.pieces)).any():
                edges[start, length] = piece, weights[piece]
        return len(words[0]) + 1, edges

    def likelihood(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Logarithm of the summed probability of all segmentations; a row per word, a column per language."""
        size, edges = self.edges(words, weights)
        return np.log(self.forward(len(words), size, edges, weights.shape[1])[size])

    @staticmethod
    def forward(n: int, size: int, edges: dict, columns: int) -> list[np.ndarray]:
        reach = [np.ones((n, columns)), *[np.zeros((n, columns)) for _ in range(size)]]
        for start, length in sorted(edges):
            reach[start + length] += reach[start] * edges[start, length][1]
        return reach

    def pieces_by_end(self, word: str) -> np.ndarray:
        """``[end, back]``: number of the piece of a word, marked in front, that ends there and is ``back + 1`` long."""
        codes = np.frombuffer((MARK + word).encode("utf-32-le"), np.uint32).astype(np.uint64)
        out = np.full((len(codes) + 1, self.longest), len(self.pieces))
        h = np.zeros(len(codes), np.uint64)
        for back in range(min(self.longest, len(codes))):
            h = (h[:len(codes) - back] + codes[back:] + np.uint64(1)) * self.BASE
            h ^= h >> np.uint64(29)
            at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
            out[back + 1:, back] = np.where(self.keys[at] == h, self.order[at], len(self.pieces))
        return out

    @staticmethod
    def weighed(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        edges = weights[found]
        edges[:, 0] = np.maximum(edges[:, 0], UNKNOWN)
        return edges

    def long_likelihood(self, word: str, weights: np.ndarray) -> np.ndarray:
        """As ``likelihood``, for one word of any length."""
        return log_reach(self.weighed(self.pieces_by_end(word), weights))[-1]

    def add_long(self, word: str, times: int, total: np.ndarray) -> None:
        """Add the expected counts of a long word's pieces."""
        found = self.pieces_by_end(word)
        p = self.weighed(found, self.start[:, None])
        size, longest = found.shape
        reach = log_reach(p)[:, 0]
        # The same from the other end: a piece that ends at e and is n long starts there at size - 1 - e.
        mirror = np.zeros_like(p)
        for back in range(min(longest, size - 1)):
            mirror[back + 1:, back] = p[back + 1:, back][::-1]
        rest = log_reach(mirror)[::-1, 0]
        for back in range(min(longest, size - 1)):
            with np.errstate(divide="ignore"):
                share = np.exp(reach[:size - back - 1] + np.log(p[back + 1:, back, 0]) + rest[back + 1:] - reach[-1])
            total += np.bincount(found[back + 1:, back], share * times, len(total))

    def expected_counts(self, counts: dict[str, int]) -> np.ndarray:
        """How often each piece is expected in these words, over all segmentations."""
        total = np.zeros(len(self.pieces) + 1)
        for word in [w for w in counts if len(w) > LONG]:
            self.add_long(word, counts[word], total)
        for words in self.by_length([w for w in counts if len(w) <= LONG]):
            times = np.array([counts[w] for w in words], float)
            size, edges = self.edges(words, self.start[:, None])
            reach = self.forward(len(words), size, edges, 1)
            rest = [*[np.zeros((len(words), 1)) for _ in range(size)], np.ones((len(words), 1))]
            for start, length in sorted(edges, reverse=True):
                rest[start] += rest[start + length] * edges[start, length][1]
            for (start, length), (piece, p) in edges.items():
                share = (reach[start] * p * rest[start + length] / reach[size])[:, 0]
                total += np.bincount(piece, share * times, len(total))
        return total[:-1]


_lattices: dict[str, PieceLattice] = {}


def lattice(path: str) -> PieceLattice:
    """The worker's lattice for a vocabulary file, built once."""
    if path not in _lattices:
        _lattices[path] = PieceLattice(path)
    return _lattices[path]


class LanguageModel:
    """Piece probabilities by language, small enough to send to every task."""

    def __init__(self, languages: list[str], weights: np.ndarray, path: str | None):
        self.languages, self.weights, self.path = languages, weights, path
        self.forget()

    def forget(self) -> None:
        # Each remembered word's row in the table of likelihoods, which has room for more rows than are in use.
        self.known: dict[str, int] = {}
        self.likelihoods = np.empty((0, len(self.languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.weights, self.path)

    def remember(self, words: list[str], likelihoods: np.ndarray) -> None:
        first, last = len(self.known), len(self.known) + len(words)
        if last > len(self.likelihoods):
            grown = np.empty((2 * last, len(self.languages)))
            grown[:first] = self.likelihoods[:first]
            self.likelihoods = grown
        self.likelihoods[first:last] = likelihoods
        self.known.update(zip(words, range(first, last)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float | None], list[int]]:
        """Language, posterior probability, log-likelihood per character and number of words of each text.

        All languages are equally likely beforehand.
        """
        pieces = lattice(tokenizer_file(self.path, VOCABULARY))
        cut = [words_of(t) if t else [] for t in texts]
        short = [[w for w in words if len(w) <= LONG] for words in cut]
        new = set().union(*short) - self.known.keys()
        if make_room(self.known, len(new)):
            self.forget()
            new = set().union(*short)
        if self.languages:
            for words in pieces.by_length(new):
                self.remember(words, pieces.likelihood(words, self.weights))
        names, scores, fits = [], [], []
        for words, kept in zip(cut, short):
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                names.append(UNDETERMINED)
                scores.append(0.0)
                fits.append(None)
                continue
            rows = np.fromiter(map(self.known.__getitem__, kept), np.intp, len(kept))
            total = self.likelihoods[rows].sum(axis=0)
            if len(kept) < len(words):
                total = total + sum(pieces.long_likelihood(w, self.weights) for w in words if len(w) > LONG)
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
            fits.append(float(total[best] / (len(words) + sum(map(len, words)))))
        return names, scores, fits, list(map(len, cut))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    path: str | None = None) -> LanguageModel:
    """Learn piece probabilities from all rows whose text and language aren't null.

    Without such rows the model has no languages and predicts ``und``.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(tokenizer_file(path, VOCABULARY))
        words: dict[str, Counter] = defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            found = [(lang, i, x) for lang, counts in words.items()
                     for i, x in enumerate(pieces.expected_counts(counts)) if x > 0]
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*found) if found else [[]] * 3, [pa.string(), pa.int32(), pa.float64()])], ["lang", "piece", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    words[lang].update(words_of(text))
                if sum(map(len, words.values())) > WORDS_HELD:
                    yield counted()
        yield counted()

    sums = (rows.mapInArrow(run, "lang string, piece int, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    size = len(lattice(tokenizer_file(path, VOCABULARY)).pieces)
    weights = np.full((size + 1, len(languages)), SMOOTHING)
    weights[sums["piece"], np.searchsorted(languages, sums["lang"])] += sums["n"]
    weights /= weights.sum(axis=0, keepdims=True) if languages else 1
    weights[-1] = 0
    return LanguageModel(languages, weights, path)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       row: Column | None = None) -> DataFrame:
    """``row, lang_pred, score, fit, words``: the language of every whole text and its probability.

    ``fit`` is the text's log-likelihood per character in that language, and
    ``words`` the number of its words.

    ``row`` is a struct of what to carry along, by default all columns of
    ``docs``, so their names never clash with the result's.  A text that is
    null or has no letter gets ``und``, 0 and a null ``fit``.
    """
    rows = docs.select((F.struct("*") if row is None else row).alias("row"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores, fits, words = shared.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(fits, pa.float64()), pa.array(words, pa.int64())],
                    ["row", "lang_pred", "score", "fit", "words"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, "
                           "fit double, words bigint")


def with_known(found: DataFrame, lang: str = "row.lang") -> DataFrame:
    """Add ``known`` to the rows of ``identify_languages``: whether the text reads like those labelled with its language.

    The probability only compares languages, so a text in none of them can
    have a high one; its likelihood is far below that of the labelled texts.
    Short texts vary more and are given more room.  A text without letters is
    never known.
    """
    usual = found.where(F.col(lang) == F.col("lang_pred")).groupBy(F.col("lang_pred").alias("of")).agg(
        F.percentile_approx("fit", [0.05, 0.5]).alias("fits"), F.percentile_approx("words", 0.5).alias("usual_words"))
    spread = F.greatest(F.col("fits")[1] - F.col("fits")[0], F.lit(LEAST_SPREAD))
    room = OUTLYING * spread * F.sqrt(F.greatest(F.col("usual_words") / F.col("words"), F.lit(1.0)))
    known = F.col("fit").isNotNull() & F.coalesce(F.col("fit") >= F.col("fits")[1] - room, F.lit(True))
    # One row per learned language: far less than the model, which every task holds anyway.
    return found.join(F.broadcast(usual), F.col("lang_pred") == F.col("of"), "left").select(*found.columns, known.alias("known"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, that models aren't fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1

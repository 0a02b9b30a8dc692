"""Find stretches of a text that repeat with a period, by recompression.

The words of many texts are numbered and laid end to end.  Two steps shrink the
string in turn until one symbol is left: equal neighbours become one symbol (a
run-length rule), then neighbours of which the first is in one half of the
symbols and the second in the other become one (a pair rule).  Equal stretches
are thus cut alike except at their ends, so the length to which two places
agree is found by climbing the levels and coming down again, a few comparisons
on each.

A stretch with period ``p`` that is long enough holds a place of a grid whose
step is ``p`` or less.  So for every period the places of its grid are compared
with those ``p`` words on, forwards and backwards, which gives the exact ends of
every run.  All grids together have about ``n log n`` places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylink.llm.texts import slices

LEAST_WORDS = 12
# Grid places compared at once.
PLACES = 1 << 21


class Level:
    """A string of the grammar and how the next level's symbols cover it."""

    def __init__(self, symbols: np.ndarray, is_start: np.ndarray, blocks: bool):
        self.symbols, self.is_start, self.blocks = symbols, is_start, blocks
        self.parent = np.cumsum(is_start, dtype=np.int32) - 1
        self.starts = np.append(np.flatnonzero(is_start), len(symbols))

    def mirrored(self) -> Level:
        ends = np.append(self.is_start[1:], True)
        return Level(self.symbols[::-1], ends[::-1], self.blocks)

    def step(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How far two places with the same symbol can both move on at once."""
        if not self.blocks:
            return np.ones(len(x), np.int64)
        return np.minimum(self.starts[self.parent[x] + 1] - x, self.starts[self.parent[y] + 1] - y)


def halves(symbols: np.ndarray, level: int) -> np.ndarray:
    """A fixed, evenly mixed choice of one half of the symbols for each level."""
    mixed = (symbols.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)) & np.uint64(1) == 1


def grammar(text: np.ndarray) -> list[Level]:
    """Levels of the run-length grammar of ``text``, a string of numbers from 0 on."""
    levels: list[Level] = []
    fresh = int(text.max(initial=0)) + 1
    while len(text) > 1:
        blocks = len(levels) % 2 == 0
        if blocks:
            covers = text[1:] == text[:-1]
        else:
            half = halves(text, len(levels))
            covers, other = half[:-1] & ~half[1:], half[1:] & ~half[:-1]
            if other.sum() > covers.sum():
                covers = other
        level = Level(text, np.insert(~covers, 0, True), blocks)
        levels.append(level)
        starts, sizes = level.starts[:-1], np.diff(level.starts)
        joined = np.flatnonzero(sizes > 1)
        second = sizes[joined] if blocks else text[starts[joined] + 1]
        names, distinct = pd.factorize(text[starts[joined]].astype(np.int64) << 32 | second)
        text = text[starts]
        text[joined] = fresh + names
        fresh += len(distinct)
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal symbols from the places ``a`` and ``b`` on, where ``a`` and ``b`` differ.

    The text must end with a symbol that occurs once.
    """
    x, y = a.astype(np.int64), b.astype(np.int64)
    reached = np.full(len(x), len(levels))
    rows = np.arange(len(x))
    for depth, level in enumerate(levels):
        climbing = []
        while len(rows):
            same = level.symbols[x[rows]] == level.symbols[y[rows]]
            reached[rows[~same]] = depth
            rows = rows[same]
            both = level.is_start[x[rows]] & level.is_start[y[rows]]
            climbing.append(rows[both])
            rows = rows[~both]
            step = level.step(x[rows], y[rows])
            x[rows] += step
            y[rows] += step
        rows = np.concatenate(climbing) if climbing else rows
        x[rows], y[rows] = level.parent[x[rows]], level.parent[y[rows]]
    order = np.argsort(-reached, kind="stable")
    highest = -reached[order]
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        below = order[:np.searchsorted(highest, -depth, "left")]
        x[below], y[below] = level.starts[x[below]], level.starts[y[below]]
        rows = below
        while len(rows):
            rows = rows[level.symbols[x[rows]] == level.symbols[y[rows]]]
            step = level.step(x[rows], y[rows])
            x[rows] += step
            y[rows] += step
    return x - a


def grid(sizes: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places, periods)`` to compare, in parts, for texts of these sizes, longest first, from ``offsets`` on."""
    periods = np.arange(1, int(sizes[0]) // 2 + 1 if len(sizes) else 1)
    long_enough = np.searchsorted(-sizes, -np.maximum(least, 2 * periods), "right")
    steps = np.maximum(periods, least - periods)
    counts = np.where(long_enough > 0, -(-offsets[long_enough] // steps), 0)
    total = np.cumsum(counts)
    start = 0
    while start < len(periods):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PLACES, "right")))
        count = counts[start:stop]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield number * np.repeat(steps[start:stop], count), np.repeat(periods[start:stop], count)
        start = stop


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """``(text, start, length, period)`` of all runs in strings of numbers, sorted by text, start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    ends = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    # A symbol of its own before each text and after the last, so that nothing agrees across them.
    parts = [np.array([ends])]
    for i, at in enumerate(order):
        parts += [texts[at], np.array([ends + 1 + i])]
    whole = np.concatenate(parts).astype(np.int64)
    offsets = np.concatenate([[1], 1 + np.cumsum(sizes[order] + 1)])
    levels = grammar(whole)
    mirror = [level.mirrored() for level in levels]
    found = [np.empty((3, 0), np.int64)]
    for places, periods in grid(sizes[order], offsets, least):
        near = places + periods < len(whole)
        places, periods = places[near], periods[near]
        same = whole[places] == whole[places + periods]
        places, periods = places[same], periods[same]
        ahead = agreement(levels, places, places + periods)
        back = agreement(mirror, len(whole) - places, len(whole) - places - periods) if len(places) else ahead
        runs = ahead + back >= np.maximum(periods, least - periods)
        found.append(np.stack([places - back, ahead + back + periods, periods])[:, runs])
    start, length, period = np.concatenate(found, axis=1)
    # The same stretch is found at every multiple of its period and at several places.
    sort = np.lexsort((period, length, start))
    start, length, period = start[sort], length[sort], period[sort]
    first = np.insert((start[1:] != start[:-1]) | (length[1:] != length[:-1]), 0, True)[:len(start)]
    start, length, period = start[first], length[first], period[first]
    place = np.searchsorted(offsets, start, "right") - 1
    text, start = order[place], start - offsets[place]
    sort = np.lexsort((period, start, text))
    return text[sort], start[sort], length[sort], period[sort]


def runs_and_rest(texts: list[bytes | None], least: int = LEAST_WORDS) -> tuple[pa.Array, pa.Array]:
    """For each text its runs, and its words without repetitions."""
    words = [t.split() if t else [] for t in texts]
    sizes = [len(w) for w in words]
    flat = np.empty(sum(sizes), object)
    flat[:] = [w for ws in words for w in ws]
    numbers = pd.factorize(flat)[0]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    text, start, length, period = find_runs(np.split(numbers, bounds[1:-1]) if texts else [], least)
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, bounds[text] + start + period, 1)
    np.add.at(change, bounds[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    shortened = set(text.tolist())
    rest = [b" ".join(flat[bounds[i]:bounds[i + 1]][kept[bounds[i]:bounds[i + 1]]] if i in shortened else ws)
            for i, ws in enumerate(words)]
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)],
                                      ["start", "length", "period"])
    first = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(first), runs), pa.array(rest, pa.string())


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id, runs, collapsed``: repetitive stretches of every whole text, and the text with each said once.

    Words are what ASCII white space parts.  A run is a stretch of consecutive
    words whose smallest period is ``period`` (words that far apart are equal),
    which holds at least two periods and ``least`` words, and which no
    neighbouring word extends.  ``runs`` lists ``start, length, period`` in
    words, by start and then period.  ``collapsed`` joins by single spaces the
    words that no run holds after its first period.

    One row per row of ``docs``, ids may be null or repeated.  A null or empty
    text has no runs and collapses to the empty text.  Other columns are not
    read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *runs_and_rest(part.column("text").to_pylist(), least)],
                    names=["id", "runs", "collapsed"])

    key = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {key}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    ).withColumnRenamed("id", id_col)

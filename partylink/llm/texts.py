"""Shared helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa

# Text handled at once inside a task; a single longer text is handled alone.
SLICE_BYTES = 4 << 20
# Distinct words whose results a worker remembers between batches; longer words aren't kept.
CACHE_WORDS = 400_000
LONG_WORD = 64


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of ``column``, at least one row."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def make_room(cache: dict, coming: int, most: int = CACHE_WORDS) -> bool:
    """Empty a full cache before ``coming`` more entries; True if it was emptied."""
    if cache and len(cache) + coming > most:
        cache.clear()
        return True
    return False


class Remembered(dict):
    """Results by word, in two generations: words that come up again stay, and the others go.

    The dict itself is the newer generation.  When it is full it becomes the
    older one, whose words move back as they are used.
    """

    def __init__(self, most: int = CACHE_WORDS):
        super().__init__()
        self.most, self.older, self.long = most, {}, []

    def unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` that need a result; the results of the others are at hand until the next call."""
        for word in self.long:
            del self[word]
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        new = words - self.keys()
        known = new & self.older.keys()
        self.update((w, self.older[w]) for w in known)
        new -= known
        self.long = [w for w in new if len(w) > LONG_WORD]
        return new


def tokenizer_file(path: str | None, name: str) -> str:
    """``path`` itself, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)

"""Words and token ids of whole texts, computed column-wise on Arrow batches.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
batch is cut into slices of a few megabytes first, so that memory depends on
neither the number of rows in a batch nor the number of words in them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6_000_000
#: Most words whose ids a Python worker remembers.
CACHE_WORDS = 300_000


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = np.cumsum(sizes) // limit
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
    for a, b in zip(starts, starts[1:]):
        yield batch.slice(a, b - a)


def flat_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end of the last; NULL has none."""
    text = pc.fill_null(text, pa.scalar("", text.type))
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = text.buffers()
    width = np.int64 if pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type) else np.int32
    offsets = np.frombuffer(places, width)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and the number of words of each text (NULL has none)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    words, offsets = lists.flatten(), np.asarray(lists.offsets)
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(np.asarray(full))])
    at = before[offsets - offsets[0]]
    return words.filter(full), np.diff(at)


def lower_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``split_words`` after lower-casing A-Z."""
    return split_words(pc.ascii_lower(text))


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def with_ends(values: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """``values`` with ``end`` put behind every run of ``counts`` values."""
    out = np.empty(len(values) + len(counts), dtype=values.dtype)
    stops = np.cumsum(counts + 1) - 1
    keep = np.ones(len(out), dtype=bool)
    keep[stops] = False
    out[keep], out[stops] = values, end
    return out


class TextEncoder:
    """Token ids of whole texts, with every distinct word encoded once.

    The vocabulary file's pre-tokeniser never joins text across white space, so
    a text's ids are those of its words in a row.  Words of ASCII letters,
    with or without one full stop or comma behind them, go straight to the
    merge table; all others take the file's whole pipeline.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.full.model)
        self.known: dict[str, bytes] = {}
        self.marks = {m: self._pack(self.full.encode(m, add_special_tokens=False).ids) for m in ".,"}

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.array(ids, dtype=np.uint32).tobytes()

    def _new(self, words: list[str]) -> dict[str, bytes]:
        known, found = self.known, {}
        stems: dict[str, None] = {}
        marked, others = [], []
        for w in words:
            stem = w[:-1] if w[-1] in self.marks else w
            if stem.isascii() and stem.isalpha() and stem.islower():
                if stem is not w:
                    marked.append(w)
                if stem not in known:
                    stems[stem] = None
            else:
                others.append(w)
        for tokenizer, batch in ((self.merges, list(stems)), (self.full, others)):
            parts = [batch[i : i + 4096] for i in range(0, len(batch), 4096)]
            for part, e in zip(parts, tokenizer.encode_batch(parts, add_special_tokens=False, is_pretokenized=True)):
                ids = self._pack(e.ids)
                ends = np.cumsum(np.bincount(np.array(e.word_ids, dtype=np.int64), minlength=len(part)) * 4).tolist()
                found.update(zip(part, [ids[a:b] for a, b in zip([0, *ends], ends)]))
        for w in marked:
            stem = w[:-1]
            found[w] = (found[stem] if stem in found else known[stem]) + self.marks[w[-1]]
        return found

    def encode(self, text: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row (unsigned 32 bits) and the number of ids of each text."""
        text = pc.fill_null(text, "")
        special = pc.any(pc.match_substring(text, "<|")).as_py()
        words, per_text = split_words(text if special else pc.ascii_lower(text))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        packed = [*map(self.known.get, distinct)]
        if missing := [i for i, p in enumerate(packed) if p is None]:
            found = self._new([distinct[i] for i in missing])
            seen = np.bincount(np.asarray(coded.indices), minlength=len(distinct)).tolist()
            free = CACHE_WORDS - len(self.known)
            for i in missing:
                packed[i] = found[distinct[i]]
                if free > 0 and seen[i] > 1:
                    self.known[distinct[i]] = packed[i]
                    free -= 1
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), dtype=np.uint32)
        index = np.asarray(coded.indices, dtype=np.int64)
        counts = sizes[index]
        before = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(per_text)
        lengths = before[ends] - before[ends - per_text]
        out = ids[expand((np.cumsum(sizes) - sizes)[index], counts)]
        if end_id is None:
            return out, lengths
        return with_ends(out, lengths, end_id), lengths + 1


def default_vocabulary() -> str:
    """The lower-casing word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's own encoder for a vocabulary file; it lives as long as the worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]

"""Exact token counts under a byte-level BPE vocabulary.

Texts are split into pre-tokens where the classes of neighbouring characters
differ, for millions of characters at once. Different pre-tokens that a task has not
met yet are encoded together, as ragged arrays of symbols. Each round finds every
sequence's lowest-ranked pair and merges all its occurrences at once, until no
sequence has a pair left; only the neighbours of a merged pair are ranked again.
Only the number of surviving symbols is kept. A very long pre-token would need as
many rounds as it has different pairs; its pairs wait in a heap instead.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.textarrays import slices

# The split rule byte-level BPE vocabularies of this kind are built with; ``piece_starts`` follows it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CLASSES = (r"\p{L}+", r"\p{N}+", r"\s+")
WHITE = 3
NO_RANK = np.iinfo(np.int64).max
CACHED_PIECES = 400_000
# Bytes from which on a pre-token is merged by itself.
LONG_PIECE = 2000
# Bytes of text that are split, and of pre-tokens that are merged, at once.
SPLIT_BYTES, MERGE_BYTES = 1 << 19, 1 << 16


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbol = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [symbol[b] for b in range(256)]


@cache
def _classes() -> np.ndarray:
    """For every code point 1, 2 or 3, if it is in that one of CLASSES, else 0."""
    import regex

    characters = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    found = np.zeros(len(characters), dtype=np.uint8)
    for k, pattern in enumerate(CLASSES, 1):
        for run in regex.finditer(pattern, characters):
            found[run.start():run.end()] = k
    return found


def piece_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in texts that follow each other.

    ``points`` are the code points, ``texts`` the positions where texts begin or end.
    """
    n = len(points)
    kind = _classes()[points]
    edge = np.zeros(n + 3, dtype=bool)
    edge[texts] = edge[n:] = True
    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white character before a word parts from those before it; a space joins the word.
    white = kind == WHITE
    word = np.flatnonzero(white[:-1] & ~white[1:] & ~edge[1:n]) + 1
    start[word - 1] = True
    start[word[points[word - 1] == ord(" ")]] = False
    quote = np.flatnonzero(points == ord("'"))
    quote = quote[start[quote] & ~edge[quote + 1]]
    one = points[quote + 1]
    two = np.where(edge[quote + 2], 0, points[np.minimum(quote + 2, n - 1)])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = (one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = start[quote[long] + 3] = True
    return np.flatnonzero(start[:n])


def split_texts(column: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Pre-tokens of runs of texts, and the range of each text in them."""
    for _, _, raw, offsets in slices(column, SPLIT_BYTES):
        if not len(raw):
            yield pa.array([], pa.large_string()), np.zeros(len(offsets), dtype=np.int64)
            continue
        if raw.max() < 128:
            starts = piece_starts(raw, offsets)
        else:
            heads = np.flatnonzero((raw & 0xC0) != 0x80)
            points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
            starts = heads[piece_starts(points, np.searchsorted(heads, offsets))]
        bounds = np.append(starts, len(raw)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(raw))
        yield pieces, np.searchsorted(starts, offsets)


class MergeTable:
    """Merge ranks as arrays, and the vocabulary's special strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        self.size = max(ids.values()) + 1
        self.byte_ids = np.array([ids[s] for s in _byte_symbols()], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", ())]

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NO_RANK)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece."""
        alone = {k: self._count_long(p) for k, p in enumerate(pieces) if len(p) >= LONG_PIECE}
        counts = self._count_together([b"" if k in alone else p for k, p in enumerate(pieces)])
        counts[list(alone)] = list(alone.values())
        return counts

    def _count_long(self, piece: bytes) -> int:
        """Merge one pair after another, lowest rank first, then from the left."""
        ranks = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        merged, size, n = self.merged.tolist(), self.size, len(piece)
        start = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        first = self.rank(start[:-1] * size + start[1:])
        at = np.flatnonzero(first != NO_RANK)
        waiting = (first[at] * n + at).tolist()
        heapify(waiting)
        symbols, after, before, left = start.tolist(), list(range(1, n + 1)), list(range(-1, n - 1)), n
        while waiting:
            rank, here = divmod(heappop(waiting), n)
            gone = after[here]
            if gone == n or symbols[here] < 0 or ranks.get(symbols[here] * size + symbols[gone]) != rank:
                continue  # one of the two was merged with another neighbour
            symbols[here], symbols[gone], after[here] = merged[rank], -1, after[gone]
            left -= 1
            if after[here] < n:
                before[after[here]] = here
            for k in (before[here], here):
                if k >= 0 and after[k] < n:
                    found = ranks.get(symbols[k] * size + symbols[after[k]])
                    if found is not None:
                        heappush(waiting, found * n + k)
        return left

    def _count_together(self, pieces: list[bytes]) -> np.ndarray:
        counts = np.array([len(p) for p in pieces], dtype=np.int64)
        order = np.argsort(counts, kind="stable")  # pieces of like length need about as many rounds
        total = np.cumsum(counts[order])
        cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, MERGE_BYTES)[1:])
        for part in np.split(order, cuts):
            counts[part] -= self._merges([pieces[k] for k in part.tolist()], counts[part])
        return counts

    def _merges(self, pieces: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """How many pairs are merged in each piece."""
        done = np.zeros(len(pieces), dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        rank = np.full(len(symbols), NO_RANK)
        near = np.arange(len(symbols))
        while len(symbols) > 1:
            near = near[near < len(symbols) - 1]
            pair = near[owner[near] == owner[near + 1]]
            rank[near] = NO_RANK
            rank[pair] = self.rank(symbols[pair] * self.size + symbols[pair + 1])
            rank[-1] = NO_RANK
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            keep = lowest != NO_RANK
            at = np.flatnonzero(keep & (rank == lowest))
            fresh = np.append(True, np.diff(at) > 1)[:len(at)]
            if not fresh.all():  # a run such as "aaaa": take every other pair, from the left
                start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
                at = at[(at - start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            done += np.bincount(owner[at], minlength=len(pieces))
            keep[at + 1] = False
            now = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            near = np.concatenate([now[now > 0] - 1, now])
        return done


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Tokens of every whole text, as the vocabulary's own library counts them
    without added begin or end tokens. A null text counts as empty.

    Returns the key, n_bytes, n_tokens and over_limit (more than ``limit``).
    """
    table = MergeTable(tokenizer_file)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None
        known: dict[str, int] = {}

        def counted(column: pa.Array) -> np.ndarray:
            """Tokens of each text without special strings."""
            found = [np.zeros(0, dtype=np.int64)]
            for pieces, bounds in split_texts(column):
                coded = pieces.dictionary_encode()
                names = coded.dictionary.to_pylist()
                if len(known) > CACHED_PIECES:
                    known.clear()
                new = [p for p in names if p not in known]
                if new:
                    known.update(zip(new, table.count([p.encode() for p in new]).tolist()))
                each = np.array([known[p] for p in names], dtype=np.int64)[coded.indices.to_numpy()]
                found.append(np.diff(np.append(0, np.cumsum(each))[bounds]))
            return np.concatenate(found)

        for batch in batches:
            column = batch.column(1)
            if any(pc.any(pc.match_substring(column, s)).as_py() for s in table.special):
                parts = [special.split(t or "") for t in column.to_pylist()]
                ends = np.cumsum([len(p) for p in parts])
                total = np.append(0, np.cumsum(counted(pa.array([t for p in parts for t in p], pa.large_string()))))
                # Each special string is a token between two parts.
                found = np.diff(np.append(0, total[ends] + ends)) - 1
            else:
                found = counted(column)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.int64())],
                                             names=["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(task, f"key {kind}, n_bytes long, n_tokens long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

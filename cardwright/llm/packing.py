"""Packing documents into training sequences of several permitted lengths.

Documents are dealt to partitions at random, so each is a fair share of the
corpus and is packed on its own. Within one, pieces go longest first into the
open sequence they fill best. If none has room, a new sequence opens, with the
permitted length that costs least per token it can still expect to hold. At
the end every sequence shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.tokens import count_tokens
from cardwright.session import cut_lineage

LENGTHS = (512, 1024, 2048, 4096, 8192)
# Fixed cost of a sequence in token units, and what attention adds per token at full length.
PER_SEQUENCE = 16.0
ATTENTION = 0.25
PIECES_PER_TASK = 100_000


def sequence_cost(length: int, longest: int) -> float:
    return PER_SEQUENCE + length * (1 + ATTENTION * length / longest)


def pack(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and each sequence's length.

    Every size is between 1 and the longest permitted length.
    """
    lengths = tuple(sorted(lengths))
    place, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []  # (free tokens, sequence), ascending
    used: list[int] = []
    rest = int(sizes.sum())
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: sequence_cost(n, lengths[-1]) / min(n, rest))
            sequence = len(used)
            used.append(0)
        place[item], offset[item] = sequence, used[sequence]
        used[sequence] += size
        rest -= size
        if free > size:
            insort(room, (free - size, sequence))
    return place, offset, np.array([lengths[bisect_left(lengths, n)] for n in used], dtype=np.int64)


def pack_texts(docs: DataFrame, tokenizer_file: str, lengths: tuple[int, ...] = LENGTHS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``pack_documents`` by each text's tokens under a vocabulary."""
    counted = count_tokens(docs, tokenizer_file, text=text, key=key).select(key, "n_tokens")
    return pack_documents(cut_lineage(counted, "tokens"), "n_tokens", lengths, key)


def pack_documents(docs: DataFrame, size: str, lengths: tuple[int, ...] = LENGTHS, key: str = "doc_id") -> DataFrame:
    """Assign every document to sequences without cutting off or dropping tokens.

    ``size`` names the column of token counts. A document longer than the
    longest permitted length fills whole sequences and its rest is packed like
    any other piece; one of size null or 0 takes no room and has a row with null
    sequence. Repeated keys are packed as often as they occur.

    Returns key, piece (from 0), start (first token in the document), tokens,
    sequence_id, sequence_length and offset (first token in the sequence).
    """
    longest = max(lengths)
    sized = docs.select(F.col(key).alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    last = F.greatest(F.ceil(F.col("size") / longest) - 1, F.lit(0)).cast("int")
    pieces = (sized.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
              .select("key", "piece", (F.col("piece") * F.lit(longest)).cast("long").alias("start"),
                      F.least(F.lit(longest), F.col("size") - F.col("piece") * F.lit(longest)).cast("long").alias("tokens")))
    parts = max(1, -(-sized.count() // PIECES_PER_TASK))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, done = TaskContext.get().partitionId(), 0

        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal done
            table = pa.Table.from_batches(held).combine_chunks()
            tokens = table["tokens"].to_numpy()
            filled = tokens > 0
            place, offset, length = pack(tokens[filled], lengths)
            ids, sizes, offsets = (np.zeros(len(tokens), np.int64) for _ in range(3))
            ids[filled], offsets[filled] = place + done + (part << 40), offset
            sizes[filled] = length[place]
            done += len(length)
            for name, column in (("sequence_id", ids), ("sequence_length", sizes), ("offset", offsets)):
                table = table.append_column(name, pa.array(column, pa.int64(), mask=~filled))
            return table.to_batches()[0]

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= PIECES_PER_TASK:
                yield packed(held)
                held, rows = [], 0
        if rows:
            yield packed(held)

    kind = docs.schema[key].dataType.simpleString()
    dealt = pieces.repartition(parts, F.xxhash64(F.col("key").cast("string"), "piece"))
    return (dealt.mapInArrow(task, f"key {kind}, piece int, start long, tokens long, sequence_id long, sequence_length long, offset long")
            .withColumnRenamed("key", key))

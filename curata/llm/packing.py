"""Packs tokenized documents into as few sequences of a fixed length as best fit can.

Best-fit decreasing takes the pieces from longest to shortest and puts each into the
fullest sequence that still has room.  Pieces of one length are alike to it, so the plan
only needs to know how many pieces there are of each length: a segment tree over the
remaining capacities finds the tightest open ones, and a whole run of equal pieces is
placed at once.  The plan is the one that placing all pieces of the corpus one by one
would give, but its size depends on the sequence length alone.  Spark tokenizes,
counts and numbers the pieces, and looks their places up in the plan.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.word_memo import WordMemo, load_tokenizer
from curata.session import materialize, spread


class OpenCapacities:
    """A segment tree that tells the smallest open remaining capacity of at least some size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.is_open = [False] * (2 * self.leaves)

    def mark(self, remaining: int, is_open: bool) -> None:
        node = remaining + self.leaves
        self.is_open[node] = is_open
        while node > 1:
            node //= 2
            self.is_open[node] = self.is_open[2 * node] or self.is_open[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        node = size + self.leaves
        while not self.is_open[node]:
            while node & 1:  # a right child: what follows it lies under an ancestor's sibling
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.is_open[2 * node])
        return node - self.leaves


@dataclass(frozen=True)
class Plan:
    """Where the pieces of each length go.

    Row i says that from piece number ``first_piece[i]`` of length ``length[i]`` on,
    ``each[i]`` pieces go into every sequence from ``sequence[i]`` on, starting at ``offset[i]``.
    """

    length: np.ndarray
    first_piece: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        row = np.searchsorted(self.length << 48 | self.first_piece, length << 48 | number, "right") - 1
        sequences, places = np.divmod(number - self.first_piece[row], self.each[row])
        return self.sequence[row] + sequences, self.offset[row] + places * length


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Plan:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``capacity``."""
    tree, runs, sequences, rows = OpenCapacities(capacity), defaultdict(list), 0, []

    def leave(remaining: int, first: int, n: int) -> None:
        if remaining and n:
            runs[remaining].append((first, n))
            tree.mark(remaining, True)

    for length in sorted(counts, reverse=True):
        placed, left, lines = 0, counts[length], []
        while left:
            room = tree.tightest(length)
            if room is None:  # open as many sequences as these pieces fill
                room, n = capacity, -(-left // (capacity // length))
                first, sequences = sequences, sequences + n
            else:
                first, n = runs[room].pop()
                tree.mark(room, bool(runs[room]))
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0  # fewer than a sequence takes
            lines.append((length, placed, each, first, capacity - room))
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), n - full - bool(rest))
            placed += full * each + rest
            left -= full * each + rest
        rows = lines + rows
    return Plan(*np.array(rows, np.int64).reshape(-1, 5).T)


@lru_cache(1)
def encoded_words(tokenizer_path: str) -> WordMemo:
    """The ids of words, packed and kept by the Python worker."""
    tokenizer = load_tokenizer(tokenizer_path)

    def encode(words: list[str]):
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (array("I", e.ids).tobytes() for e in found)

    return WordMemo(encode)


def tokenize_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token ids of all documents in pieces of at most ``capacity``.

    ``task`` and ``number`` tell the pieces of one length apart.
    """

    def tokenize(batches):
        memo, numbers, task = encoded_words(tokenizer_path), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        rows, size = [], 0
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, words in zip(batch.column(0), memo.of_texts(texts), strict=True):
                ids = b"".join(words) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    length = len(part) // 4
                    rows.append((doc_id.as_py(), piece, at // 4, length, part, task, numbers[length]))
                    numbers[length] += 1
                size += len(ids)
                if size > 8 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    schema = "id long, piece int, start long, length long, ids binary, task int, number long"
    texts = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(tokenize, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = ["id", "piece", "start", "length", "ids", "task", "number"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids and then ``end_id``.  Only documents longer than
    a sequence are cut.  Returns per piece: the document's id, ``piece`` from 0, ``start``
    (tokens of its document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset``.  Sequences have no gaps, and their ids run from 0.

    A null or empty text is the end token alone.  Rows with null or repeated ids are
    documents of their own.  An empty table gives no rows; other columns play no part.
    """
    pieces = materialize(tokenize_pieces(spread(documents), tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    tallies = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    tallies = materialize(tallies.withColumn("before", before), "piece-tallies")
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_decreasing(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = pieces.join(tallies.select("length", "task", "before"), ["length", "task"])
    placed = numbered.withColumn("place", place("length", F.col("number") + F.col("before")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "place.sequence_id", "place.offset")

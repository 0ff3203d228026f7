"""Remove passages that occurred earlier in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp key.  The keys of all
windows are counted across the corpus (see :mod:`curata.llm.ledger`); a window whose
word sequence also starts earlier, in a smaller document id or earlier in the same
document, is a repeat.  Overlapping repeats merge into maximal intervals of words, which
are removed.  The first occurrence of a passage always stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curata.llm import ledger
from curata.llm.words import byte_codes, hash_words, pack_keys, text_buffers, unpack_keys, window_hashes

LAST = np.iinfo(np.int64).max


class _Windows:
    """The windows of a chunk, rows in id order: their word positions and distinct keys."""

    def __init__(self, table: pa.Table, width: int):
        ids = table["id"].to_numpy() if not table["id"].null_count else table["id"].fill_null(LAST).to_numpy()
        self.table = table.take(np.argsort(ids, kind="stable"))
        self.ids = np.sort(ids)
        words = hash_words(*text_buffers(self.table["text"]), byte_codes())
        self.first, self.words = words.first, len(words.keys)
        hashed = window_hashes(words.keys, width)
        ends = np.repeat(self.first[1:], np.diff(self.first))[: len(hashed)]
        self.starts = np.flatnonzero(np.arange(len(hashed)) + width <= ends)
        hashed = hashed[self.starts]
        order = np.argsort(hashed, kind="stable")
        ranked = hashed[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        self.keys, self.at = ranked[new], order[new]  # by key; the first window of each

    def by_bucket(self, deal: ledger.Layout):
        """Each bucket's distinct windows, in the order in which they start."""
        edges = deal.bucket_edges(self.keys)
        for bucket in np.flatnonzero(np.diff(edges)):
            own = slice(edges[bucket], edges[bucket + 1])
            order = np.argsort(self.at[own])
            yield int(bucket), self.keys[own][order], self.at[own][order]


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """One row per document with the words left after removing repeated passages.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (array of ``start`` and
    ``end``: maximal intervals of word numbers, end exclusive) and ``kept`` (the words
    that stay, joined by one space).

    Null and empty texts have no words and are returned with zero counts.  Documents
    with fewer than ``width`` words stay whole.  Rows that share an id are compared in
    the order in which they are read; a null id counts as the largest.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    deal = ledger.layout(documents, text_col)

    def ask(table: pa.Table) -> pa.Table:
        windows = _Windows(table, width)
        rows = []
        owner = np.searchsorted(windows.first, windows.starts, "right") - 1
        for bucket, keys, at in windows.by_bucket(deal):
            docs, counts = np.unique(owner[at], return_counts=True)
            steps = np.diff(windows.ids[docs], prepend=0)
            rows.append((bucket, pack_keys(keys), steps.astype("<i8").tobytes(), counts.astype("<i4").tobytes()))
        columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
        chunk = table["chunk"][0].as_py()
        return pa.table(
            {
                "chunk": pa.array([chunk] * len(rows), pa.int32()),
                "bucket": pa.array(columns[0], pa.int32()),
                "keys": pa.array(columns[1], pa.binary()),
                "id_steps": pa.array(columns[2], pa.binary()),
                "counts": pa.array(columns[3], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        cells = [unpack_keys(x) for x in table["keys"].to_pylist()]
        ids = np.concatenate(
            [
                np.repeat(np.cumsum(np.frombuffer(s, "<i8")), np.frombuffer(c, "<i4"))
                for s, c in zip(table["id_steps"].to_pylist(), table["counts"].to_pylist(), strict=True)
            ]
        )
        keys = np.concatenate(cells)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        shared = shared[np.lexsort((ids[shared], keys[shared]))]
        later = np.zeros(len(keys), bool)
        later[shared[1:]] = keys[shared[1:]] == keys[shared[:-1]]
        edges = np.cumsum([0, *map(len, cells)])
        flags = [np.packbits(later[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "later": pa.array(flags, pa.binary())})

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _result([], [], [], [], [])
        windows = _Windows(table, width)
        repeat = np.ones(len(windows.starts), bool)  # but for the first of its kind in this chunk
        later = dict(zip(answers["bucket"].to_pylist(), answers["later"].to_pylist(), strict=True))
        for bucket, _, at in windows.by_bucket(deal):
            repeat[at] = np.unpackbits(np.frombuffer(later[bucket], np.uint8), count=len(at))
        starts = windows.starts[repeat]
        steps = np.bincount(starts, minlength=windows.words + 1) - np.bincount(starts + width, minlength=windows.words + 1)
        gone = np.cumsum(steps[: windows.words]) > 0
        removed, kept, first = [], [], windows.first
        for row, text in enumerate(windows.table["text"].to_pylist()):
            words = (text or "").encode().split()
            drop = gone[first[row] : first[row + 1]]
            if drop.any():
                edges = np.flatnonzero(np.diff(drop, prepend=False, append=False)).tolist()
                spans = list(zip(edges[::2], edges[1::2], strict=True))
                cuts = [0, *edges, len(words)]
                words = [w for a, b in zip(cuts[::2], cuts[1::2], strict=True) for w in words[a:b]]
                removed.append([{"start": a, "end": b} for a, b in spans])
            else:
                removed.append([])
            kept.append(b" ".join(words))
        totals = np.concatenate([[0], np.cumsum(gone)])
        return _result(windows.table["id"], np.diff(first), np.diff(totals[first]), removed, kept)

    return ledger.consult(
        documents,
        id_col,
        text_col,
        deal,
        ask,
        "chunk int, bucket int, keys binary, id_steps binary, counts binary",
        answer,
        "chunk int, bucket int, later binary",
        apply,
        "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept string",
    )


def _result(ids, n_words, n_removed, removed, kept) -> pa.Table:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else pa.array(ids, pa.int64())
    return pa.table(
        {
            "doc_id": ids,
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(removed, pa.list_(span)),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )

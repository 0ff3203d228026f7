"""Corpus-wide lookups for packed keys: chunks of texts ask, buckets of keys answer.

Counting every word or window of a corpus as one row each would shuffle several times
the corpus.  Here the texts are dealt into chunks of a few megabytes by a hash of their
id.  A chunk sends each distinct key once, packed into one binary cell per bucket of the
key space; a bucket sees all chunks' keys, decides, and sends one packed cell back to
every chunk.  Both kinds of groups have a bounded size, because keys and ids are hashed
and a chunk never sends a key twice, however often it occurs.

At n keys in all there are at most ``chunks * buckets`` cells and never more than n.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Layout:
    """How many chunks of texts and buckets (a power of two) of keys there are."""

    chunks: int
    bucket_bits: int

    def bucket_edges(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Where each bucket starts in sorted keys, with the end last; a bucket is the top bits."""
        if not self.bucket_bits:
            return np.array([0, len(sorted_keys)])
        tops = np.arange(1, 1 << self.bucket_bits, dtype=np.uint64) << np.uint64(64 - self.bucket_bits)
        return np.concatenate([[0], np.searchsorted(sorted_keys, tops), [len(sorted_keys)]])


def layout(documents: DataFrame, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> Layout:
    """Chunks of about ``chunk_bytes`` of text, and as many buckets, for these documents."""
    total = documents.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    return Layout(chunks, max(0, math.ceil(math.log2(chunks))))


def consult(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    deal: Layout,
    ask: Callable[[pa.Table], pa.Table],
    ask_schema: str,
    answer: Callable[[pa.Table], pa.Table],
    answer_schema: str,
    apply: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    more: dict[str, Column] | None = None,
) -> DataFrame:
    """Run ``ask`` on each chunk, ``answer`` on each bucket and ``apply`` on chunk and answers.

    ``ask`` and ``apply`` get the columns ``chunk``, ``id``, ``text`` and ``more``.  What ``ask``
    returns must hold ``chunk`` and ``bucket``; what ``answer`` returns must hold
    ``chunk``.  The exchange that deals the texts into chunks is planned once and used
    by both steps.
    """
    texts = documents.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(deal.chunks)).cast("int").alias("chunk"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        *(value.alias(name) for name, value in (more or {}).items()),
    )
    asked = texts.groupBy("chunk").applyInArrow(ask, ask_schema)
    answered = asked.groupBy("bucket").applyInArrow(answer, answer_schema)
    return texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(apply, schema)

"""Aligns the tokens that two tokenizers make of the same text, by their bytes.

The cumulative ends of both tokenizations are dictionary keys; the ends that both have
cut the text into groups, the smallest stretches that both tokenizers cover with whole
tokens.  Two tokens of a group are linked where their bytes overlap.  How telling a link
is follows from how many documents of the corpus hold it.

Both tokenizers start a new token at every space between two characters, so that a
common end lies there and a word's groups and links are the same wherever it stands.
They are worked out once per word and task (:mod:`curata.llm.word_memo`).

Every text is aligned once and stored with its links.  These are read twice: once to
count them, once to look the counts up.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.word_memo import WordMemo, load_tokenizer
from curata.llm.words import text_buffers
from curata.session import materialize, spread

BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIZES = struct.Struct("4q")
SIZE_NAMES = ["n_a", "n_b", "n_groups", "n_links"]
LINKS_AT_ONCE = 8_000_000
"""How many different links a task looks up at a time; further ones take another pass."""


def align(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """How many tokens of either list lie before each end that both share."""
    index_a, index_b = {end: i for i, end in enumerate(ends_a, 1)}, {end: i for i, end in enumerate(ends_b, 1)}
    return [(index_a[end], index_b[end]) for end in sorted(index_a.keys() & index_b.keys())]


def overlaps(ends_a: list[int], ends_b: list[int], i: int, j: int, stop: int) -> Iterator[tuple[int, int]]:
    """Positions of the tokens whose bytes overlap, from tokens i and j, which start together,
    to the first list's token ``stop``, where a group ends."""
    while i < stop:
        yield i, j
        end_i, end_j = ends_a[i], ends_b[j]
        i, j = i + (end_i <= end_j), j + (end_j <= end_i)


class Aligner:
    """Both tokenizers with the bytes of their tokens.

    ``path_a`` is a byte-level ``tokenizers`` file without a normalizer, whose ids are in the
    order of its merges; ``path_b`` is a SentencePiece model that puts a space before a text.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        codes = _byte_level_codes()
        vocabulary = load_tokenizer(path_a).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(codes.__getitem__, token)): i for token, i in vocabulary.items() if codes.keys() >= set(token)}
        self.a = Encoding("a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        self.length_a = {i: len(token) for token, i in ranks.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def words(self, words: list[str]):
        """Per word: numbers of tokens of both, groups and links, packed as four longs; groups as
        text; links as ``a << 15 | b``, packed.  None where the tokens' bytes differ from the word's."""
        for word, b in zip(words, self.b.encode(words, num_threads=1), strict=True):
            a = self.a.encode_ordinary(" " + word)
            part_b = [self.bytes_b[i] for i in b]
            if b"".join(part_b) != b" " + word.encode():  # the first tokenizer keeps every byte
                yield None
                continue
            ends_a, ends_b = list(accumulate([self.length_a[i] for i in a])), list(accumulate(map(len, part_b)))
            text, links, i, j, groups = [], [], 0, 0, align(ends_a, ends_b)
            for stop_a, stop_b in groups:
                if stop_a == i + 1 and stop_b == j + 1:
                    text.append(f"{a[i]}|{b[j]}")
                    links.append(a[i] << 15 | b[j])
                else:
                    text.append(f"{','.join(map(str, a[i:stop_a]))}|{','.join(map(str, b[j:stop_b]))}")
                    links.extend(a[x] << 15 | b[y] for x, y in overlaps(ends_a, ends_b, i, j, stop_a))
                i, j = stop_a, stop_b
            yield SIZES.pack(len(a), len(b), len(groups), len(links)), ";".join(text), array("I", links).tobytes()


@lru_cache(1)
def aligned_words(path_a: str, path_b: str) -> WordMemo:
    """What :class:`Aligner` gives for words, kept by the Python worker."""
    return WordMemo(Aligner(path_a, path_b).words)


def _byte_level_codes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


def align_texts(texts: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Sizes, groups and packed links of each text of ``id``, ``text``."""

    def work(batches):
        memo = aligned_words(*paths)
        for batch in batches:
            first, rows, size = 0, [], 0
            for found in memo.of_texts(text.as_py() for text in batch.column("text")):
                if None in found:
                    found = []
                sizes = np.frombuffer(b"".join([s for s, _, _ in found]), np.int64).reshape(-1, 4).sum(0)
                rows.append((*sizes.tolist(), ";".join([g for _, g, _ in found]), b"".join([x for _, _, x in found])))
                size += len(rows[-1][-1]) + len(rows[-1][-2])
                if size > 8 << 20 or first + len(rows) == batch.num_rows:
                    columns = [pa.array(column) for column in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(rows)), *columns], ["id", *SIZE_NAMES, "groups", "links"])
                    first, rows, size = first + len(rows), [], 0

    sizes = ", ".join(f"{name} long" for name in SIZE_NAMES)
    return texts.mapInArrow(work, f"id long, {sizes}, groups string, links binary")


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column of packed ones, and the row of each."""
    data, offsets = text_buffers(column)
    return data[offsets[0] : offsets[-1]].view(np.uint32), np.repeat(np.arange(len(column)), np.diff(offsets) // 4)


def _slices(batches, links: int = 500_000):
    """Batches of about so many links, for a worker that has no more words to align."""
    aligned_words.cache_clear()
    for batch in batches:
        step = max(1, batch.num_rows * links * 4 // max(batch["links"].nbytes, 1))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many documents each link occurs, and whether no other of its first token's
    links occurs in more: ``link``, ``n``, ``best``."""

    def count(batches):
        held, size = [], 0

        def tally():
            links, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"link": links.astype(np.int64), "n": n.astype(np.int64)})

        for batch in _slices(batches):
            links, rows = _links(batch["links"])
            each = np.sort(rows.astype(np.uint64) << np.uint64(32) | links)
            held.append(each[np.diff(each, prepend=~each[:1]) != 0].astype(np.uint32))  # once per text
            size += len(held[-1])
            if size > 4_000_000:
                yield tally()
                held, size = [], 0
        if held:
            yield tally()

    counts = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("link", 15)))
    return counts.withColumn("best", F.col("n") == highest)


def align_tokenizers(
    documents: DataFrame,
    path_a: str,
    path_b: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    links_at_once: int = LINKS_AT_ONCE,
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer A and a SentencePiece model B on all documents.

    Returns per document: its id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlapping pairs of tokens), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), ``n_best``
    (links whose document count is the highest of their A token) and ``count_sum`` (document
    counts of all links).

    A text that is null or empty, or that B does not keep byte by byte, has no tokens:
    zeros and empty ``groups``.  Such texts do not count for links.  Rows with null or
    repeated ids are documents of their own.  An empty table gives no rows; other columns
    play no part.
    """
    texts = spread(documents).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    aligned = materialize(align_texts(texts, (path_a, path_b)), "aligned")
    counts = materialize(count_links(aligned), "link-counts")
    parts = max(1, -(-counts.count() // links_at_once))
    zero = F.lit(0).cast("long")
    rows = aligned.withColumns({"n_best": zero, "count_sum": zero})
    for part in range(parts):  # one pass, unless there are more links than a task may hold
        table = counts.where(F.pmod(F.col("link"), F.lit(parts)) == part).toArrow().sort_by("link")
        link, best, n = (np.append(table[name].to_numpy().astype(np.int64), last) for name, last in (("link", 2**32 - 1), ("best", 0), ("n", 0)))
        shared = documents.sparkSession.sparkContext.broadcast((link.astype(np.uint32), best, n))
        rows = rows.mapInArrow(_scorer(shared), rows.schema)
        if part < parts - 1:
            rows = materialize(rows, "scored")
    return rows.select(F.col("id").alias(id_col), *SIZE_NAMES, "groups", "n_best", "count_sum")


def _scorer(shared):
    """Adds the counts of the shared links to each row."""

    def score(batches):
        known, best, n = shared.value  # ends with a link that no text has
        for batch in _slices(batches):
            links, rows = _links(batch["links"])
            links, where = np.unique(links, return_inverse=True)
            at = np.searchsorted(known, links)
            at[known[at] != links] = len(known) - 1
            for name, values in (("n_best", best), ("count_sum", n)):
                sums = np.bincount(rows, values[at][where], batch.num_rows).astype(np.int64)
                batch = batch.set_column(batch.schema.get_field_index(name), name, pc.add(batch[name], sums))
            yield batch

    return score

"""Byte-level byte-pair encoding of whole corpora, and decoding.

Texts are cut into pieces (words with their leading space, numbers, punctuation, white
space).  All distinct pieces of a few megabytes of text are then encoded together by
replaying the merges on them: an inverted index leads from each mergeable pair to the
positions where it stands, merges are applied in rank order to all their positions at
once, and only the neighbours of merged positions are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.llm.words import span_keys, text_buffers

GROUP_BYTES = 3 << 20
SLICE_BYTES = 1 << 17
NONE = np.iinfo(np.int32).max

SPACE, LETTER, NUMBER, OTHER = range(4)
#: All characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    first = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    out = np.select([first == "L", first == "N"], [LETTER, NUMBER], OTHER).astype(np.uint8)
    out[[ord(c) for c in WHITE_SPACE]] = SPACE
    return out


@dataclass(frozen=True)
class Merges:
    """A vocabulary as lookup arrays: which two tokens side by side form which token."""

    vocabulary: list[bytes]
    pairs: np.ndarray  # sorted; left id * 65536 + right id
    ranks: np.ndarray
    hasty: np.ndarray  # per token: it forms pairs that rank before the token itself
    classes: np.ndarray

    @staticmethod
    def load(path: str) -> Merges:
        """Read a rank file: a base64 token and its rank per line, ranks from 0 without gaps."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        if len(ranks) > 1 << 16 or sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps, up to 65536 tokens")
        found = sorted(
            (ranks[token[:cut]] << 16 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        pairs, to = (np.array(x, t) for x, t in zip(zip(*found, strict=True), (np.uint32, np.int32), strict=True))
        hasty = np.zeros(len(ranks), bool)
        for part in (pairs >> 16, pairs & 0xFFFF):
            hasty[part[to < part]] = True
        return Merges(sorted(ranks, key=ranks.get), pairs, to, hasty, character_classes())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or NONE."""
        key = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)


def split_pieces(text: str, row_ends: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pieces start, and the number of bytes, for rows joined to one text.

    Pieces are: 's 't 're 've 'm 'll 'd after a non-punctuation character; runs of
    letters, of numbers or of other characters, each with one space before it; and white
    space, whose last character is kept apart when more text follows.
    """
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = classes[code]
    n = len(code)
    opens = np.zeros(n + 4, bool)  # the first character of each row
    opens[0] = True
    opens[row_ends] = True
    same = np.zeros(n, bool)
    same[1:] = (kind[1:] == kind[:-1]) & ~opens[1:n]
    spaced = np.zeros(n, bool)
    spaced[1:] = (code[:-1] == 32) & ~opens[1:n]
    before_text = np.zeros(n, bool)
    before_text[:-1] = (kind[1:] != SPACE) & ~opens[1:n]
    start = np.where(kind == SPACE, ~same | before_text, ~same & ~spaced)
    ahead = np.concatenate([code, np.zeros(3, np.uint32)])
    for at in np.flatnonzero((code == 39) & start):
        one, two = chr(ahead[at + 1]), chr(ahead[at + 1]) + chr(ahead[at + 2])
        size = 2 if one in "stmd" else 3 if two in ("re", "ve", "ll") else 0
        if size and not opens[at + 1 : at + size].any():
            start[at + 1] = False
            if at + size < n:
                start[at + size] = True
    sizes = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
    ends = np.cumsum(sizes)
    return (ends - sizes)[start], ends[-1]


def replay(words: list[bytes], merges: Merges, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after the other, and where each word's ids start.

    ``known`` maps every token to its id; a word that is itself a token is not cut.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(sizes) - sizes
    single = np.array([known[bytes([b])] for b in range(256)], np.int32)
    token = single[np.frombuffer(b"".join(words), np.uint8)]
    n = len(token)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[first + sizes - 1] = -1
    before[first] = -1
    word = np.repeat(np.arange(len(words)), sizes)
    whole = np.fromiter((known.get(w, -1) for w in words), np.int32, len(words))
    done = whole >= 0
    token[done[word]] = -1
    token[first[done]] = whole[done]
    rank = np.full(n, NONE, np.int32)  # of the pair that starts at each position
    open_ = np.flatnonzero((after >= 0) & ~done[word])
    rank[open_] = merges.rank(token[open_], token[after[open_]])
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enter(places: np.ndarray) -> None:
        places = places[rank[places] != NONE]
        if not len(places):
            return
        places = places[np.argsort(rank[places], kind="stable")]
        ranks = rank[places]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(places)]
        for key, a, b in zip(ranks[edges[:-1]].tolist(), edges[:-1], edges[1:], strict=True):
            if key not in index:
                index[key] = []
                heapq.heappush(queue, key)
            index[key].append(places[a:b])

    enter(open_)
    while queue:
        made = heapq.heappop(queue)
        found = index.pop(made)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[rank[at] == made]
        if len(at) > 1:
            if merges.hasty[made]:  # a merge may open a pair that comes before the word's next one
                keep = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            else:  # of overlapping pairs, every other one
                free = np.concatenate([[True], after[at[:-1]] != at[1:]])
                run = np.arange(len(at)) - np.maximum.accumulate(np.where(free, np.arange(len(at)), 0))
                keep = run % 2 == 0
            later, at = at[~keep], at[keep]
        else:
            later = at[:0]
        right = after[at]
        beyond = after[right]
        token[at], token[right], rank[right] = made, -1, NONE
        after[at] = beyond
        has = beyond >= 0
        before[beyond[has]] = at[has]
        rank[at] = NONE
        rank[at[has]] = merges.rank(token[at[has]], token[beyond[has]])
        left = before[at]
        left = left[left >= 0]
        rank[left] = merges.rank(token[left], token[after[left]])
        enter(np.concatenate([at, left, later]))
    alive = token >= 0
    return token[alive], np.concatenate([[0], np.cumsum(alive)])[np.append(first, n)]


def _encode_rows(texts: pa.Array, merges: Merges, known: dict[bytes, int]) -> pa.Array:
    data, offsets = text_buffers(texts)
    keys, starts, stops = [], [], []
    row = 0
    while row < len(texts):  # slices of whole rows, so that temporary arrays stay small
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[end])
        if hi > lo:
            part = data[lo:hi]
            characters = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
            at, size = split_pieces(part.tobytes().decode(), characters[offsets[row + 1 : end + 1] - lo], merges.classes)
            starts.append(at + lo)
            stops.append(np.append(at[1:], size) + lo)
            keys.append(span_keys(data, starts[-1], stops[-1]))
        row = end
    if not keys:
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    starts, stops = np.concatenate(starts), np.concatenate(stops)
    _, sample, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    buffer = memoryview(data)
    words = [bytes(buffer[a:b]) for a, b in zip(starts[sample].tolist(), stops[sample].tolist(), strict=True)]
    ids, edges = replay(words, merges, known)
    counts = np.diff(edges)[which]
    ends = np.cumsum(counts)
    places = np.arange(ends[-1]) + np.repeat(edges[:-1][which] - (ends - counts), counts)
    pieces = np.searchsorted(starts, offsets)
    rows = np.concatenate([[0], ends])[pieces].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(rows), pa.array(ids[places], pa.int32()))


def encode(
    documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False
) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array of int) of each text, without special tokens.

    ``ranks_path`` is a file of base64 tokens and ranks that the calling process can read.
    ``with_decoded`` adds ``decoded``, the bytes that the ids stand for, in the same pass
    over the texts; :func:`decode` does so for stored ids.

    Null and empty texts have no ids.  Each row is encoded for itself, so repeated and
    null ids are kept as they are; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Merges.load(ranks_path))

    def run(batches):
        merges = shared.value
        known = {w: i for i, w in enumerate(merges.vocabulary)}
        tokens = pa.array(merges.vocabulary, pa.binary())
        for batch in batches:
            step = max(1, batch.num_rows * GROUP_BYTES // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = _encode_rows(part.column(1), merges, known)
                columns = {"doc_id": part.column(0), "ids": ids}
                if with_decoded:
                    columns["decoded"] = _join(ids, tokens)
                yield pa.RecordBatch.from_pydict(columns)
            pa.default_memory_pool().release_unused()

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>" + (", decoded binary" if with_decoded else ""))


def decode(ids: Column, ranks_path: str, documents: DataFrame) -> Column:
    """The bytes that an array of token ids stands for; null gives null."""
    shared = documents.sparkSession.sparkContext.broadcast(Merges.load(ranks_path).vocabulary)

    @F.arrow_udf(returnType=T.BinaryType())
    def join(column: pa.Array) -> pa.Array:
        return _join(column, pa.array(shared.value, pa.binary()))

    return join(ids)


def _join(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.Array:
    """Each list's tokens in a row: all tokens are laid out once, then cut where lists end."""
    cuts = ids.offsets.to_numpy()
    laid = tokens.take(ids.values.slice(cuts[0], cuts[-1] - cuts[0]))
    if not len(laid):
        return pc.if_else(ids.is_valid(), pa.scalar(b""), pa.scalar(None, pa.binary()))
    _, edges, data = laid.buffers()
    edges = np.frombuffer(edges, np.int32)[laid.offset :][cuts - cuts[0]]
    joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges), data])
    return pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.binary()))

"""A class-based bigram language model that scores whole texts.

Exchange clustering gives every word of the training texts the class that makes its
neighbours' classes likeliest.  A token's probability is

    P(class | previous class) * P(word | class)

The classes start from a small exchange on the driver over the most frequent words and,
for all others, their forms (length and last character).  Then the whole vocabulary moves
in rounds: blocks of texts tell buckets of the vocabulary beside which classes each word
stands, a bucket moves each of its words to the class that suits it best, and the blocks
learn the new classes.  No word is left out, and only tables of classes by classes meet
in one place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm import ledger
from curata.llm.words import byte_codes, hash_words, pack_keys, text_buffers, unpack_keys
from curata.session import materialize

FORMS = 16
END_FORM = FORMS - 1
END = np.uint64(0xE11D << 40 | END_FORM)
PIECE_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
LEAVE = 2.0
"""How much likelier (natural logarithm) another class must make a word's neighbours than the
class where it started, so that chance does not scatter words that occur once or twice."""


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lower-cased words and an end token after each text; the row of each.

    The low four bits of a key tell the word's form.
    """
    data, offsets = text_buffers(texts)
    words = hash_words(data, offsets, byte_codes(fold_case=True))
    length = np.digitize(words.stops - words.starts, [4, 7, 10])
    last = data[words.stops - 1]
    letter = (last >= 0x80) | ((last | 0x20) >= ord("a")) & ((last | 0x20) <= ord("z"))
    form = length * 3 + np.where(letter, 0, np.where(last == ord("."), 1, 2))
    keys = words.keys & ~np.uint64(FORMS - 1) | form.astype(np.uint64)
    rows = np.arange(len(offsets) - 1)
    return np.insert(keys, words.first[1:], END), np.insert(words.owners(), words.first[1:], rows)


def _pieces(batches):
    """A task's rows as tables of about PIECE_BYTES."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * (PIECE_BYTES // 2) // max(batch.nbytes, 1))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            size += held[-1].nbytes
            if size >= PIECE_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def frequent_words(texts: DataFrame, share: float) -> np.ndarray:
    """Sorted keys of the words that hold at least ``share`` of all tokens.

    Lossy counting: a piece of the corpus only reports words that hold a tenth of the
    share within it, so that totals fall short by a tenth of the share at most.  Every
    word over the share is found, and none under nine tenths of it.
    """

    def count(batches):
        for piece in _pieces(batches):
            keys, _ = tokens(piece["text"])
            words, counts = np.unique(keys, return_counts=True)
            often = counts >= share / 10 * len(keys)
            words = np.append(words[often].view(np.int64), np.int64(0))  # 0: all tokens
            yield pa.RecordBatch.from_pydict({"word": words, "n": np.append(counts[often], len(keys))})

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    most = math.ceil(1 / (share * 0.9)) + 1  # no more words than this can hold the share
    rows = counted.orderBy(F.desc("n"), "word").limit(most).collect()
    total = max((r.n for r in rows if r.word == 0), default=0)
    words = np.array([r.word for r in rows if r.word and r.n >= total * share * 0.9], np.int64).view(np.uint64)
    return np.sort(words[words != END])


def units_of(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The unit of each token: its form, or FORMS and up for frequent words."""
    if not len(frequent):
        return (keys & np.uint64(FORMS - 1)).astype(np.int64)
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, at + FORMS, (keys & np.uint64(FORMS - 1)).astype(np.int64))


def unit_bigrams(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other unit in the texts, which all start after an end."""
    n = FORMS + len(frequent)

    def count(batches):
        seen = np.zeros(n * n, np.int64)
        for piece in _pieces(batches):
            unit = units_of(tokens(piece["text"])[0], frequent)
            before = np.concatenate([[END_FORM], unit[:-1]])
            seen += np.bincount(before * n + unit, minlength=n * n)
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": seen[cells]})

    out = np.zeros(n * n, np.int64)
    summed = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out[summed["cell"].to_numpy(np.int64)] = summed["n"].to_numpy(np.int64)
    return out.reshape(n, n)


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """The class of each unit, by moving one unit at a time to the class that suits it best.

    What grows with every move is the mutual information of adjacent classes; it ends
    when a sweep over all units moves none, or after ``sweeps``.
    """
    n = len(bigrams)
    weight = bigrams.sum(0) + bigrams.sum(1)
    by_weight = np.argsort(-weight, kind="stable")
    own = np.empty(n, np.int64)
    own[by_weight] = np.arange(n) % classes
    member = np.zeros((n, classes))
    member[np.arange(n), own] = 1
    joint = member.T @ bigrams @ member
    diagonal = np.arange(classes)

    def g(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = False
        for u in by_weight[weight[by_weight] > 0]:
            after, before, self_ = bigrams[u] @ member, bigrams[:, u] @ member, bigrams[u, u]
            k = own[u]
            after[k] -= self_
            before[k] -= self_
            joint[k] -= after
            joint[:, k] -= before
            joint[k, k] -= self_
            gain = (g(joint + after) - g(joint)).sum(1) + (g(joint + before[:, None]) - g(joint)).sum(0)
            cell = joint[diagonal, diagonal]
            gain += g(cell + after + before + self_) - g(cell + after) - g(cell + before) + g(cell)
            rows, columns = joint.sum(1), joint.sum(0)
            gain -= g(rows + after.sum() + self_) - g(rows) + g(columns + before.sum() + self_) - g(columns)
            best = k if gain.max() <= gain[k] + 1e-6 else int(gain.argmax())
            member[u, k], member[u, best], own[u] = 0, 1, best
            joint[best] += after
            joint[:, best] += before
            joint[best, best] += self_
            moved |= best != k
        if not moved:
            break
    return own


@dataclass(frozen=True)
class Seeds:
    """Where the words start: the classes of frequent words and of the forms of all others."""

    frequent: np.ndarray
    own: np.ndarray
    joint: np.ndarray

    @staticmethod
    def fit(texts: DataFrame, share: float, classes: int) -> Seeds:
        """Fit on all rows of a table whose only column is ``text``."""
        frequent = frequent_words(texts, share)
        bigrams = unit_bigrams(texts, frequent)
        own = exchange_classes(bigrams, classes)
        member = np.eye(classes, dtype=np.int64)[own]
        packed = frequent & np.uint64((1 << 56) - 1)
        order = np.argsort(packed)
        own[FORMS:] = own[FORMS:][order]
        return Seeds(packed[order], own, member.T @ bigrams @ member)

    def classes_of(self, words: np.ndarray) -> np.ndarray:
        """The first class of each packed word."""
        return self.own[units_of(words, self.frequent)]


def transitions(joint: np.ndarray) -> np.ndarray:
    """P(class | previous class) from counts of adjacent classes, smoothed by how frequent classes are."""
    plain = (joint.sum(0) + 1) / (joint.sum() + len(joint))
    return (joint + 50 * plain) / (joint.sum(1, keepdims=True) + 50)


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, their low bytes first, which compresses well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


BLOCK = "block long, ids array<long>, training array<boolean>, sizes array<long>, words binary, edges array<long>, tokens binary"
ASKED = "block long, bucket int, words binary, cells binary, kinds binary, counts binary, joint array<long>"
ANSWERED = "block long, bucket int, classes binary, counts binary, totals array<long>"
READ = "doc_id long, training boolean, n_tokens long, n_known long, weight double, classes binary"


def token_blocks(documents: DataFrame, deal: ledger.Layout) -> DataFrame:
    """The texts of ``id``, ``training``, ``text`` as blocks: distinct words, and each token's place among them.

    ``edges`` tells where the words of each bucket start.
    """

    def split(batches):
        block = TaskContext.get().partitionId() << 32
        for piece in _pieces(batches):
            keys, rows = tokens(piece["text"])
            words, at = np.unique(keys, return_inverse=True)
            packed = pa.compress(_pack(at), "zstd", asbytes=True)
            sizes = np.bincount(rows, minlength=piece.num_rows)
            row = (block, piece["id"].to_pylist(), piece["training"].to_pylist(), sizes, pack_keys(words), deal.bucket_edges(words), packed)
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            names = [column.split()[0] for column in BLOCK.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)
            block += 1

    return documents.mapInArrow(split, BLOCK)


def _places(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """The place of each token's word among the block's words, and the number of tokens of each text."""
    sizes = np.array(block["sizes"], np.int64)
    return _unpack(pa.decompress(block["tokens"], 4 * int(sizes.sum()), "zstd", asbytes=True)), sizes


def _adjacent(own: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other; the first text follows the last one's end."""
    return np.bincount(np.roll(own, 1).astype(np.int64) * classes + own, minlength=classes * classes)


def neighbours(block: dict, own: np.ndarray, classes: int) -> pa.Table:
    """How often each word of a block stands after and before each class in training texts.

    ``own`` has the classes of the block's words.  There is a row for each bucket, and one
    for bucket -1 with the counts of adjacent classes.
    """
    at, sizes = _places(block)
    at = at[np.repeat(np.array(block["training"], bool), sizes)]
    seen = own[at]
    near = np.concatenate([at * 2 * classes + np.roll(seen, 1), at * 2 * classes + classes + np.roll(seen, -1)])
    near, counts = np.unique(near, return_counts=True)
    word, kind = np.divmod(near, 2 * classes)
    kind, edges = kind.astype(np.min_scalar_type(2 * classes - 1)), np.array(block["edges"])
    cells = np.bincount(word, minlength=edges[-1])
    rows = [(-1, None, None, None, None, _adjacent(seen, classes))]
    cuts = np.searchsorted(word, edges)
    for bucket in np.flatnonzero(np.diff(edges)):
        (a, b), (c, d) = edges[bucket : bucket + 2], cuts[bucket : bucket + 2]
        rows.append((bucket, block["words"][7 * a : 7 * b], _pack(cells[a:b]), kind[c:d].tobytes(), _pack(counts[c:d]), None))
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    columns = [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)]
    names = [column.split()[0] for column in ASKED.split(", ")]
    return pa.table([pa.array([block["block"]] * len(rows), pa.int64()), *columns], names)


def best_classes(seeds: Seeds, joint: np.ndarray, classes: int):
    """Moves each word of a bucket to the class that makes its neighbours' classes likeliest."""
    step = np.log(transitions(joint))
    likely = np.vstack([step - np.log(joint.sum(0) + 1), step.T])  # after a class, before a class

    def choose(table: pa.Table) -> pa.Table:
        parts = [unpack_keys(x) for x in table["words"].to_pylist()]
        words, at = np.unique(np.concatenate(parts), return_inverse=True)
        cells, counts = (np.concatenate([_unpack(x) for x in table[name].to_pylist()]) for name in ("cells", "counts"))
        kind = np.frombuffer(b"".join(table["kinds"].to_pylist()), np.min_scalar_type(2 * classes - 1))
        word, first = np.repeat(at, cells), seeds.classes_of(words)
        own, best = first.copy(), np.full(len(words), -np.inf)
        for k in range(classes):
            fit = np.bincount(word, counts * likely[kind, k], len(words)) - LEAVE * (first != k)
            own[fit > best], best = k, np.maximum(fit, best)
        total = np.bincount(word, counts * (kind < classes), len(words)).astype(np.int64)
        totals = np.concatenate([np.bincount(own, total, classes), np.bincount(own, total > 0, classes)]).astype(np.int64)
        own, edges = own.astype(kind.dtype)[at], np.cumsum([0, *map(len, parts)])
        cuts = list(zip(edges[:-1], edges[1:], strict=True))
        return pa.table(
            {
                "block": table["block"],
                "bucket": table["bucket"],
                "classes": pa.array([own[a:b].tobytes() for a, b in cuts], pa.binary()),
                "counts": pa.array([_pack(total[at[a:b]]) for a, b in cuts], pa.binary()),
                "totals": pa.array([totals, *[None] * (len(cuts) - 1)], pa.list_(pa.int64())),
            }
        )

    return choose


def _sum_arrays(table: DataFrame, column: str, size: int) -> np.ndarray:
    """The sums of equal places of an array column."""
    out = np.zeros(size, np.int64)
    for place, total in table.select(F.posexplode(column).alias("i", "n")).groupBy("i").agg(F.sum("n")).collect():
        out[place] = total
    return out


def cluster_words(blocks: DataFrame, seeds: Seeds, classes: int, rounds: int) -> DataFrame:
    """Move all words ``rounds`` times; the last classes and the training counts of each block's words."""
    code = np.min_scalar_type(2 * classes - 1)

    def start(batches):
        for batch in batches:
            for block in batch.to_pylist():
                yield from neighbours(block, seeds.classes_of(unpack_keys(block["words"])), classes).to_batches()

    def again(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        own = np.frombuffer(b"".join(answers.sort_by("bucket")["classes"].to_pylist()), code)
        return neighbours(blocks.to_pylist()[0], own.astype(np.int64), classes)

    asked, joint = blocks.mapInArrow(start, ASKED), seeds.joint
    for turn in range(rounds):
        if turn:
            asked = materialize(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(again, ASKED), "neighbours")
            joint = _sum_arrays(asked.where("bucket = -1"), "joint", classes * classes).reshape(classes, classes)
        moved = asked.where("bucket >= 0").groupBy("bucket").applyInArrow(best_classes(seeds, joint, classes), ANSWERED)
        answers = materialize(moved, "word-classes")
    return answers


def score_texts(
    documents: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    share: float = 0.002,
    classes: int = 24,
    rounds: int = 2,
) -> DataFrame:
    """Score every text with a model learned from the rows where ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training), ``train_tokens``, ``unigram_score`` and ``score``
    (log10 probabilities of the text, by word counts alone and by the class model) and
    ``perplexity`` per token.

    All training words are clustered, in ``rounds`` over the whole vocabulary; words with
    at least ``share`` of the tokens only start from a class of their own.

    Null and empty texts consist of their end.  A null ``training`` counts as false.
    Rows are scored one by one, so repeated ids give repeated rows.  Without training
    rows, all words are unknown.  Other columns are ignored.
    """
    train = F.coalesce(training, F.lit(False))
    texts = documents.select(F.col(id_col).cast("long").alias("id"), train.alias("training"), F.col(text_col).alias("text"))
    seeds = Seeds.fit(texts.where("training").select("text"), share, classes)
    blocks = materialize(token_blocks(texts, ledger.layout(documents, text_col, BUCKET_BYTES)), "token-blocks")
    answers = cluster_words(blocks, seeds, classes, rounds)
    code = np.min_scalar_type(2 * classes - 1)

    def read(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = blocks.to_pylist()[0], answers.sort_by("bucket")
        at, sizes = _places(block)
        own = np.frombuffer(b"".join(answers["classes"].to_pylist()), code)[at]
        counts = np.concatenate([_unpack(x) for x in answers["counts"].to_pylist()])
        rows, edges, n = np.repeat(np.arange(len(sizes)), sizes), np.cumsum([0, *sizes]), len(sizes)
        return pa.table(
            {
                "doc_id": pa.array(block["ids"], pa.int64()),
                "training": pa.array(block["training"], pa.bool_()),
                "n_tokens": sizes,
                "n_known": np.bincount(rows, (counts > 0)[at], n).astype(np.int64),
                "weight": np.bincount(rows, np.log10(counts + 0.1)[at], n),
                "classes": pa.array([own[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
            }
        )

    def count(batches):
        for batch in batches:
            own = np.frombuffer(b"".join(batch["classes"].to_pylist()), code)
            yield pa.RecordBatch.from_arrays([pa.array([_adjacent(own, classes)], pa.list_(pa.int64()))], ["joint"])

    found = materialize(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(read, READ), "text-classes")
    adjacent = found.where("training").select("classes").mapInArrow(count, "joint array<long>")
    step = np.log10(transitions(_sum_arrays(adjacent, "joint", classes * classes).reshape(classes, classes)))
    mass, kinds = _sum_arrays(answers, "totals", 2 * classes).reshape(2, classes)
    train_tokens = int(mass.sum())
    every, within = np.log10(train_tokens + 0.1 * (kinds.sum() + 1)), np.log10(mass + 0.1 * (kinds + 1))

    def score(batches):
        for batch in batches:
            sizes, weight = batch["n_tokens"].to_numpy(), batch["weight"].to_numpy()
            own = np.frombuffer(b"".join(batch["classes"].to_pylist()), code)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            scored = weight + np.bincount(rows, step[np.roll(own, 1), own] - within[own], len(sizes))
            columns = {name: batch[name] for name in ("doc_id", "training", "n_tokens", "n_known")}
            yield pa.RecordBatch.from_pydict(
                columns
                | {
                    "train_tokens": np.full(len(sizes), train_tokens),
                    "unigram_score": weight - sizes * every,
                    "score": scored,
                    "perplexity": 10 ** np.minimum(-scored / sizes, 300),
                }
            )

    return found.mapInArrow(
        score,
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
        "unigram_score double, score double, perplexity double",
    )

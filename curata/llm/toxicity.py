"""A toxicity classifier that does not react to neutral mentions of groups of people.

A logistic model over the words of a text and their first letters is trained on labelled
texts.  For every labelled text that names a group, counterfactual texts put another
group, or a word for people in general, in its place; the training loss also penalises
any change of score between them.  The model therefore learns what is said, not of whom.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.llm.words import byte_codes, hash_words, text_buffers
from curata.session import materialize

#: Terms that can take each other's place; the last of each line is neutral.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "religious"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "people"),
    ("black", "white", "asian", "latino", "african", "european", "indigenous", "local"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer", "married"),
    ("woman", "man", "girl", "boy", "person"),
    ("women", "men", "girls", "boys", "persons"),
    ("immigrant", "refugee", "foreigner", "native", "resident"),
    ("immigrants", "refugees", "foreigners", "natives", "residents"),
    ("disabled", "blind", "deaf", "autistic", "healthy"),
)
PREFIXES = (4, 5)
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
LABELLED_ROWS = 20_000
FEATURES = 4096
SLICE_BYTES = 4 << 20


def features(texts: pa.Array | pa.ChunkedArray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature key) pairs: lower-cased words and their beginnings.

    With ``among`` (sorted keys), only those, as positions in it.
    """
    words = hash_words(*text_buffers(texts), byte_codes(NOT_LETTERS, fold_case=True), PREFIXES)
    owner = words.owners()
    rows, keys = [], []
    for own in (words.keys, *words.prefixes):
        if among is None:
            held = own != 0
            keys.append(own[held])
        elif len(among):
            at = np.minimum(np.searchsorted(among, own), len(among) - 1)
            held = among[at] == own
            keys.append(at[held].astype(np.uint64))
        else:
            continue
        rows.append(owner[held])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new]


def _parts(batch: pa.RecordBatch):
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    return (batch.slice(at, step) for at in range(0, batch.num_rows, step))


def telling_features(texts: DataFrame, most: int = FEATURES) -> np.ndarray:
    """Keys of the features whose presence depends on the label beyond chance (G-test).

    ``texts`` has ``label`` and ``text``.  Every task counts its own texts, and at most
    ``most`` keys reach the caller.
    """

    def count(batches):
        for batch in batches:
            for part in _parts(batch):
                label = part.column(0).to_numpy(zero_copy_only=False)
                row, key = features(part.column(1))
                keys, at = np.unique(key, return_inverse=True)
                seen, bad = np.bincount(at, minlength=len(keys)), np.bincount(at, label[row], minlength=len(keys))
                yield pa.RecordBatch.from_pydict(
                    {  # key 0 stands for all texts
                        "key": np.append(keys.view(np.int64), 0),
                        "seen": np.append(seen, len(label)).astype(np.int64),
                        "bad": np.append(bad, label.sum()).astype(np.int64),
                    }
                )

    counted = texts.mapInArrow(count, "key long, seen long, bad long").groupBy("key").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    counted = materialize(counted.where("seen > 1 or key = 0"), "features")
    total = counted.where("key = 0").first()
    if total is None or total.bad in (0, total.seen):
        return np.zeros(0, np.uint64)
    share = total.bad / total.seen
    gain = F.lit(0.0)
    for hits, size in ((F.col("bad"), F.col("seen")), (total.bad - F.col("bad"), total.seen - F.col("seen"))):
        for cell, part in ((hits, share), (size - hits, 1 - share)):
            gain += F.when(cell > 0, 2 * cell * F.log(cell / (size * part))).otherwise(0.0)
    best = counted.where("key != 0").select("key", gain.alias("gain")).where("gain > 16").orderBy(F.desc("gain"), "key").limit(most)
    return np.array([r.key for r in best.collect()], np.int64).view(np.uint64)


def _held_features(texts: DataFrame, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels of all texts, and (row, position in ``keys``) of those features that they have."""

    def read(batches):
        for batch in batches:
            for part in _parts(batch):
                row, at = features(part.column(1), keys)
                edges = np.searchsorted(row, np.arange(part.num_rows + 1))
                cells = [at[a:b].astype("<i4").tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cells, pa.binary())], ["label", "held"])

    rows = texts.mapInArrow(read, "label int, held binary").toArrow()
    held = [np.frombuffer(x, "<i4") for x in rows["held"].to_pylist()]
    owner = np.repeat(np.arange(len(held)), [len(x) for x in held])
    return rows["label"].to_numpy(), owner, np.concatenate(held) if held else np.zeros(0, np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature key (sorted)."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(
        documents: DataFrame,
        labels: DataFrame,
        limit: int = LABELLED_ROWS,
        fairness: float = 5.0,
        terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    ) -> ToxicityModel:
        """Train on ``documents`` (doc_id, text) that have a ``label`` of 0 or 1 in ``labels``.

        At most ``limit`` labelled texts are used, chosen by a hash of their id.  Without
        labels of both kinds, every text gets the share of label 1 as its score.
        ``fairness`` weighs the penalty on score changes between counterfactual texts.
        """
        chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
        texts = documents.join(F.broadcast(chosen), "doc_id").select("label", "text")  # at most ``limit`` ids
        flat = [t for group in terms for t in group]
        term_row, term_key = features(pa.array(flat))
        keys = np.unique(np.concatenate([telling_features(texts), term_key]))
        label, row, at = _held_features(texts, keys)
        n = len(label)
        if not n or label.min() == label.max():
            share = (label.sum() + 0.5) / (n + 1) if n else 0.0
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))))
        own = [np.searchsorted(keys, term_key[term_row == i]) for i in range(len(flat))]
        swaps = _swaps(terms, own, row, at, n)
        weights, bias = np.zeros(len(keys)), float(np.log(label.mean() / (1 - label.mean())))
        first, second = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
        for step in range(1, 401):  # Adam on the whole set
            score = 1 / (1 + np.exp(-(np.bincount(row, weights[at], minlength=n) + bias)))
            error = (score - label) / n
            slope = np.append(np.bincount(at, error[row], minlength=len(keys)) + 2e-4 * weights, error.sum())
            for count, plus, minus in swaps:
                change = 2 * fairness * count / n * (weights[plus].sum() - weights[minus].sum())
                np.add.at(slope, plus, change)
                np.add.at(slope, minus, -change)
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            weights, bias = weights - move[:-1], bias - float(move[-1])
        return ToxicityModel(keys, weights, bias)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        row, at = features(texts, self.keys)
        total = np.bincount(row, self.weights[at.astype(np.int64)], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    def score(self, text: Column) -> Column:
        """The probability of label 1 for a text column."""

        @F.arrow_udf(returnType=T.DoubleType())
        def run(texts: pa.Array) -> pa.Array:
            step = max(1, len(texts) * SLICE_BYTES // max(texts.nbytes, 1))
            parts = [self.scores(texts.slice(at, step)) for at in range(0, len(texts), step)]
            return pa.array(np.concatenate(parts) if parts else np.zeros(0))

        return run(text)


def _swaps(terms, own, row, at, n) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """How many labelled texts name each term, with the features each swap adds and takes away."""
    out, offset = [], 0
    for group in terms:
        for i in range(len(group)):
            word = own[offset + i]
            hits = np.bincount(row[np.isin(at, word)], minlength=n) >= len(word)
            for j in range(len(group)):
                if i != j and hits.any():
                    other = own[offset + j]
                    out.append((int(hits.sum()), np.setdiff1d(other, word), np.setdiff1d(word, other)))
        offset += len(group)
    return out


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    training: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    **fit,
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic is likelier) of every text.

    ``training`` is a condition on ``labels`` that tells which rows to learn from (all,
    by default); further arguments go to :meth:`ToxicityModel.fit`.

    Null and empty texts get the score of a text without any telling word.  Labels that
    are null or belong to no document are skipped, and repeated labels count each time.
    Rows are scored one by one; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known if training is None else known.where(training)
    chosen = known.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    model = ToxicityModel.fit(texts, chosen, **fit)
    return texts.select("doc_id", model.score(F.col("text")).alias("score"))

"""Groups of near-duplicate texts by b-bit MinHash and exact set comparison.

A text's set holds its distinct shingles of consecutive lower-cased words.  Texts with
equal sets are one node from then on.  Each node keeps the low ``BITS`` bits of its
minima, packed into a few integers.  Bands of whole minima put nodes into buckets, and
nodes that share buckets form a cluster of candidates.  Within a cluster, the packed
signatures estimate the similarity of two sets by counting bits; pairs that may reach the
threshold are confirmed on their full sets, unless a chain of confirmed links already
joins them.

Clusters are compared in blocks of bounded size.  A cluster of several blocks compares
each block with itself and with the cluster's first node; only nodes that are then not
joined to the first node are taken to all other blocks.  A group of copies therefore
costs about one comparison per copy, however large it is.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.components import connected_components
from curata.llm.words import byte_codes, hash_words, mix, text_buffers, window_hashes
from curata.session import materialize

BANDS, ROWS, BITS = 32, 6, 2
HASHES = BANDS * ROWS
PLANE = HASHES // 64
BLOCK_BYTES = 4 << 20
TEXT_SLICE = 4 << 20

_random = np.random.default_rng(71)
FLIPS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle keys; a shorter text is one shingle, no words are none."""
    words = hash_words(*text_buffers(texts), byte_codes(fold_case=True))
    keys, first = words.keys, words.first
    windows = window_hashes(keys, shingle)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= shingle:
            out.append(np.unique(windows[a : b - shingle + 1]))
        elif b > a:
            out.append(window_hashes(keys[a:b], b - a) + np.uint64(b - a))
        else:
            out.append(keys[:0])
    return out


def minima(keys: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of keys."""
    short = (keys >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 1024):
        values = np.bitwise_xor.outer(FLIPS, short[at : at + 1024])
        values *= FACTORS[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out


def _sketches(shingle: int):
    def run(batches):
        for batch in batches:
            step = max(1, batch.num_rows * TEXT_SLICE // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                sets = shingle_sets(part.column(1), shingle)
                low = np.array([minima(x) for x in sets])
                bands = mix((low.reshape(-1, BANDS, ROWS) * BAND_FACTORS).sum(axis=2, dtype=np.uint64))
                bits = [np.packbits(low >> k & 1, axis=1).view("<i8") for k in range(BITS)]
                prints = [[int(f(x).sum(dtype=np.uint64)) - (1 << 63) for x in sets] for f in (mix, lambda x: mix(~x))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column(0),
                        "n_shingles": np.array([len(x) for x in sets]),
                        "print_a": pa.array(prints[0], pa.int64()),
                        "print_b": pa.array(prints[1], pa.int64()),
                        "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                        "signature": pa.array(list(np.concatenate(bits, axis=1)), pa.list_(pa.int64())),
                    }
                )

    return run


def agreement(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of a packed signature to others, corrected for chance.

    Unequal minima still agree in all their BITS low bits once in 2**BITS cases.
    """
    differ = one ^ many
    planes = reduce(np.bitwise_or, (differ[:, k * PLANE : (k + 1) * PLANE] for k in range(BITS)))
    equal = 1 - np.bitwise_count(planes.view(np.uint64)).sum(axis=1) / HASHES
    return (equal - 0.5**BITS) / (1 - 0.5**BITS)


def _least_agreement(percent: int) -> float:
    """What a pair at the threshold exceeds but once in a few million cases.

    All chance agreements may fail to occur, which is what very small sets can do.
    """
    share = percent / 100
    return (share - 5 * math.sqrt(share * (1 - share) / HASHES) - 0.5**BITS) / (1 - 0.5**BITS)


def _confirm(percent: int, shingle: int):
    """For each block: links that join its searching rows to rows of other groups."""
    least = _least_agreement(percent)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("block", "ascending"), ("node", "ascending")])
        cluster, block = table["cluster"].to_numpy(), table["block"].to_numpy()
        node, joined, search = table["node"].to_numpy(), table["joined"].to_numpy(), table["search"].to_numpy()
        signature = np.array(table["signature"].to_pylist(), np.int64).reshape(len(node), -1)
        sets = shingle_sets(table["text"], shingle)
        size = np.array([len(x) for x in sets])
        edges = np.flatnonzero((np.diff(cluster) != 0) | (np.diff(block) != 0)) + 1
        links = []
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(node)], strict=True):
            group = joined[a:b].copy()
            for r in np.flatnonzero(search[a:b]):
                other = np.flatnonzero(group != group[r])
                if not len(other):
                    continue
                small, large = np.minimum(size[a + r], size[a + other]), np.maximum(size[a + r], size[a + other])
                other = other[100 * small >= percent * large]
                like = agreement(signature[a + r], signature[a + other])
                for at in np.argsort(-like, kind="stable"):
                    if like[at] < least:
                        break
                    i = other[at]
                    if group[i] == group[r]:
                        continue
                    common = len(np.intersect1d(sets[a + r], sets[a + i], assume_unique=True))
                    if 100 * common >= percent * (size[a + r] + size[a + i] - common):
                        links.append((node[a + r], node[a + i]))
                        group[group == group[i]] = group[r]
        one, two = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(two, pa.int64())})

    return run


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Each document's group of near duplicates, linked by Jaccard similarity of shingles.

    Two documents are linked when their sets' intersection has at least ``percent``
    hundredths of their union.  Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id that can be reached over links.

    Texts that are null, empty or only white space have no shingles and are linked with
    nothing.  Rows that share an id count as one document with the links of each.  Rows
    with a null id are returned with a null component.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(
        texts.mapInArrow(
            _sketches(shingle),
            "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, signature array<long>",
        ),
        "sketches",
    )
    prints = ["print_a", "print_b", "n_shingles"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy(*prints).agg(F.min("doc_id").alias("node"))
    nodes = materialize(nodes, "nodes")
    banded = filled.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", *prints], "left_semi")
    member = banded.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    shared = member.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    met = member.join(shared, "bucket").groupBy("node").agg(F.min("least").alias("first"), F.collect_set("least").alias("least"))
    # A node's buckets meet in one node: in a large group nearly all these links are the same for every member.
    near = met.select(F.explode(F.array_union("least", F.array("node"))).alias("node"), "first").distinct()
    clusters = connected_components(near).withColumnRenamed("component", "cluster")

    signed = filled.select(F.col("doc_id").alias("node"), "signature").dropDuplicates(["node"])
    own_text = texts.withColumnRenamed("doc_id", "node")
    rows = materialize(own_text.join(clusters.join(signed, "node"), "node"), "candidates")
    sizes = rows.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks"))
    sizes = materialize(sizes, "clusters")
    bins = max(1, sizes.agg(F.sum("blocks")).first()[0] or 0)
    rows = rows.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    def compare(blocks: DataFrame) -> DataFrame:
        dealt = blocks.select(
            F.pmod(F.xxhash64("cluster", "block"), F.lit(math.ceil(bins / 2))).alias("bin"),
            *("cluster", "block", "node", "joined", "search", "signature", "text"),
        )
        return dealt.groupBy("bin").applyInArrow(_confirm(percent, shingle), "a long, b long")

    own = rows.withColumns({"joined": F.col("node"), "search": F.lit(True)})
    elsewhere = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block"))
    first = own.where("node = cluster and blocks > 1").withColumn("block", F.explode(elsewhere))
    links = materialize(compare(own.unionByName(first)), "links")

    wide = rows.where("blocks > 1")
    if not wide.isEmpty():  # what a cluster's first node does not reach yet is taken to all blocks
        reached = connected_components(links).withColumnRenamed("component", "joined")
        wide = wide.join(reached, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
        rest = wide.where("joined != cluster").withColumn("search", F.lit(True))
        open_ = rest.select("cluster").distinct()
        still = wide.join(open_, "cluster", "left_semi").withColumn("search", F.lit(False))
        more = compare(still.unionByName(rest.withColumn("block", F.explode(elsewhere))))
        links = links.unionByName(materialize(more, "links"))
    groups = connected_components(links)
    named = nodes.join(groups, "node", "left").select(*prints, F.coalesce("component", "node").alias("component"))
    found = sketches.select("doc_id", *prints).join(named, prints, "left")
    return found.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )

import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from curata.llm.alignment import align_tokenizers
from curata.llm.word_memo import BETWEEN_WORDS, WordMemo, split_words, word_lists

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, paths):
    """Align whole texts, token by token, and compare every pair of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b), strict=True)]
        if not text or b"".join(parts_b) != whole:
            found.append(None)
            continue
        ends_a, at = [], 0
        for size in (len(t) for t in a.encode(" " + text, add_special_tokens=False).tokens):  # one character per byte
            ends_a.append(at := at + size)
        ends_b = list(accumulate(map(len, parts_b)))
        starts_a, starts_b = [0, *ends_a], [0, *ends_b]
        links = [(x, y) for i, x in enumerate(ids_a) for j, y in enumerate(ids_b) if max(starts_a[i], starts_b[j]) < min(ends_a[i], ends_b[j])]
        shared = sorted(set(ends_a) & set(ends_b))
        groups, before = [], 0
        for end in shared:
            sides = ([str(x) for x, e in zip(ids, ends, strict=True) if before < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
            groups.append("|".join(map(",".join, sides)))
            before = end
        found.append((len(ids_a), len(ids_b), links, groups))
    counts = Counter(pair for f in found if f for pair in set(f[2]))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for f in found:
        n_a, n_b, links, groups = f or (0, 0, [], [])
        telling = sum(counts[pair] == best[pair[0]] for pair in links)
        rows.append((n_a, n_b, len(groups), len(links), telling, sum(counts[pair] for pair in links), ";".join(groups)))
    return rows


# made up for the test
TEXTS = [
    "Readers of the ordinance disagreed, of course.",
    "Readers of the ordinance disagreed, of course.",
    "ordinance  of\n\tthe 1234 <|endoftext|> </s> naïve Straßenbahnhöfe",
    " leading and trailing ",
    "漢字 and \U0001f600 é \x00\x1c mixed",
    "already ▁marked",
    "x" * 3000 + " unbrokenlinesoftext" * 40,
    "",
    None,
    " ",
]


@pytest.mark.parametrize("links_at_once", [1_000_000, 40])
def test_alignment_equals_brute_force(documents, paths, links_at_once):
    table = documents(list(enumerate(TEXTS)))
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in align_tokenizers(table, *paths, links_at_once=links_at_once).collect()}
    assert got == dict(enumerate(brute_force(TEXTS, paths)))
    assert got[0] == got[1]


def test_null_and_repeated_ids_keep_their_rows(documents, paths):
    got = align_tokenizers(documents([(None, "one text"), (None, None), (3, "one text"), (3, "another")]), *paths).collect()
    assert sorted((r.doc_id is None, r.n_a) for r in got) == [(False, 1), (False, 2), (True, 0), (True, 2)]


def test_empty_table(documents, paths):
    assert align_tokenizers(documents([]), *paths).collect() == []


def test_words_join_to_the_text_and_a_full_memo_starts_again():
    text = "a  b c\n d " * 30
    parts = list(word_lists(text, slice_chars=7))
    assert len(parts) > 1
    assert " ".join(w for part in parts for w in part) == text
    memo = WordMemo(lambda words: [w.upper() for w in words], limit=2)
    assert list(memo.of_texts(["a b a", None, "c d e a"], batch_words=2)) == [["A", "B", "A"], [], ["C", "D", "E", "A"]]
    assert BETWEEN_WORDS.split("a b") == ["a", "b"]


@pytest.mark.parametrize("text", ["a b\nc d", "a  b", " a b", "a b ", "a \nb c", "a\n b c", "a\u3000 b c", "a \x1fb c", "a\tb c", "é b", " "])
def test_words_split_only_between_two_other_characters(text):
    assert split_words(text) == BETWEEN_WORDS.split(text)


def test_texts_are_aligned_only_once(documents, paths, spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = documents(list(enumerate(TEXTS))).select("doc_id", "text")
    assert align_tokenizers(table.mapInArrow(seen, table.schema), *paths).count() == len(TEXTS)
    assert read.value == len(TEXTS)

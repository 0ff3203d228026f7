import os
import random

import tiktoken
from pyspark.sql import functions as F

from curata.llm.byte_bpe import Merges, decode, encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_match_a_word_by_word_encoder_and_decode_to_the_text(documents):
    rng = random.Random(6)
    texts = [None, "", " ", "it's 'sup ''s 's's I'll  x\n\n y  ", "\x1c\x1d a", "½²Ⅷ 12ab", "a" * 3000, "ab" * 500, "<|endoftext|>"]
    for letters in ("ab'slrev \n1!é😀\t　", "aehtinos "):
        texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(300)]
    vocabulary = Merges.load(RANKS).vocabulary
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    encoded = encode(documents(list(enumerate(texts))), RANKS, with_decoded=True)
    rows = encoded.select("*", decode(F.col("ids"), RANKS, encoded).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text), text
        assert bytes(row.back).decode() == bytes(row.decoded).decode() == text


def test_decoding_stored_ids(spark):
    stored = spark.createDataFrame([(0, [1, 2]), (1, None), (2, []), (3, [2])], "n INT, ids ARRAY<INT>").coalesce(1)
    vocabulary = Merges.load(RANKS).vocabulary
    rows = stored.select("n", decode(F.col("ids"), RANKS, stored).alias("back")).orderBy("n").collect()
    assert [r.back for r in rows] == [vocabulary[1] + vocabulary[2], None, b"", vocabulary[2]]


def test_empty_table(documents):
    assert encode(documents([]), RANKS).count() == 0

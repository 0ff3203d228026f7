import bisect
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curata.llm.packing import best_fit_decreasing, pack_documents


def one_by_one(lengths, capacity):
    """Best-fit decreasing over single pieces: how many sequences it opens."""
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        opened += room == capacity
        if room > length:
            bisect.insort(rooms, room - length)
    return opened


def check_sequences(places, capacity):
    """Every sequence is filled from 0 without gaps, up to its capacity at most."""
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_plan_equals_best_fit_over_single_pieces():
    rng = random.Random(4)
    for _ in range(200):
        capacity = rng.choice([1, 2, 7, 64, 100])
        lengths = sorted(rng.randint(1, capacity) for _ in range(rng.randrange(1, 150)))
        counts = Counter(lengths)
        numbers = np.concatenate([np.arange(counts[n]) for n in sorted(counts)])
        places = best_fit_decreasing(counts, capacity).places(np.array(lengths), numbers)
        assert check_sequences(zip(*places, lengths, strict=True), capacity) == one_by_one(lengths, capacity)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_are_packed_whole(documents, tokenizer_path):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    words = ["the", "Ordinance", "naïve", "2031,", "it's\n", "  ", "漢字", "of"]  # made up for the test
    texts = [None, "", " ", "same", "same", "long " * 300, *(" ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(80))]
    rows = [(i if i % 9 else None, text) for i, text in enumerate(texts)] + [(5, "same")]
    got = pack_documents(documents(rows), tokenizer_path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    want = Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in rows)
    pieces = Counter()
    for (i, ids), n in want.items():
        for piece, at in enumerate(range(0, len(ids), 64)):
            pieces[i, piece, at, ids[at : at + 64]] += n
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == pieces
    assert all(r.length == len(r.ids) // 4 for r in got)
    opened = check_sequences([(r.sequence_id, r.offset, r.length) for r in got], 64)
    assert opened == one_by_one([r.length for r in got], 64)


def test_empty_table(documents, tokenizer_path):
    assert pack_documents(documents([]), tokenizer_path).collect() == []

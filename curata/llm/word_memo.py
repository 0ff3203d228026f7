"""Results of a costly function of single words, remembered for the words of a task.

Tokenizers split a text before every space that stands between two other characters, and
never join what such a space separates.  A text can therefore be encoded word by word,
and a word that was met before costs one dictionary access.  Memos that are made by a
cached function live as long as their Python worker and serve all its tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Collection, Iterable, Iterator

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
RARE_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
SLICE_CHARS = 1 << 20


def split_words(text: str) -> list[str]:
    """Split at ``BETWEEN_WORDS``; a plain split, which is faster, does where no space touches another."""
    words = text.split(" ")
    plain = all(words) and "\n " not in text and " \n" not in text and not any(c in text for c in RARE_SPACES)
    return words if plain else BETWEEN_WORDS.split(text)


def word_lists(text: str | None, slice_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The words of a text between single spaces, about ``slice_chars`` characters at a time.

    Joining all words with one space gives the text again; an empty or missing text has
    no words.
    """
    at = 0
    while text and at < len(text):
        cut = BETWEEN_WORDS.search(text, at + slice_chars)
        stop = cut.start() if cut else len(text)
        yield split_words(text[at:stop])
        at = stop + 1


class WordMemo:
    """Knows what ``compute`` gives for the words met lately, 1 to 2 times ``limit`` of them.

    Words are kept in two generations.  When the newer one is full the older one is
    forgotten, but for the words that were met again since.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.newer: dict = {}
        self.older: dict = {}

    def of_texts(self, texts: Iterable[str | None], batch_words: int = 200_000) -> Iterator[list]:
        """For every text, the results of all its words in order.

        New words are computed together for about ``batch_words`` words of text.
        """
        waiting, done, size = [], [], 0

        def fill() -> None:
            for (found, _), results in zip(waiting, self.of_lists([words for _, words in waiting]), strict=True):
                found.extend(results)
            waiting.clear()

        for text in texts:
            done.append([])
            for words in word_lists(text):
                waiting.append((done[-1], words))
                size += len(words)
                if size >= batch_words:
                    fill()
                    size = 0
            if not waiting:
                yield from done
                done = []
        fill()
        yield from done

    def learn(self, words: set[str]) -> None:
        """Have the results of all these words in the newer generation."""
        missing = words.difference(self.newer)
        if missing and len(self.newer) + len(missing) > self.limit:
            self.newer, self.older = {}, self.newer
            missing = words
        new = missing.difference(self.older)
        self.newer.update((w, self.older[w]) for w in missing - new)
        if new:
            new = list(new)
            self.newer.update(zip(new, self.compute(new), strict=True))

    def of_lists(self, lists: list[list[str]]) -> list[list]:
        """The results of the words of each list."""
        self.learn(set().union(*lists))
        return [list(map(self.newer.__getitem__, words)) for words in lists]


def load_tokenizer(path: str):
    """A ``tokenizers`` file, for use on the one core that a task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)

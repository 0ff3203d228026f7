"""Find credentials in texts by their form and by how hard they are to guess.

Three patterns find assigned secrets, access keys and long hexadecimal tokens.  Beyond
those, whatever text puts in place of a credential ("the password is ...") is a secret if
it takes many guesses.  The number of guesses is that of the cheapest way to put the value
together from words, dates, repeats, keyboard walks and characters tried one by
one, found by dynamic programming over the value.  Words are those that guessers try first and then
the most frequent ones of the corpus, so that ordinary sentences take few guesses.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.session import materialize

KINDS = ("assign", "access", "hex", "guess")
_KEYWORD = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token", "api"))
_KEYWORD += "_?[kK][eE][yY]"
ASSIGN = re.compile(rf"""({_KEYWORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
_NAME = "[A-Za-z0-9_-]"
#: A name that holds a keyword anywhere (DB_PWD, aws_secret_access_key), and its value.
CONTEXT = re.compile(
    rf"""(?<!{_NAME})(?:{_NAME}*?api\x20key{_NAME}*+|(?={_NAME}*?(?:pass(?:word|wd|phrase|code|key|(?![a-z]))|pwd|secret|token|credential|api[_-]?key)){_NAME}*+)["']?"""
    r"""(?:[ \t]*(?:=>|[:=])[ \t]*|[ \t]+(?:is|was)[ \t]+)["'`]?([^\s"'`<>]{6,})""",
    re.IGNORECASE | re.ASCII,
)
HINTS = ("passw", "secret", "token", "apikey", "api_key")
MORE_HINTS = ("pass", "pwd", "credential", "api key", "api-key")

#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password 123456 qwerty admin welcome letmein secret login master monkey dragon football baseball iloveyou "
    "sunshine princess shadow superman batman trustno hello freedom whatever test guest root user changeme default "
    "example sample dummy none null true false your token key value placeholder summer winter spring autumn love "
    "pass access private public server database abc the and for"
).split()
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "0987654321", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d|(?:19|20)\d\d")
LEET = str.maketrans("@430$517!", "aaeosslti")

_steps = {(a, b) for row in WALKS for line in (row, row[::-1]) for a, b in zip(line, line[1:], strict=False)}


#: Defaults for the words of the corpus that count as such: how many, and in how many texts they occur.
MOST_WORDS, LEAST_TEXTS = 50_000, 3
WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]{3,24}(?![^\W\d_])")
HELD_WORDS = 1 << 18


@dataclass(frozen=True)
class Dictionary:
    """log10 of each word's rank, and the lengths that words have."""

    costs: dict[str, float]
    lengths: list[int]

    @staticmethod
    def of(words: Iterable[str]) -> Dictionary:
        """COMMON_WORDS and then ``words``, the most frequent first."""
        ranked = dict.fromkeys([*COMMON_WORDS, *words])
        return Dictionary({w: math.log10(i + 2) for i, w in enumerate(ranked)}, sorted({len(w) for w in ranked}))


COMMON = Dictionary.of(())


def corpus_words(texts: DataFrame, most: int = MOST_WORDS, least_texts: int = LEAST_TEXTS) -> list[str]:
    """Up to ``most`` words that occur in most texts, of a table whose only column is the text.

    Words of the same frequency are all taken or all left out.  The executors pick the
    words, so that no more than ``most`` of them reach the driver.  Rarer words take more
    guesses, as if they were spelled out; so do all that occur in fewer than ``least_texts``.

    What stands in place of a credential is not counted, so that a secret does not become
    a word by being there.
    """

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(set(WORD.findall(_without_values(text.as_py() or "").lower())))
                if len(seen) >= HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted.where(F.col("n") >= least_texts), "words")
    magnitude = F.floor(F.log2("n") * 64)
    held = Window.orderBy(F.desc("magnitude"))  # a few thousand rows, however large the corpus is
    sizes = counted.groupBy(magnitude.alias("magnitude")).agg(F.count("*").alias("words"))
    fits = sizes.withColumn("words", F.sum("words").over(held)).where(F.col("words") <= most)
    least = fits.agg(F.min("magnitude")).first()[0]
    if least is None:
        return []
    return [r.word for r in sorted(counted.where(magnitude >= least).collect(), key=lambda r: (-r.n, r.word))]


def _without_values(text: str) -> str:
    lower = text.lower()
    return CONTEXT.sub(" ", text) if any(h in lower for h in (*HINTS, *MORE_HINTS)) else text


def _character_cost(c: str) -> float:
    """log10 of the size of the set that a character is tried from."""
    if "0" <= c <= "9":
        return 1.0
    if "a" <= c <= "z" or "A" <= c <= "Z":
        return 1.415
    return 1.52 if c < "\x80" else 2.0


def guess_cost(value: str, words: Dictionary = COMMON, enough: float = math.inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    A long value ends early once every way to go on costs ``enough``, which is then returned.
    """
    n = len(value)
    lower = value.lower() if len(value.lower()) == n else value
    plain = lower.translate(LEET)
    dates = {m.start(): m.end() for m in DATE.finditer(value)}
    best = [0.0] + [math.inf] * n
    run = walk = 0
    check = 64
    for i in range(n):
        at = best[i]
        if i == check:  # every segmentation has a part that ends here or later
            if min(best[i:]) >= enough:
                return enough
            check *= 2
        best[i + 1] = min(best[i + 1], at + _character_cost(value[i]))
        for size in words.lengths:
            if i + size > n:
                break
            for text, more in ((lower, 0.0), (plain, 0.3)):
                cost = words.costs.get(text[i : i + size])
                if cost is not None:
                    more += 0.3 if value[i : i + size] != lower[i : i + size] else 0.0
                    best[i + size] = min(best[i + size], at + cost + more)
        if i in dates:
            best[dates[i]] = min(best[dates[i]], at + 4.6)
        if i >= run:  # a run of one character, or a walk over neighbouring keys, begins here
            run = i + 1
            while run < n and value[run] == value[i]:
                run += 1
        if i >= walk - 1:
            walk = i + 1
            while walk < n and (lower[walk - 1], lower[walk]) in _steps:
                walk += 1
        for end, cost in ((run, _character_cost(value[i])), (walk, 1.7)):
            if end - i >= 3:
                best[end] = min(best[end], at + cost + math.log10(end - i))
        for size in (2, 3, 4):  # a short block said again and again
            end = i + size
            while value[end : end + size] == value[i : i + size] and end + size <= min(n, i + 64):
                end += size
            if end > i + size:
                block = sum(map(_character_cost, value[i : i + size]))
                best[end] = min(best[end], at + block + math.log10((end - i) / size))
    return best[n]


def find_secrets(text: str | None, least_cost: float = 8.0, words: Dictionary = COMMON) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in code points, by start, then kind."""
    if not text:
        return []
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(h in lower for h in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(h in lower for h in (*HINTS, *MORE_HINTS)):
        base = sorted((a, b) for a, _, b in found)
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            end -= len(m[1]) - len(m[1].rstrip(".,;:!?)"))
            if end - start < 6 or any(a < end and start < b for a, b in base):
                continue
            if guess_cost(text[start:end], words, least_cost) >= least_cost:
                found.append((start, 3, end))
    return sorted(found)


def secret_spans(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_cost: float = 8.0,
    most_words: int = MOST_WORDS,
    least_texts: int = LEAST_TEXTS,
) -> DataFrame:
    """``doc_id`` and ``spans`` (array of ``kind``, ``start`` and ``end`` in code points) of every text.

    Kinds are ``assign``, ``access``, ``hex`` and ``guess``; the last are values in the
    place of a credential that overlap none of the others and take at least
    ``10 ** least_cost`` guesses.  Null and empty texts have no spans.  Rows are searched
    one by one, so repeated and null ids are kept; other columns are ignored.  The texts
    are read twice, first for their words (:func:`corpus_words`, which takes ``most_words``
    and ``least_texts``).
    """
    words = Dictionary.of(corpus_words(documents.select(F.col(text_col)), most_words, least_texts))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches):
        for batch in batches:
            texts = batch.column(1)
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(texts[i].as_py(), least_cost, words)]
                for i in range(len(texts))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")

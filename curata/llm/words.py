"""Words of UTF-8 text columns as 64-bit keys, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Every word gets a 64-bit polynomial key of its bytes, so that
operators can compare words, shingles and windows without holding strings.  Work runs
over slices of about a hundred kilobytes, whatever the length of a single text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def byte_codes(separators: bytes = WHITE_SPACE, fold_case: bool = False) -> np.ndarray:
    """A code per byte value: 0 for separators, otherwise a fixed random 64-bit number.

    With ``fold_case``, A-Z share the codes of a-z; no other letter is folded.
    """
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit keys over all their bits (a bijection)."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    own = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), own


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n + 1:
        size = max(n + 1, SLICE_BYTES + SLICE_BYTES // 4)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _slices(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Byte ranges of about SLICE_BYTES that never cut a word."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + SLICE_BYTES, end)
        if stop < end:
            row_end = int(offsets[np.searchsorted(offsets, stop)])
            while stop < row_end:  # the next separator, unless the text ends before it
                window = is_word[data[stop : min(stop + 4096, row_end)]]
                gap = int(np.argmin(window))
                if not window[gap]:
                    stop += gap
                    break
                stop += len(window)
        yield at, stop
        at = stop


@dataclass(frozen=True)
class Words:
    """The words of a column in order.

    ``first`` has the index of each row's first word, with the number of words last;
    ``starts`` and ``stops`` are byte positions.
    """

    keys: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    prefixes: list[np.ndarray]

    def owners(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, prefixes: tuple[int, ...] = ()) -> Words:
    """Find and hash all words.

    ``prefixes`` asks for further keys over the first so many bytes of every word; a word
    that is not longer has the key 0 there.
    """
    is_word = codes != 0
    keys: list[np.ndarray] = []
    spans: list[tuple[np.ndarray, np.ndarray]] = []
    more: list[list[np.ndarray]] = [[] for _ in prefixes]
    for lo, hi in _slices(data, offsets, is_word):
        part = data[lo:hi]
        inside = is_word[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        rows = offsets[np.searchsorted(offsets, lo, "left") : np.searchsorted(offsets, hi, "right")] - lo
        begins, ends = rows[rows < hi - lo], rows[rows > 0] - 1
        first[begins], last[ends] = inside[begins], inside[ends]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(hi - lo)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[part] * up[: hi - lo], out=total[1:])
        keys.append(mix((total[stop] - total[start]) * down[start]))
        for n, out in zip(prefixes, more, strict=True):
            cut = np.minimum(start + n, stop)
            out.append(np.where(cut < stop, mix((total[cut] - total[start]) * down[start] + np.uint64(n)), np.uint64(0)))
        spans.append((start + lo, stop + lo))
    if not keys:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, [none] * len(prefixes))
    starts, stops = (np.concatenate(x) for x in zip(*spans, strict=True))
    return Words(np.concatenate(keys), np.searchsorted(starts, offsets), starts, stops, [np.concatenate(x) for x in more])


def window_hashes(keys: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp keys of every ``width`` consecutive entries (none if there are fewer).

    The polynomial of a window is put together from those of its power-of-two parts, so
    a width of 20 takes six vector operations instead of 20.
    """
    if len(keys) < width:
        return np.zeros(0, np.uint64)
    out, done, block, size, left = None, 0, keys, 1, width
    while left:
        shift = np.uint64(pow(int(_BASE), size, 1 << 64))
        if left & 1:
            if out is None:
                out = block
            else:
                n = len(keys) - done - size + 1
                out = out[:n] * shift + block[done : done + n]
            done += size
        left >>= 1
        if left:
            n = len(block) - size
            block = block[:n] * shift + block[size : size + n]
            size *= 2
    return mix(out[: len(keys) - width + 1])


def pack_keys(keys: np.ndarray) -> bytes:
    """The low 56 bits of each key, 7 bytes apiece."""
    return np.ascontiguousarray(keys, "<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """The inverse of :func:`pack_keys`."""
    out = np.zeros((len(packed) // 7, 8), np.uint8)
    out[:, :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
    return out.view("<u8").ravel()


def span_keys(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Keys of the bytes between each start and stop; spans are in order and may touch."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = byte_codes(separators=b"")
    lo, hi = int(starts[0]), int(stops[-1])
    up, down = _power_tables(hi - lo)
    total = np.zeros(hi - lo + 1, np.uint64)
    np.cumsum(codes[data[lo:hi]] * up[: hi - lo], out=total[1:])
    return mix((total[stops - lo] - total[starts - lo]) * down[starts - lo])

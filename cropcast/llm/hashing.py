"""Hash the words of Arrow text columns with NumPy, many documents at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are spread out at a time; each takes up to 100 bytes of memory meanwhile.
PIECE = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, 0x5851F42D4C957F2D, np.uint64))
_FAR_POWERS = np.cumprod(np.full(1 << 17, 0x2545F4914F6CDD1D, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def byte_values(is_word) -> np.ndarray:
    """A number for each byte: 0 outside words, the same for both cases of A-Z."""
    numbers = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values = np.array([numbers[b + 32 if 65 <= b <= 90 else b] for b in range(256)], np.uint64)
    return np.where([is_word(b) for b in range(256)], values, np.uint64(0))


#: Words are what stands between white space (space, tab, line feed and the like).
SPACED = byte_values(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
PLAIN = byte_values(lambda b: b >= 0x80 or chr(b).isalnum())


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `size` bytes of text, or of one row with a longer text.

    Hashes take several times the memory of their texts, so a worker's memory
    depends on this size and not on how many rows Spark hands over at a time.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0)
        ends, start = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the bounds of each text in them; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, bounds


def hash_words(column: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the bounds of each text in them.

    Texts are worked on in pieces that end between words, so only a piece's
    bytes are spread out at a time, however long a text is.
    """
    data, bounds = text_bytes(column)
    if not len(column) or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    hashes, places = [], []
    start, end = int(bounds[0]), int(bounds[-1])
    while start < end:
        stop = min(start + PIECE, end)
        while stop < end:
            gaps = np.flatnonzero(values[data[start:stop]] == 0)
            edge = int(bounds[np.searchsorted(bounds, stop, "right") - 1])
            cut = max(edge, start + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut > start:
                stop = cut
                break
            stop = min(stop + PIECE, end)
        spread = values[data[start:stop]]
        inside = spread != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[np.searchsorted(bounds, start):np.searchsorted(bounds, stop)] - start
        first[edges] = inside[edges]
        opens = np.flatnonzero(first[inside])
        if len(opens):
            spread = spread[inside]
            lengths = np.diff(np.append(opens, len(spread)))
            at = np.arange(len(spread)) - np.repeat(opens, lengths)
            weight = _POWERS[at & 4095]
            if lengths.max() > 4096:
                weight = weight * _FAR_POWERS[(at >> 12) % len(_FAR_POWERS)]
            hashes.append(mix(np.add.reduceat(spread * weight, opens)))
            places.append(np.flatnonzero(first) + start)
        start = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)

"""Cutting batches of texts into segments, each distinct segment once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
# The last byte of white space beyond ASCII in UTF-8, and the bytes that may stand before it.
_LAST_OF_SPACE = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_BEFORE_LAST = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


@dataclass
class Segments:
    """``texts[i]`` is the concatenation of ``distinct[which[cuts[i]:cuts[i + 1]]]``."""

    distinct: pa.BinaryArray
    which: pa.Int32Array
    cuts: np.ndarray


def cut(texts: pa.Array, begins: Callable[[np.ndarray, np.ndarray], np.ndarray], prefix: bytes = b"") -> Segments:
    """Cut texts (UTF-8, null for empty) where ``begins`` is true. It gets all bytes, and whether each ends its text.

    ``prefix`` goes before every text that is not empty.
    """
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, "<i4", len(texts) + 1, 4 * texts.offset).astype(np.int64)
    codes = np.frombuffer(data, np.uint8, int(at[-1] - at[0]), int(at[0])) if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    if prefix:
        full = np.diff(at) > 0
        codes = np.insert(codes, np.repeat(at[:-1][full], len(prefix)), np.tile(np.frombuffer(prefix, np.uint8), full.sum()))
        at = at + np.concatenate(([0], np.cumsum(full) * len(prefix)))
    ends = np.zeros(len(codes), bool)
    ends[at[1:][np.diff(at) > 0] - 1] = True
    start = begins(codes, ends) if len(codes) else ends  # begins gets one byte or more
    start[at[:-1][np.diff(at) > 0]] = True
    first = np.flatnonzero(start)
    bounds = np.append(first, len(codes)).astype("<i4")
    pieces = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(codes))])
    encoded = pieces.dictionary_encode()
    return Segments(encoded.dictionary, encoded.indices, np.searchsorted(first, at))


def portions(batch: pa.RecordBatch, size: int, text: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of up to ``size`` bytes of text (the column at ``text``), besides each slice's first row."""
    number = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(batch)]
    return (batch.slice(i, j - i) for i, j in zip(bounds, bounds[1:]))


def after_visible(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Before each space that follows something visible, where no usual tokenizer has a token that goes across."""
    begins = codes == SPACE
    begins[1:] &= codes[:-1] > SPACE
    begins[2:] &= ~(_LAST_OF_SPACE[codes[1:-1]] & _BEFORE_LAST[codes[:-2]])
    return begins


def text_sums(values: np.ndarray, segments: Segments) -> np.ndarray:
    """For each text, the sum of the ``values`` of its segments."""
    sums = np.concatenate((np.zeros(1, np.int64), np.cumsum(values[segments.which.to_numpy()])))
    return sums[segments.cuts[1:]] - sums[segments.cuts[:-1]]


def chosen_of_texts(chosen: np.ndarray, segments: Segments) -> pa.ListArray:
    """For each text, those of its segments that are ``chosen`` among the distinct ones."""
    which = segments.which.to_numpy()
    places = chosen[which] if len(which) else np.zeros(0, bool)
    offsets = np.concatenate(([0], np.cumsum(places)))[segments.cuts].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), segments.distinct.take(pa.array(which[places])))


class Recent:
    """Results for segments seen lately: up to ``size`` new ones and as many before them, however many a batch has."""

    def __init__(self, size: int = 250_000, longest: int = 64):
        self.size, self.longest = size, longest
        self.new: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def results(self, segments: list[bytes], compute: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """A result for each segment; ``compute`` gives those that aren't known, in order."""
        out = list(map(self.new.get, segments))
        missing = [i for i, x in enumerate(out) if x is None]
        names = [segments[i] for i in missing]
        found = list(map(self.old.get, names))
        unknown = [k for k, x in enumerate(found) if x is None]
        for k, x in zip(unknown, compute([names[k] for k in unknown]) if unknown else []):
            found[k] = x
        for i, x in zip(missing, found):
            out[i] = x
        if len(self.new) >= self.size:
            self.new, self.old = {}, self.new
        short = ((s, x) for s, x in zip(names, found) if len(s) <= self.longest)
        self.new.update(islice(short, self.size - len(self.new)))
        return out


def listed(segments: pa.BinaryArray) -> list[bytes]:
    """The segments as Python objects; by way of numpy this takes a fraction of the time."""
    return segments.to_numpy(zero_copy_only=False).tolist()


def expanded(values: pa.LargeBinaryArray, segments: Segments) -> tuple[memoryview, np.ndarray]:
    """The values of all segments one after the other, and where those of each text begin."""
    data = values.take(segments.which)
    _, offsets, content = data.buffers()
    return memoryview(content or b""), np.frombuffer(offsets, "<i8", len(data) + 1)[segments.cuts]


def joined(results: list[bytes], segments: Segments) -> tuple[memoryview, list[int]]:
    """Like ``expanded``, for a list of results."""
    data, at = expanded(pa.array(results, pa.large_binary()), segments)
    return data, at.tolist()

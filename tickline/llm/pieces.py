"""SentencePiece encoding and decoding in batches.

Each distinct word of a batch is segmented once; where no piece goes across two characters, a word ends. Words of equal length advance together: the
hashes of all their substrings probe the table of the vocabulary, and a Viterbi pass keeps,
for each position of each word, the piece that ends the best path there.

In a unigram model the best path has the largest sum of scores. A model of merges (BPE) has one
right path, on which every two neighbours would also stay two pieces if they stood alone; all
other steps are ruled out. Shorter words are merged step by step instead, which takes less time for
them but grows with the square of their length. All give the ids of the ``sentencepiece`` library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.common import prepare_workers
from tickline.llm.segments import SPACE, Recent, cut, joined, listed

MARK = "▁"  # the library's sign for a space
UNIGRAM, BPE = 1, 2
_PRIME = 0x100000001B3
_RECENT = 50_000  # words whose ids a worker keeps, and as many before them
_SEEN = 1 << 20  # places of the tables of pieces and of compatible neighbours
_SHORT = 48  # bytes of a word up to which its pieces are merged step by step


def _powers(n: int) -> np.ndarray:
    out = np.ones(n + 1, np.uint64)
    out[1:] = np.uint64(_PRIME)
    return np.cumprod(out)


def _codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit number for each byte value, so that sums of powers spread well."""
    return _BYTES[data]


_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) | np.uint64(1)


def _place(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def _character(c: str) -> int:
    """A character's UTF-8 bytes as a number."""
    return int.from_bytes(c.encode(), "big")


def _characters(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters that begin at some places of a text, as ``_character`` gives them."""
    lead = codes[at]
    out = lead.astype(np.uint64)
    for k, first in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        more = np.flatnonzero(lead >= first)
        out[more] = out[more] << np.uint64(8) | codes[at[more] + k]
    return out


@dataclass
class Vocabulary:
    """The pieces of a model as UTF-8 with plain spaces; ids index all lists."""

    pieces: list[bytes]
    scores: np.ndarray
    usable: np.ndarray  # ordinary pieces
    byte_ids: np.ndarray  # id of each byte's own piece, or the unknown piece
    kind: int
    prefix: bool  # a space goes before each text

    def __post_init__(self):
        ids = np.flatnonzero(self.usable)
        size = max((len(self.pieces[i]) for i in ids), default=1)
        self.powers = _powers(size + 1)
        self.hashes = np.zeros(len(self.pieces), np.uint64)
        self.sizes = np.array([len(p) for p in self.pieces], np.int64)
        for i in ids:
            h = np.uint64(0)
            codes = _BYTES[np.frombuffer(self.pieces[i], np.uint8)]
            h = (codes * self.powers[len(codes) - 1::-1][:len(codes)]).sum(dtype=np.uint64)
            self.hashes[i] = h
        order = ids[np.argsort(self.hashes[ids], kind="stable")]
        self.table = np.full(_SEEN, -1, np.int32)
        self.table[_place(self.hashes[order])] = order
        order = order[self.table[_place(self.hashes[order])] != order]  # pieces whose place another one has
        self.keys, self.key_ids = self.hashes[order], order
        self.lengths = np.unique(self.sizes[ids])
        self.free = ~self.usable  # pieces that never merge
        self.left = np.full(len(self.pieces), -1)
        self.right = np.full(len(self.pieces), -1)
        self.time = np.full(len(self.pieces), np.inf)  # the score at which the piece comes into being
        if self.kind == BPE:
            self._derive()
        texts = [self.pieces[i].decode("utf-8", "ignore") for i in ids]
        pairs = {a + b for t in texts for a, b in zip(t, t[1:])}
        #: Neighbours inside any piece, so no piece goes across other ones.
        self.neighbours = np.unique(np.array([_character(p[0]) << 32 | _character(p[1]) for p in pairs], np.uint64))
        #: By the last byte of a character and the first of the next one: whether any piece may have them side by side.
        self.across = np.zeros((256, 256), bool)
        for a, b in {(a.encode()[-1], b.encode()[0]) for a, b in pairs}:
            self.across[a, b] = True
        self.across[:, 0x80:0xC0] = True  # within a character
        self.seen_pairs = np.full(_SEEN, -1, np.int64)
        self.seen_fits = np.zeros(_SEEN, bool)

    def _derive(self) -> None:
        """How merging builds each piece from its characters."""
        known = {self.pieces[i]: i for i in np.flatnonzero(self.usable)}
        for piece, i in sorted(known.items(), key=lambda x: len(x[0])):
            parts = [c.encode() for c in piece.decode()]
            time = np.inf
            while len(parts) > 1:
                best, at = max(((self.scores[known[a + b]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                                if a + b in known), default=(None, 0))
                if best is None:
                    break
                time = min(time, best)
                if len(parts) == 2:
                    self.left[i], self.right[i] = known.get(parts[0], -1), known.get(parts[1], -1)
                parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
            self.time[i] = time if len(parts) == 1 else -np.inf

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The id of the piece with each hash, else -1."""
        out = np.full(len(hashes), -1)
        there = self.table[_place(hashes)]
        maybe = np.flatnonzero(there >= 0)
        there = there[maybe]
        good = self.hashes[there] == hashes[maybe]
        out[maybe[good]] = there[good]
        if len(self.keys):
            maybe = maybe[~good]
            at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
            good = self.keys[at] == hashes[maybe]
            out[maybe[good]] = self.key_ids[at[good]]
        return out

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging would leave the text of pieces a and b as these two pieces."""
        pair = a * len(self.pieces) + b
        place = _place(pair.astype(np.uint64))
        new = self.seen_pairs[place] != pair
        out = self.seen_fits[place]
        if new.any():
            some, index = np.unique(pair[new], return_inverse=True)
            good = self._judge(some // len(self.pieces), some % len(self.pieces))
            out[new] = good[index]
            self.seen_pairs[_place(some.astype(np.uint64))] = some
            self.seen_fits[_place(some.astype(np.uint64))] = good
        return out

    def _judge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Go back in time through the parts of a and b that touch; a merge across must not have won."""
        good = np.ones(len(a), bool)
        rows = np.flatnonzero(~self.free[a] & ~self.free[b])
        a, b = a[rows], b[rows]
        a_ends, b_ends = np.full(len(a), -np.inf), np.full(len(a), -np.inf)
        while len(rows):
            joint = self.find(self.hashes[a] * self.powers[np.minimum(self.sizes[b], len(self.powers) - 1)] + self.hashes[b])
            joint[self.sizes[a] + self.sizes[b] > self.lengths[-1]] = -1
            score = np.where(joint >= 0, self.scores[joint], -np.inf)
            won = (joint >= 0) & (score > a_ends) & (score >= b_ends)
            good[rows[won]] = False
            back_a = (self.time[a] < self.time[b]) & (self.right[a] >= 0)
            back_b = ~back_a & (self.left[b] >= 0)
            back_a |= ~back_b & (self.right[a] >= 0)
            a_ends = np.where(back_a, self.time[a], a_ends)
            b_ends = np.where(back_b, self.time[b], b_ends)
            a, b = np.where(back_a, self.right[a], a), np.where(back_b, self.left[b], b)
            on = (back_a | back_b) & ~won
            rows, a, b, a_ends, b_ends = rows[on], a[on], b[on], a_ends[on], b_ends[on]
        return good

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of equally long words one after the other, and their number for each word."""
        n, size = words.shape
        if self.kind == BPE and size <= _SHORT:
            return self._merge(words)
        hashes = np.zeros((size + 1, n), np.uint64)
        for i in range(size):
            hashes[i + 1] = hashes[i] * np.uint64(_PRIME) + _codes(words[:, i])
        lengths = [int(x) for x in self.lengths if x <= size]
        found = np.full((size + 1, len(lengths) + 1, n), -1, np.int32)  # by end and length; last: bytes
        for k, x in enumerate(lengths):
            h = hashes[x:] - hashes[:-x] * self.powers[x]
            found[x:, k] = self.find(h.ravel()).reshape(h.shape)
        # Characters that are no piece fall back to the pieces of their bytes.
        lead = words.T
        width = np.where(lead < 0x80, 1, np.where(lead < 0xC0, 0, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4))))
        for x in (1, 2, 3, 4):
            at, row = np.nonzero(width == x)
            if x in lengths:
                lone = found[at + x, lengths.index(x), row] < 0
                at, row = at[lone], row[lone]
            for k in range(x if len(at) else 0):
                found[at + k + 1, -1, row] = self.byte_ids[lead[at + k, row]]
        steps = [*lengths, 1]
        best = np.full((size + 1, n), -np.inf)
        last = np.full((size + 1, n), -1, np.int64)
        best[0] = 0
        unknown = float(self.scores.min()) - 10
        for end in range(1, size + 1):
            k, row = np.nonzero(found[end] >= 0)
            piece = found[end][k, row].astype(np.int64)
            start = end - np.array(steps)[k]
            on = best[start, row] > -np.inf
            k, row, piece, start = k[on], row[on], piece[on], start[on]
            if self.kind == BPE:
                value = np.zeros(len(row))
                inner = np.flatnonzero(start > 0)
                value[inner[~self.fits(last[start[inner], row[inner]], piece[inner])]] = -np.inf
            else:
                value = best[start, row] + np.where(k == len(lengths), unknown, self.scores[piece])
            np.maximum.at(best[end], row, value)
            top = (value == best[end][row]) & (value > -np.inf)
            last[end][row[top]] = piece[top]
        ids = np.full((size, n), -1, np.int64)
        count = np.zeros(n, np.int64)
        end = np.full(n, size)
        rows = np.arange(n)
        while len(rows):
            piece = last[end[rows], rows]
            count[rows] += 1
            ids[size - count[rows], rows] = piece
            end[rows] -= np.where(self.free[piece], 1, self.sizes[piece])
            rows = rows[end[rows] > 0]
        return ids.T[ids.T >= 0], count

    def _joint(self, hashes: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The score of the piece that the parts at a and b make together."""
        piece = self.find(hashes[a] * self.powers[np.minimum(sizes[b], len(self.powers) - 1)] + hashes[b])
        return np.where((piece >= 0) & (sizes[a] + sizes[b] <= self.lengths[-1]), self.scores[piece], -np.inf)

    def _merge(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``segment``: in each step every word joins the two neighbours with the best score, the first of equals."""
        n, size = words.shape
        codes = np.ascontiguousarray(words).ravel()
        # A part is known by the place of its first byte.
        whole = (codes & 0xC0) != 0x80
        first = np.flatnonzero(whole)
        sizes, before = np.zeros(n * size, np.int64), np.zeros(n * size, np.int64)
        sizes[first] = np.diff(first, append=n * size)
        before[first[1:]] = first[:-1]
        hashes = _codes(codes)
        for k in (1, 2, 3):
            more = first[sizes[first] > k]
            hashes[more] = hashes[more] * np.uint64(_PRIME) + _BYTES[codes[more + k]]
        scores = np.full((n, size), -np.inf)
        flat = scores.reshape(-1)
        inner = first[first % size > 0]
        flat[before[inner]] = self._joint(hashes, sizes, before[inner], inner)
        rows = np.arange(n)
        while len(rows):
            at = scores[rows].argmax(1)
            a = rows * size + at
            on = flat[a] > -np.inf
            rows, at, a = rows[on], at[on], a[on]
            b = a + sizes[a]
            hashes[a] = hashes[a] * self.powers[sizes[b]] + hashes[b]
            sizes[a] += sizes[b]
            whole[b] = False
            flat[a] = flat[b] = -np.inf
            last, later = at + sizes[a] == size, at > 0
            after = (a + sizes[a])[~last]
            before[after] = a[~last]
            left, right = np.concatenate((a[~last], before[a[later]])), np.concatenate((after, a[later]))
            flat[left] = self._joint(hashes, sizes, left, right)
        parts = np.flatnonzero(whole)
        ids = np.full(n * size, -1)
        ids[parts] = self.find(hashes[parts])
        lone = parts[ids[parts] < 0]  # characters that are no piece
        for k in range(4 if len(lone) else 0):
            some = lone[sizes[lone] > k] + k
            ids[some] = self.byte_ids[codes[some]]
        return ids[ids >= 0], (ids >= 0).reshape(n, size).sum(1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of whole texts; a null text has none."""
        texts = pc.replace_substring(texts.cast(pa.string()), MARK, " ")
        cuts = cut(texts, self._begins, b" " * self.prefix)
        data, at = joined(self.recent.results(listed(cuts.distinct), self._words), cuts)
        return pa.ListArray.from_arrays(pa.array(np.array(at) // 4, pa.int32()),
                                        pa.array(np.frombuffer(data, "<i4"), pa.int32()))

    def _begins(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Before each run of spaces, and between characters that no piece has side by side.

        The second rule looks at whole characters only where one has three or more bytes, as in most scripts without
        spaces. Elsewhere the bytes that touch tell enough.
        """
        begins = (codes == SPACE) & (np.append(SPACE, codes[:-1]) != SPACE)
        begins[1:] |= ~self.across.ravel()[codes[:-1].astype(np.uint16) << 8 | codes[1:]]
        if (codes >= 0xE0).any():
            at = np.flatnonzero((codes & 0xC0) != 0x80)
            high = codes[at] >= 0xE0
            wide = np.flatnonzero(high[1:] | high[:-1])
            pairs = _characters(codes, at[wide]) << np.uint64(32) | _characters(codes, at[wide + 1])
            place = np.minimum(np.searchsorted(self.neighbours, pairs), max(len(self.neighbours) - 1, 0))
            inside = self.neighbours[place] == pairs if len(self.neighbours) else np.zeros(len(pairs), bool)
            begins[at[wide[~inside] + 1]] = True
        return begins

    def shared(self, context: SparkContext) -> Broadcast:
        """One broadcast for all uses in an application, so that a worker holds one copy."""
        application, sent = getattr(self, "_sent", (None, None))
        if application != context.applicationId:
            sent = context.broadcast(self)
            self._sent = context.applicationId, sent
        return sent

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_sent", "recent")}

    @cached_property
    def recent(self) -> Recent:
        return Recent(_RECENT)

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        sizes = np.array([len(w) for w in words])
        out = [b""] * len(words)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for few in np.array_split(same, max(1, len(same) * int(size) // 200_000)):
                data = np.frombuffer(b"".join([words[i] for i in few]), np.uint8).reshape(len(few), size)
                ids, count = self.segment(data)
                ids, ends = ids.astype("<i4").tobytes(), 4 * np.cumsum(count)
                for i, start, end in zip(few.tolist(), (ends - 4 * count).tolist(), ends.tolist()):
                    out[i] = ids[start:end]
        return out

    @cached_property
    def texts(self) -> pa.Array:
        """What each id stands for in a text."""
        out = [p if ok else b"" for p, ok in zip(self.pieces, self.usable)]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte]) if self.byte_ids[0] != self.byte_ids[1] else "⁇".encode()
        return pa.array(out, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 are replaced."""
        ids = ids.fill_null([]) if ids.null_count else ids
        flat = self.texts.take(ids.flatten())
        at = np.frombuffer(flat.buffers()[1], "<i8", len(flat) + 1)
        cuts = at[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        skip = np.minimum(np.diff(cuts), 1) if self.prefix else np.zeros(len(ids), np.int64)
        data = memoryview(flat.buffers()[2] or b"")
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(cuts[:-1] + skip, cuts[1:])], pa.string())


def load(path: str) -> Vocabulary:
    """Read a ``.model`` file with the identity normalisation."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    spec = model.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or model.trainer_spec.model_type not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models that leave texts as they are can be used")
    kind = model.pieces[0].__class__
    normal = np.array([p.type in (kind.NORMAL, kind.USER_DEFINED) for p in model.pieces])
    unknown = next((i for i, p in enumerate(model.pieces) if p.type == kind.UNKNOWN), 0)
    byte_ids = np.full(256, unknown)
    for i, p in enumerate(model.pieces):
        if p.type == kind.BYTE:
            byte_ids[int(p.piece[3:-1], 16)] = i
    return Vocabulary([p.piece.replace(MARK, " ").encode() for p in model.pieces],
                      np.array([p.score for p in model.pieces]), normal, byte_ids,
                      model.trainer_spec.model_type, spec.add_dummy_prefix)


def _per_batch(df: DataFrame, source: str, target: str, kind: str, vocabulary: Vocabulary, method: str) -> DataFrame:
    spark: SparkSession = df.sparkSession
    prepare_workers(spark)
    shared = vocabulary.shared(spark.sparkContext)

    @F.arrow_udf(kind)
    def convert(values: pa.Array) -> pa.Array:
        return getattr(shared.value, method)(values)

    return df.withColumn(target, convert(F.col(source)))


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the piece ids of each whole text; a null or empty text has an empty list.

    An existing column named ``ids`` is replaced.
    """
    return _per_batch(df, text, ids, "array<int>", vocabulary, "encode")


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each list of piece ids; a null list gives an empty text."""
    return _per_batch(df, ids, text, "string", vocabulary, "decode")

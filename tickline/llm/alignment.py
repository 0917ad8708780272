"""Alignment of the tokens that two tokenizers give for the same text.

Tokens of both cover the same bytes. Wherever a token of each ends at the same byte, a group ends: the sorted
common ends cut both lists of ids into groups of tokens that stand for the same bytes. Within a group, tokens that
share a byte are linked, so that each end of a token closes one link. The distinct words of a few hundred
texts are aligned together; how often two ids are linked is counted over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import frequent_from, prepare_workers, save
from tickline.llm.segments import Recent, after_visible, cut, expanded, listed, portions, text_sums
from tickline.llm.token_files import SegmentEncoder

#: Id pairs whose counts every task holds (at most).
SHARED = 1_000_000
_LINKS = 500_000  # links that a task holds before it sums them up
_RECENT = 50_000  # runs of letters, digits or punctuation whose ids a worker keeps, and as many before them
_PORTION = 1 << 19  # bytes of text aligned together; each takes about a hundred bytes of memory meanwhile
MARK = "▁"  # a piece's sign for a space


def _lists(data: np.ndarray | memoryview, at: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes between each two places ``at``."""
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype("<i8")), pa.py_buffer(data)])


def _sums(values: np.ndarray) -> np.ndarray:
    """The sum of the values before each place, and of all."""
    return np.concatenate((np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)))


class Aligned(NamedTuple):
    """Words: the numbers of their tokens of both kinds and of their groups, whether tokens do not give their bytes (such
    words have no tokens), their groups as text, each with a semicolon, and their links as 64-bit integers."""

    numbers: np.ndarray
    changed: np.ndarray
    groups: pa.LargeBinaryArray
    links: pa.LargeBinaryArray


class Aligner:
    """Aligns words by a ``tokenizers`` file of the byte-level kind (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = SegmentEncoder(path_a), SentencePieceProcessor(model_file=path_b)
        if not self.a.in_segments:
            raise ValueError("tokenizer A must be byte-level and have no normalizer")
        self.a.read_special_as_text()
        self.a.recent = Recent(_RECENT)
        # A byte-level vocabulary writes each byte as one character, so its tokens always give all bytes.
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes_a[list(vocabulary.values())] = [len(token) for token in vocabulary]
        ids = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        self.texts_b = pa.array(self.bytes_b, pa.large_binary())
        self.mark = self.b.piece_to_id(MARK)
        self.most = max(len(self.sizes_a), len(ids))
        self.names = pa.array([b"%d%c" % (i, end) for end in b",|;" for i in range(self.most)], pa.large_binary())

    def _tokens_a(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the number of each word's."""
        found = self.a.encode(words)
        ids = np.frombuffer(b"".join(found), self.a.dtype).astype(np.int64)
        return ids, np.fromiter(map(len, found), np.int64, len(found)) // self.a.dtype.itemsize

    def _tokens_b(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The same. The library puts a space before each text, but gives an empty text no ids."""
        found = [ids or [self.mark] for ids in self.b.encode([w[1:].decode() for w in listed(words)], num_threads=1)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes

    def align(self, words: pa.BinaryArray) -> Aligned:
        """The alignment of words that begin with a space."""
        (a, n_a), (b, n_b) = self._tokens_a(words), self._tokens_b(words)
        given = self.texts_b.take(pa.array(b))
        ends = np.frombuffer(given.buffers()[1], "<i8", len(b) + 1)
        same = pc.equal(_lists(given.buffers()[2] or b"", ends[_sums(n_b)]), words.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        a, b, sizes_b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)], np.diff(ends)[np.repeat(same, n_b)]
        n_a, n_b = n_a * same, n_b * same
        # All words stand one after the other; at each byte, a token of either kind may end.
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(sizes_b)
        size = int(ends_b[-1]) + 1 if len(b) else 1
        in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
        in_a[ends_a], in_b[ends_b] = True, True
        ends = np.flatnonzero(in_a | in_b)
        in_a, in_b = in_a[ends], in_b[ends]
        both = in_a & in_b
        token_a, token_b, group = _sums(in_a)[:-1], _sums(in_b)[:-1], _sums(both)
        links = a[token_a] * len(self.bytes_b) + b[token_b]
        # Each group's A tokens are named before its B tokens.
        before_a, before_b = np.append(0, token_a[both] + 1), np.append(0, token_b[both] + 1)
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before_b[group[:-1][in_a]]] = a + self.most * both[in_a]
        names[np.arange(len(b)) + before_a[group[:-1][in_b] + 1]] = b + 2 * self.most * both[in_b]
        text = self.names.take(pa.array(names))
        text_at = np.frombuffer(text.buffers()[1], "<i8", len(names) + 1)[_sums(n_a + n_b)]
        at = np.searchsorted(ends, np.append(0, ends_b)[_sums(n_b)], "right")
        return Aligned(np.stack((n_a, n_b, np.diff(group[at])), 1), ~same, _lists(text.buffers()[2] or b"", text_at), _lists(links, 8 * at))


@lru_cache(maxsize=2)
def _aligner(path_a: str, path_b: str) -> Aligner:
    """One for all tasks of a Python worker."""
    return Aligner(path_a, path_b)


def vocabulary_size(path_b: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path_b).get_piece_size()


def align(docs: DataFrame, path_a: str, path_b: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The tokens, groups and links of every row of ``docs``, from its whole ``text`` with a space before it.

    Gives the columns ``keep`` and ``n_a``, ``n_b``, ``n_groups``, ``groups`` (decimal ids as ``a1,a2|b1;a3|b2,b3``) and
    ``links``: for each link, the A id times the size of the B vocabulary plus the B id. A text that is null or empty,
    or that either tokenizer changes, has no tokens. Repeated rows all stay; ``keep`` may not name a result.
    """
    prepare_workers(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in chain.from_iterable(portions(b, _PORTION) for b in batches):
            segments = cut(batch.column(1), after_visible, b" ")
            words = aligner.align(segments.distinct)
            changed = text_sums(words.changed.astype(np.int64), segments) > 0
            if changed.any():
                segments = cut(pc.if_else(pa.array(changed), pa.scalar(None, batch.column(1).type), batch.column(1)), after_visible, b" ")
                words = aligner.align(segments.distinct)
            groups, at = expanded(words.groups, segments)
            pairs, ends = expanded(words.links, segments)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(text_sums(words.numbers[:, k], segments)) for k in range(3)),
                 pa.array([str(groups[i:max(i, j - 1)], "ascii") for i, j in zip(at[:-1].tolist(), at[1:].tolist())], pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends // 8, pa.int32()), pa.array(np.frombuffer(pairs, "<i8")))],
                ["kept", "n_a", "n_b", "n_groups", "groups", "links"])

    kept = F.struct(*keep).alias("kept")
    kind = docs.select(kept).schema["kept"].dataType.simpleString()
    return docs.select(kept, "text").mapInArrow(
        work, f"kept {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>") \
        .select("kept.*", "n_a", "n_b", "n_groups", "groups", "links")


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int64)


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How often (``n``) each pair of ids (``link``) is linked in all rows, and whether it is the ``best`` of its B id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            links, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            keys.append(links)
            counts.append(n)
            held += len(links)
            if held > _LINKS:
                distinct, sums = _summed(keys, counts)
                keys, counts, held = [distinct], [sums], len(distinct)
                if held > _LINKS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(sums)], ["link", "n"])
                    keys, counts, held = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(keys, counts)], ["link", "n"])

    counts = save(aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")), "links")
    id_b = F.pmod("link", F.lit(size_b)).alias("b")
    # One row for each id of a vocabulary, so small enough to send to every task.
    most = F.broadcast(counts.groupBy(id_b).agg(F.max("n").alias("most")))
    return save(counts.select("*", id_b).join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best")), "link-counts")


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` (saved) with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links that are the most frequent of their B id, ``count_sum`` adds up the corpus-wide counts
    of all links. Every task holds the counts of the most frequent links; those of others are joined.
    """
    spark = aligned.sparkSession
    frequent = counts.filter(F.col("n") >= frequent_from(counts, SHARED)).orderBy("link").toArrow()
    shared = spark.sparkContext.broadcast([c.to_numpy() for c in frequent.columns])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, numbers, best = shared.value
        for batch in batches:
            lists = batch.column(1)
            links, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            at = np.minimum(np.searchsorted(names, links), max(len(names) - 1, 0))
            known = names[at] == links if len(names) else np.zeros(len(links), bool)
            values = [np.ones(len(links), np.int64), np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)]
            values[1][known], values[2][known] = best[at[known]], numbers[at[known]]
            sums = [np.concatenate((np.zeros(1, np.int64), np.cumsum(v)))[ends] for v in values]
            others = np.concatenate(([0], np.cumsum(~known)))[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.diff(s)) for s in sums), pa.ListArray.from_arrays(
                pa.array(others), pa.array(links[~known]))], ["kept", "n_links", "n_best", "count_sum", "rare"])

    kept = F.struct(*(c for c in aligned.columns if c != "links")).alias("kept")
    kind = aligned.select(kept).schema["kept"].dataType.simpleString()
    rows = save(aligned.select(kept, "links").mapInArrow(weigh, f"kept {kind}, n_links long, n_best long, count_sum long, rare array<long>")
                .withColumn("row", F.monotonically_increasing_id()), "weighed")
    more = rows.select("row", F.explode("rare").alias("link")).join(counts, "link") \
        .groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("best"), F.sum("n").alias("sum"))
    return rows.join(more, "row", "left").select("kept.*", "n_links", (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
                                                 (F.col("count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"))

"""Token counts of documents, without encoding them.

A byte-level tokenizer first splits a text into pre-tokens and then each pre-token into pieces, whatever stands
beside it. So each distinct pre-token of the corpus is split into pieces once, and a text's count is the sum over
its pre-tokens. The counts of the most frequent pre-tokens go to every task; those of all others are joined.
Where only the tokenizer's full rule could tell pre-tokens apart, as in scripts without spaces, they stay together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import frequent_from, prepare_workers, save
from tickline.llm.segments import chosen_of_texts, cut, listed, text_sums
from tickline.llm.token_files import SegmentEncoder, _sure_cuts

#: Pre-tokens whose counts every task holds (at most), and the bytes from which one is counted where it stands.
SHARED, LONG = 300_000, 64
_ENTRIES = 1_000_000  # rows that a task sums up at once


class PreTokens(SegmentEncoder):
    """Cuts texts into pre-tokens and counts their pieces, by a ``tokenizers`` file of the byte-level kind."""

    def __init__(self, path: str):
        super().__init__(path)
        if not self.in_segments:
            raise ValueError("only byte-level tokenizers without a normalizer can be used")

    def pieces(self, tokens: pa.Array) -> np.ndarray:
        return np.array([len(ids) for ids in self._segments(listed(tokens))], np.int64) // self.dtype.itemsize

    def with_added(self, texts: pa.Array) -> pa.Array:
        """Which texts hold a token that the tokenizer finds before it splits them."""
        if not self.added:
            return pa.array(np.zeros(len(texts), bool))
        return pc.match_substring_regex(texts, self.added).fill_null(False)


@lru_cache(maxsize=2)
def _splitter(path: str) -> PreTokens:
    """One for all tasks of a Python worker."""
    return PreTokens(path)


def pre_token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``token``, its number ``n`` in all of ``text``, and its ``pieces``, for each distinct pre-token that is not long."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, held, size = _splitter(tokenizer), [], 0

        def summed() -> pa.Table:
            table = pa.concat_tables(held).group_by("token").aggregate([("n", "sum")])
            return table.select(["token", "n_sum"]).rename_columns(["token", "n"])

        for batch in batches:
            texts = batch.column(0)
            segments = cut(texts.filter(pc.invert(splitter.with_added(texts))), _sure_cuts)
            times = np.bincount(segments.which.to_numpy(), minlength=len(segments.distinct))
            found = pa.table({"token": segments.distinct, "n": pa.array(times.astype(np.int64))})
            held.append(found.filter(pc.less(pc.binary_length(found["token"]), LONG)))
            size += len(held[-1])
            if size > _ENTRIES:
                held = [summed()]
                size = len(held[0])
                if size > _ENTRIES // 2:
                    yield from held[0].combine_chunks().to_batches()
                    held, size = [], 0
        if held:
            yield from summed().combine_chunks().to_batches()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pa.array(_splitter(tokenizer).pieces(batch.column(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], ["token", "n", "pieces"])

    return docs.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")) \
        .mapInArrow(measure, "token binary, n long, pieces long")


def token_counts(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``, from its whole ``text``.

    Counts are those of the library without special tokens around the text; an added token that stands in the
    text counts as one. A null text is an empty one, and repeated rows all stay. ``keep`` may not name a result.
    """
    prepare_workers(docs.sparkSession)
    counts = save(pre_token_pieces(docs, tokenizer), "pre-tokens")
    frequent = counts.filter(F.col("n") >= frequent_from(counts, SHARED)).select("token", "pieces").toArrow().combine_chunks()
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, names = _splitter(tokenizer), known.value["token"].combine_chunks()
        sizes = np.append(known.value["pieces"].to_numpy(), 0)
        for batch in batches:
            texts = batch.column(2)
            whole = splitter.with_added(texts)
            segments = cut(pc.if_else(whole, pa.scalar(None, texts.type), texts), _sure_cuts)
            place = pc.index_in(segments.distinct, names).fill_null(-1).to_numpy()
            pieces, rare = sizes[place], place < 0
            long = pc.greater_equal(pc.binary_length(segments.distinct), LONG).to_numpy(zero_copy_only=False)
            pieces[long] = splitter.pieces(segments.distinct.filter(pa.array(long)))
            totals = text_sums(pieces, segments)
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                totals[i] = len(splitter.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(totals), chosen_of_texts(rare & ~long, segments)],
                                             ["kept", "n_bytes", "n_tokens", "rare"])

    kept = F.struct(*keep)
    kind = docs.select(kept.alias("kept")).schema["kept"].dataType.simpleString()
    rows = save(docs.select(kept.alias("kept"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
                .mapInArrow(measure, f"kept {kind}, n_bytes long, n_tokens long, rare array<binary>")
                .withColumn("row", F.monotonically_increasing_id()), "token-counts")
    rare = rows.select("row", F.explode("rare").alias("token")).join(counts.select("token", "pieces"), "token") \
        .groupBy("row").agg(F.sum("pieces").alias("more"))
    return rows.join(rare, "row", "left").select("kept.*", "n_bytes", (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))

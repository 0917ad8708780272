"""Language identification with bit-sliced Bloom filters of character n-grams.

Every slot of the filter is a bitmask over all languages, so looking up an n-gram once, and
AND-ing the masks of its slots, gives every language that contains it. A text's n-grams vote:
for each language the number found is corrected by the filter's false-positive rate, and the
language with the largest corrected share wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import prepare_workers

UNDETERMINED = "und"
SIZES = (3, 5)
#: Slots of the filter (a power of two) and slots that each n-gram sets.
SLOTS, PROBES = 1 << 21, 3
#: An n-gram belongs to a language if it is at least this frequent there, relative to the
#: language where it is most frequent, and occurs at least ``LEAST`` times.
SHARE, LEAST = 0.2, 3
#: Documents per language that the filter is learned from.
SAMPLE = 3000
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, the text of each, and whether each text has a letter.

    Texts are lower-cased; runs of other characters than letters count as one space, and so do
    both ends of a text. An n-gram holds at least one letter.
    """
    codes = np.frombuffer("".join(f" {t.lower()} \0" for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    end = codes == 0
    if end.sum() != len(texts):  # a text holds the mark itself
        return ngrams([t.replace("\0", " ") for t in texts])
    of = np.cumsum(end) - end
    letter = _letters()[codes]
    kept = letter | end | np.concatenate(([True], letter[:-1] | end[:-1]))  # one character of each run
    codes = np.where(letter, codes, np.where(end, 0, 32))[kept].astype(np.uint64)
    of, letter, end = of[kept], letter[kept], end[kept]
    spoken = np.bincount(of, letter, len(texts)) > 0
    seen = np.concatenate(([0], np.cumsum(letter)))
    marks = np.concatenate(([0], np.cumsum(end)))
    hashes, owners = [], []
    for size in SIZES:
        n = max(0, len(codes) - size + 1)
        h = np.full(n, size, np.uint64)
        for i in range(size):
            h = (h ^ codes[i:i + n]) * _MIX
            h ^= h >> np.uint64(29)
        good = (seen[size:size + n] > seen[:n]) & (marks[size:size + n] == marks[:n])
        hashes.append(h[good])
        owners.append(of[:n][good])
    return np.concatenate(hashes), np.concatenate(owners), spoken


def blocks(texts: pa.Array, size: int = 250_000) -> Iterator[list[str | None]]:
    """The texts in runs of about ``size`` bytes, so that their arrays stay in the processor's cache."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(a, b - a).to_pylist()


@dataclass
class LanguageFilter:
    """``masks[slot]`` has bit ``i`` set if ``languages[i]`` has an n-gram there."""

    languages: list[str]
    masks: np.ndarray  # (words of 64 languages, SLOTS)

    @cached_property
    def bits(self) -> list[tuple[int, np.integer, float]]:
        """For each language its word, its bit and its false-positive rate."""
        out = []
        for i in range(len(self.languages)):
            bit = self.masks.dtype.type(1 << i % 64)
            out.append((i // 64, bit, float(np.mean((self.masks[i // 64] & bit) > 0) ** PROBES)))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of all languages' corrected votes."""
        n, some = len(texts), max(1, len(self.languages))
        hashes, of, spoken = ngrams([t or "" for t in texts])
        total = np.bincount(of, minlength=n)
        votes = np.zeros((some, n))
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        slots = [((hashes + np.uint64(i) * step) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]
        found = [np.bitwise_and.reduce([masks[s] for s in slots]) for masks in self.masks]
        for i, (word, bit, wrong) in enumerate(self.bits):
            hits = np.bincount(of, (found[word] & bit) > 0, n)
            votes[i] = np.maximum(0, hits - wrong * total) / max(1e-9, 1 - wrong)
        best = votes.argmax(0)
        score = votes.max(0) / np.maximum(votes.sum(0), 1e-9)
        known = spoken & (len(self.languages) > 0)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, np.clip(score, 0, 1), 0.0)


def learn_filter(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn from ``text`` and ``lang``, using about ``sample`` documents of each language.

    Rows without a text or language teach nothing.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    words = (len(languages) + 63) // 64
    dtype = next(t for t, b in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 1 << 62))
                 if len(languages) <= b)
    masks = np.zeros((words, SLOTS), dtype)
    if not languages:
        return LanguageFilter(languages, masks)
    table = spark.createDataFrame([(x, i, min(1.0, sample / sizes[x])) for i, x in enumerate(languages)],
                                  "lang string, code int, share double")
    chosen = labelled.join(F.broadcast(table), "lang") \
        .filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("code", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy()
            hashes, of, _ = ngrams(batch.column(1).to_pylist())
            for code in np.unique(codes):
                grams, n = np.unique(hashes[codes[of] == code], return_counts=True)
                yield pa.RecordBatch.from_pydict({"code": pa.array(np.full(len(grams), code), pa.int32()),
                                                  "gram": pa.array(grams.view(np.int64)), "n": pa.array(n, pa.int64())})

    counts = chosen.mapInArrow(count, "code int, gram long, n long").groupBy("code", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("code").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    own = counts.join(F.broadcast(totals), "code").withColumn("rate", rate) \
        .withColumn("best", F.max("rate").over(Window.partitionBy("gram"))) \
        .filter((F.col("n") >= LEAST) & (F.col("rate") >= SHARE * F.col("best")))
    step = F.shiftrightunsigned("gram", 32).bitwiseOR(F.lit(1))
    low = F.lit(SLOTS - 1)
    slots = F.array(*[(F.col("gram").bitwiseAND(low) + F.lit(i) * step.bitwiseAND(low)).bitwiseAND(low)
                      for i in range(PROBES)])
    bit = F.expr("shiftleft(1L, code % 64)")
    rows = own.select((F.col("code") / 64).cast("int").alias("word"), bit.alias("bit"), F.explode(slots).alias("slot")) \
        .groupBy("word", "slot").agg(F.bit_or("bit").alias("mask")).toPandas()
    counts.unpersist()
    masks[rows["word"], rows["slot"]] = rows["mask"].to_numpy(np.int64).view(np.uint64).astype(dtype)
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score`` of its whole text.

    A null text, or one without a letter, is ``und`` with score 0; ties go to the first
    language in alphabetical order.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            texts = batch.column(batch.num_columns - 1)
            for few in blocks(texts):
                found = shared.value.predict(few)
                names += found[0]
                scores += found[1].tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*keep, "lang_pred", "score"])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(predict, f"{schema}, lang_pred string, score double")

"""Text likelihood under a hidden Markov model of words.

The most frequent tokens are symbols of their own; all others share a symbol with the tokens of
the same ending. The model gives the probability of the symbols, and a token's count in the
training texts gives its probability among those with its ending. Latent states are trained by
Baum-Welch: executors sum the expected counts of their texts, part by part, and the newest sums of all parts
make the next parameters. Scoring runs the scaled forward recursion over each whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import frequent_from, prepare_workers, save

STATES = 8
#: Tokens with a symbol of their own (at most), and symbols for the endings of others.
FREQUENT, ENDINGS = 60_000, 512
#: Training texts are dealt into parts; each round renews the expected counts of one part, and a sweep those of all.
PARTS, SWEEPS = 6, 2
#: Longer texts are cut into runs of this many symbols for training (never for scoring).
RUN = 128
ADDED = 0.1  # to every token's count
_ENTRIES = 400_000  # counts that a task holds at once


def tokens(text: str | None) -> list[bytes]:
    """Runs of characters without ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _ending(token: bytes) -> int:
    return zlib.crc32(token[-3:]) % ENDINGS


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` (binary, empty for the end of a text) and its number ``n`` in all of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(tokens(text))
            found[b""] += batch.num_rows
            if len(found) > _ENTRIES:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["token", "n"])
                found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["token", "n"])

    return texts.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")).filter("n > 0")


@dataclass
class Model:
    """``start``, ``step`` (from, to) and ``emit`` (symbol, state) are probabilities.

    ``within`` is the log10 that a token of an ending's symbol adds besides ``log10(count + ADDED)``,
    and ``log_count`` is the latter for tokens with a symbol of their own.
    """

    symbols: dict[bytes, int]
    log_count: np.ndarray
    within: np.ndarray
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def encode(self, text: str | None) -> tuple[bytes, list[bytes]]:
        """The text's symbols (16 bits each), the end included, and its tokens without their own."""
        words = tokens(text)
        found = list(map(self.symbols.get, words))
        rare = []
        if None in found:
            first = len(self.log_count) - ENDINGS
            for i, s in enumerate(found):
                if s is None:
                    rare.append(words[i])
                    found[i] = first + _ending(words[i])
        found.append(0)
        return np.array(found, "<u2").tobytes(), rare

    def likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 likelihood of each sequence of symbols."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order]) if len(order) else np.zeros(0, np.int64)
        at = np.cumsum(sizes) - sizes
        total = np.zeros(len(order))
        state = np.tile(self.start, (len(order), 1))
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for t, n in enumerate(active):
            state = (state[:n] @ self.step if t else state[:n]) * self.emit[flat[at[:n] + t]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state /= scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, steps and emissions over texts cut into runs."""
        runs = [t[i:i + RUN] for t in texts for i in range(0, len(t), RUN)]
        start, step, emit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(self.emit)
        runs.sort(key=len, reverse=True)
        for first in range(0, len(runs), 1000):
            few = runs[first:first + 1000]
            sizes = np.array([len(r) for r in few])
            symbols = np.zeros((sizes[0], len(few)), np.int64)
            for k, r in enumerate(few):
                symbols[:len(r), k] = r
            given = self.emit[symbols]
            active = [int(n) for n in np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")]
            forward = np.zeros(given.shape)
            for t, n in enumerate(active):
                forward[t, :n] = (forward[t - 1, :n] @ self.step if t else self.start) * given[t, :n]
                forward[t, :n] /= forward[t, :n].sum(1, keepdims=True)
            later = np.ones(given.shape[1:])
            for t in range(len(active) - 1, -1, -1):
                n = active[t]
                both = forward[t, :n] * later[:n]
                both /= both.sum(1, keepdims=True)
                if t:
                    ahead = given[t, :n] * later[:n]
                    before = forward[t - 1, :n]
                    scale = ((before @ self.step) * ahead).sum(1, keepdims=True)
                    step += self.step * (before.T @ (ahead / scale))
                    later[:n] = ahead @ self.step.T
                    later[:n] /= later[:n].max(1, keepdims=True)
                else:
                    start += both.sum(0)
                forward[t, :n] = both  # from here on the state probabilities
            held = np.arange(sizes[0])[:, None] < sizes
            seen, states = symbols[held], np.ascontiguousarray(forward[held].T)
            for s in range(STATES):
                emit[:, s] += np.bincount(seen, states[s], len(emit))
        return start, step, emit

    def updated(self, start: np.ndarray, step: np.ndarray, emit: np.ndarray) -> Model:
        """Parameters from expected counts, drawn a little towards their average over all states."""
        overall = emit.sum(1) + 0.5
        emit = emit + 20 * (overall / overall.sum())[:, None]
        return replace(self, start=(start + 1) / (start + 1).sum(), step=(step + 1) / (step + 1).sum(1, keepdims=True), emit=emit / emit.sum(0))


def _arrays(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, "<u2").astype(np.int64) for b in column.to_pylist()]


def _expected_over(texts: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The expected counts of all texts; one row for each symbol, start and step reaches the driver."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    size = len(model.emit)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1 + STATES, STATES))
        for batch in batches:
            start, step, emit = shared.value.expected(_arrays(batch.column(0)))
            total += np.concatenate((emit, start[None], step))
        rows = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, s]) for s in range(STATES))], ["row", *names])

    names = [f"s{s}" for s in range(STATES)]
    sums = texts.mapInArrow(expect, "row long, " + ", ".join(f"{n} double" for n in names)) \
        .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    total = np.zeros((size + 1 + STATES, STATES))
    total[sums["row"]] = sums[names].to_numpy()
    return total[size], total[size + 1:], total[:size]


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """Add likelihoods to every row of ``docs`` (``doc_id``, ``text``, the boolean column ``learn``).

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 likelihood by token counts alone) and ``score`` (of the model). Only rows
    where ``learn`` is true teach. A null text is an empty one, which is one token: its end.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    counts = save(token_counts(docs.filter(F.col(learn))), "token-counts")
    n_all, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.filter((F.length("token") > 0) & (F.col("n") >= frequent_from(counts, FREQUENT))).orderBy(F.desc("n"), "token").toPandas()
    ends = counts.filter(F.length("token") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    symbols = {bytes(t): i + 1 for i, t in enumerate(frequent["token"])}
    size = len(symbols) + 1 + ENDINGS
    known = np.append(ends, frequent["n"].to_numpy(np.int64)) if len(frequent) else np.array([ends])
    # Tokens and types of each ending, without the frequent ones.
    ending = F.crc32(F.expr("substring(token, -3, 3)")) % ENDINGS
    rest = np.zeros((ENDINGS, 2))
    for row in counts.filter(F.length("token") > 0).groupBy(ending.alias("e")).agg(F.sum("n"), F.count("*")).collect():
        rest[row[0]] = row[1:]
    for token, n in zip(symbols, known[1:]):
        rest[_ending(token)] -= (n, 1)
    log_count = np.concatenate((np.log10(known + ADDED), np.zeros(ENDINGS)))
    within = np.concatenate((np.zeros(len(known)), -np.log10(rest[:, 0] + ADDED * (rest[:, 1] + 1))))
    overall = np.concatenate((known, rest[:, 0])) + 0.5
    random = np.random.default_rng(1)
    emit = overall[:, None] * random.uniform(0.5, 1.5, (size, STATES))
    step = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = Model(symbols, log_count, within, np.full(STATES, 1 / STATES), step, emit / emit.sum(0))
    encoder = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [encoder.value.encode(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([r[0] for r in rows], pa.binary()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.binary()))], ["doc_id", "learn", "symbols", "rare"])

    encoded = docs.select(F.col("doc_id").cast("long"), F.col(learn).alias("learn"), "text") \
        .mapInArrow(encode, "doc_id long, learn boolean, symbols binary, rare array<binary>")
    encoded = save(encoded.withColumn("row", F.monotonically_increasing_id()), "symbols")

    training = encoded.filter("learn")
    counted: dict[int, tuple[np.ndarray, ...]] = {}
    for i in range(SWEEPS * PARTS if n_all else 0):
        part = training.filter(F.pmod(F.xxhash64("row"), F.lit(PARTS)) == i % PARTS).select("symbols")
        counted[i % PARTS] = _expected_over(part, replace(model, symbols={}))
        model = model.updated(*map(sum, zip(*counted.values())))

    shared = spark.sparkContext.broadcast(replace(model, symbols={}))
    base = float(np.log10(n_all + ADDED * (distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = _arrays(batch.column(3))
            sizes = np.array([len(t) for t in texts])
            own = np.array([(t < len(model.log_count) - ENDINGS).sum() for t in texts]) - (0 if n_all else 1)
            plain = np.array([model.log_count[t].sum() for t in texts]) - base * sizes
            full = model.likelihoods(texts) + np.array([model.within[t].sum() for t in texts])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, (sizes, own, plain, full))],
                                             ["row", "doc_id", "learn", "n_tokens", "own", "plain", "full"])

    scored = encoded.select("row", "doc_id", "learn", "symbols").mapInArrow(
        score, "row long, doc_id long, learn boolean, n_tokens long, own long, plain double, full double")
    # Frequent tokens are dealt with above, so no token here is common enough to crowd one task.
    rare = encoded.select("row", F.explode("rare").alias("token")).join(counts, "token", "left") \
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))).alias("logs"), F.count("n").alias("seen"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", F.col("learn").alias(learn), "n_tokens", (F.col("own") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"), (F.col("plain") + logs).alias("base_score"), (F.col("full") + logs).alias("score"))

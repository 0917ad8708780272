"""Toxicity scores from multiple-instance learning.

Labels exist for whole documents only, yet one sentence can make a document toxic. Each sentence
gets its own probability from its words; a noisy-or combines them to the document's score, through
which the document labels train the sentence model. The same sentence scores then point out the
offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import prepare_workers

#: Labelled documents of each class that the model is fitted on, at most (about).
SAMPLE = 3000
#: Features kept, the least number of toxic documents that have one, and how much more frequent
#: it must be in toxic than in clean documents.
FEATURES, LEAST, LIFT = 2000, 4, 4.0
#: Words whose features a worker keeps.
KEPT = 50_000
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
SPANS = "array<struct<start:int,end:int,score:double>>"


def word_features(word: str) -> tuple[str, ...]:
    """The word itself and, for compounds and inflections, its first four and five letters."""
    return (word, *(f"{word[:n]}*" for n in (4, 5) if len(word) >= n))


class _Features(dict):
    """The weighted features of each word seen lately."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= KEPT:
            self.clear()
        self[word] = tuple([f for f in word_features(word) if f in self.weights])
        return self[word]


@dataclass
class SentenceModel:
    """A logistic model of sentences; ``base`` is the chance that a document without any feature is toxic."""

    weights: dict[str, float]
    bias: float
    base: float

    @cached_property
    def found(self) -> _Features:
        return _Features(self.weights)

    def evidence(self, text: str) -> list[tuple[int, int, set[str]]]:
        """Start, end and features of the sentences that have any."""
        found = self.found.__getitem__
        if not any(map(found, set(WORD.findall(text.lower())))):
            return []
        out = []
        for m in SENTENCE.finditer(text):
            features = {f for w in WORD.findall(m[0].lower()) for f in found(w)}
            if features:
                out.append((m.start(), m.end(), features))
        return out

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's score and the sentences that are toxic by themselves."""
        clean, spans = 1 - self.base, []
        for start, end, features in self.evidence(text or ""):
            # summed in one order, so equal texts have equal scores
            p = 1 / (1 + np.exp(-(self.bias + sum(self.weights[f] for f in sorted(features)))))
            clean *= 1 - p
            if p >= 0.5:
                spans.append({"start": start, "end": end, "score": float(p)})
        return float(min(1.0, max(0.0, 1 - clean))), spans


def _fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray, steps: int = 400) -> SentenceModel:
    """Gradient ascent on the noisy-or likelihood of the labels, with Adam."""
    seen = {0: Counter(), 1: Counter()}
    for text, y in zip(texts, toxic):
        seen[int(y)].update({f for w in set(WORD.findall(text.lower())) for f in word_features(w)})
    rows = np.bincount(toxic, minlength=2)
    lift = {f: (n / rows[1]) / ((seen[0][f] + 0.5) / max(1, rows[0])) for f, n in seen[1].items() if n >= LEAST}
    chosen = sorted((f for f, x in lift.items() if x >= LIFT), key=lambda f: (-seen[1][f] * np.log(lift[f]), f))[:FEATURES]
    index = {f: i for i, f in enumerate(chosen)}
    model = SentenceModel(dict.fromkeys(chosen, 0.0), -1.0, 0.0)
    doc, sentence, feature = [], [], []
    for d, text in enumerate(texts):
        for _, _, features in model.evidence(text):
            sentence += [len(doc)] * len(features)
            feature += [index[f] for f in sorted(features)]
            doc.append(d)
    doc, sentence, feature = (np.array(x, np.int64) for x in (doc, sentence, feature))
    # Weighted rate of toxic documents among those without evidence.
    bare = np.bincount(doc, minlength=len(texts)) == 0
    base = float((weight * toxic)[bare].sum() / max(weight[bare].sum(), 1e-9)) if bare.any() else 0.0
    base = min(base, 0.49) if len(chosen) else base
    w = np.zeros(len(chosen) + 1)
    w[-1] = -1.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1 if len(chosen) else 1):
        z = w[-1] + np.bincount(sentence, w[feature], len(doc))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)) + np.log1p(-base)
        pull = np.where(toxic == 1, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), -1.0) * weight
        by_sentence = pull[doc] * p
        slope = np.append(np.bincount(feature, by_sentence[sentence], len(chosen)), by_sentence.sum()) / weight.sum()
        slope[:-1] -= 1e-5 * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w += 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return SentenceModel({f: float(w[i]) for f, i in index.items()}, float(w[-1]), base)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Fit on ``doc_id``, ``text`` joined with ``doc_id``, ``toxic`` (0 or 1).

    About ``sample`` labelled documents of each class are used, chosen by a hash of their id and
    weighted to keep the true share of toxic documents. Without labels every score is 0.
    """
    marked = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not sizes:
        return SentenceModel({}, -1.0, 0.0)
    share = {y: min(1.0, sample / n) for y, n in sizes.items()}
    limit = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)) * (1 << 20)
    # Bounded by ``sample`` rows of each class, so it is safe to broadcast.
    chosen = F.broadcast(marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < limit))
    rows = docs.select("doc_id", "text").filter("text is not null").join(chosen, "doc_id") \
        .select("text", "toxic").toPandas().sort_values(["toxic", "text"])
    if rows.empty:
        return SentenceModel({}, -1.0, 0.0)
    toxic = rows["toxic"].to_numpy(np.int64)
    return _fit(rows["text"].tolist(), toxic, np.array([1 / share[y] for y in toxic]))


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` (0 to 1) and ``toxic_sentences``.

    Sentence spans count characters, the end exclusive. A null text is an empty one. Columns that
    already have these names are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(SentenceModel(model.weights, model.bias, model.base))

    @F.pandas_udf(f"score double, spans {SPANS}")
    def score(texts):
        import pandas as pd
        return pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "spans"])

    return docs.withColumn("toxicity", score(F.col("text"))) \
        .withColumns({"toxic_sentences": F.col("toxicity.spans"), "toxicity": F.col("toxicity.score")})

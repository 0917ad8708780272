"""What the workers of the text operators hold on to. All texts are made up for these tests."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from tickline.llm import alignment, near_copies, pieces, toxicity
from tickline.llm.segments import Recent


def test_a_large_batch_does_not_outgrow_the_kept_results():
    recent = Recent(100)
    for start in range(0, 5000, 1000):
        words = [b"%d" % i for i in range(start, start + 1000)]
        assert recent.results(words, lambda new: [w * 2 for w in new]) == [w * 2 for w in words]
        assert len(recent.new) <= 100 and len(recent.old) <= 100


def test_words_without_toxic_features_are_forgotten(monkeypatch):
    monkeypatch.setattr(toxicity, "KEPT", 50, raising=False)
    model = toxicity.SentenceModel({"grubby": 1.0}, -1.0, 0.0)
    model.score(" ".join("w" + "abcdefghij"[i % 10] * (i // 10 + 1) for i in range(500)))
    assert len(model.found) <= 50


def test_encoding_and_decoding_share_one_vocabulary(spark):
    vocabulary = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert pieces.decode(pieces.encode(docs, vocabulary), vocabulary).first().decoded == "one two"
    assert vocabulary.shared(spark.sparkContext) is vocabulary.shared(spark.sparkContext)


def test_aligning_a_full_batch_takes_little_memory(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    work = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, function, schema: work.append(function) or spark.createDataFrame([], schema))
    alignment.align(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    texts = [" ".join(f"w{i * 7919 % 1_000_003}" for i in range(start, start + 300)) for start in range(0, 300_000, 300)]
    batch = pa.RecordBatch.from_arrays([pa.array([{"doc_id": i} for i in range(len(texts))]), pa.array(texts)], ["kept", "text"])
    assert sum(len(rows) for rows in work[0](iter([batch.slice(0, 10)]))) == 10
    tracemalloc.start()
    try:
        assert sum(len(rows) for rows in work[0](iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 130 << 20
    finally:
        tracemalloc.stop()


def test_comparing_a_large_group_takes_little_memory():
    template = " ".join(f"w{i * 7919 % 1_000_003}" for i in range(480))
    texts = pa.array([f"{template} {i}" for i in range(2000)])
    tracemalloc.start()
    try:
        links = near_copies.alike(texts)
        assert links.sum() == 2000 * 1999
        # Its texts are in three classes so far, and the links join each two of them.
        names = np.array([[3, -1], [-5, 2], [3, 4]])[np.arange(2000) % 3]
        assert near_copies.linked_names(names, links).tolist() == [[[-5, 2], [-5, 2], [3, -1]], [[3, -1], [3, 4], [3, 4]]]
        assert tracemalloc.get_traced_memory()[1] < 130 << 20
    finally:
        tracemalloc.stop()


def test_names_are_joined_by_links_between_their_bearers_only():
    links = np.zeros((5, 5), bool)
    links[[0, 1, 1, 3], [1, 0, 3, 1]] = True  # 0-1 and 1-3
    names = np.array([[7, 0], [7, 0], [8, 0], [9, 0], [9, 0]])
    assert near_copies.linked_names(names, links).tolist() == [[[7, 0]], [[9, 0]]]
    assert near_copies.linked_names(names, np.zeros((5, 5), bool)).shape == (2, 0, 2)

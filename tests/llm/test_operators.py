"""The training-data operators on small texts, odd ones included. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tickline.llm import (decontaminate, fingerprint, language, markov, near_copies, personal, pieces, token_files,
                          toxicity, warc)
from tickline.llm.segments import cut

SCHEMA = "doc_id long, text string, lang string, score double, _doc string"
LONG = " ".join(f"w{i}" for i in range(12_000))
ODD = [None, "", " ", "one", "a b", LONG, "x" * 30_000, "é   日本語 😀 \n\n", "same text of some more words here", "same text of some more words here"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and columns named like those that operators add."""
    rows = [(i, t, "en" if i % 2 else None, 0.5, "mine") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_decode_exactly(spark, docs, none):
    import sentencepiece
    path = _tokenizer("piece_bpe_32k.model")
    vocabulary, library = pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        assert r.token_ids == library.encode(r.text or "") and r.decoded == (r.text or "") and r._doc in ("mine", None)
    assert pieces.encode(none, vocabulary).count() == 0


def test_short_words_are_merged_as_long_ones_are(monkeypatch):
    """Made-up words of common syllables, with signs and characters that no piece has."""
    import sentencepiece
    path = _tokenizer("piece_bpe_32k.model")
    vocabulary, library = pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    random.seed(3)
    parts = ["tion", "elle", "ou", "é", "ê", "aux", "ing", "th", "er", "aaa", "S", "ß", "1", "00", "'s", ".", ",\n", "\t", "  ", " ", "ǂ", "𓀀", "的"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 25))) for _ in range(2000)]
    expected = library.encode(texts)
    for short in (pieces._SHORT, 0, 1 << 10):
        monkeypatch.setattr(pieces, "_SHORT", short)
        assert pieces.load(path).encode(pa.array(texts)).to_pylist() == expected


def test_a_word_is_segmented_once_whatever_signs_follow_it():
    vocabulary = pieces.load(_tokenizer("piece_bpe_32k.model"))
    words = cut(pa.array(["end end, end.\nend"]), vocabulary._begins, b" ").distinct.to_pylist()
    assert words.count(b" end") == 1 and not [w for w in words if w.startswith(b" end") and w != b" end"]


def test_unigram_pieces_have_the_best_score():
    """A small vocabulary against all ways to cut a word."""
    names = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca"]
    scores = np.array([-2.0, -2.5, -3.0, -3.2, -3.1, -7.5, -4.0])
    v = pieces.Vocabulary(names, scores, np.ones(7, bool), np.zeros(256, int), pieces.UNIGRAM, False)

    def best(word):
        return max((scores[names.index(word[:n])] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in names), default=0.0)

    words = ["abc", "abcabc", "cabca", "bbcaab"]
    for word, ids in zip(words, v.encode(pa.array(words)).to_pylist()):
        assert b"".join(names[i] for i in ids).decode() == word
        assert sum(scores[i] for i in ids) == pytest.approx(best(word.encode()))


def test_benchmark_passages_are_found_wherever_they_stand(spark, docs, none):
    items = spark.createDataFrame([(1, "One two three four five six seven eight nine ten eleven"), (2, "short one"), (3, None), (4, "!!"), (5, "solo")],
                                  "item_id long, text string")
    text = "zero one two three four, FIVE six seven eight nine ten! short one and SOLO"
    more = docs.unionByName(spark.createDataFrame([(50, text, None, None, None)], SCHEMA))
    rows = decontaminate.contamination(more, items).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(ODD) + 3
    assert (found[50].n_words, found[50].n_hit, found[50].item_ids) == (15, 13, ["1", "2", "5"])
    assert [i for i, r in found.items() if r.contaminated] == [50]
    assert decontaminate.without_benchmark_text(more, items).count() == len(rows) - 1
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(docs, items.limit(0)).filter("contaminated").count() == 0


def test_languages(spark, docs, none):
    texts = {"en": "the house and the garden with what they have there", "de": "das haus und der garten mit dem was sie nicht haben"}
    learn = spark.createDataFrame([(t + f" {t[i:]}", lang) for lang, t in texts.items() for i in range(9)], "text string, lang string")
    model = language.learn_filter(learn)
    assert model.predict(["they have the garden", "sie haben den garten nicht", None, "12 !"])[0] == ["en", "de", "und", "und"]
    rows = language.identify(docs, model).collect()
    assert len(rows) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows)
    assert language.identify(none, language.learn_filter(none)).count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark, docs, none):
    """'grubby' stands for an insult here."""
    texts = [f"A plain sentence number {i}. " + ("You grubby thing. " if i % 3 == 0 else "You nice thing. ") + "The end." for i in range(90)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(61, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn(rows, labels)
    got = toxicity.score_documents(rows, model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in got] == [i % 3 == 0 for i in range(90)]
    assert got[63].text[got[63].toxic_sentences[0].start:got[63].toxic_sentences[0].end].strip() == "You grubby thing"
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score_documents(docs, model).collect())
    assert toxicity.score_documents(docs, toxicity.learn(docs, labels.limit(0))).count() == len(ODD) + 2
    assert toxicity.score_documents(none, model).count() == 0


def test_fingerprints(spark, docs, none):
    rows = fingerprint.edited_fingerprints(docs).collect()
    assert len(rows) == len(ODD) + 2
    by_id = {r.doc_id: r for r in rows}
    assert by_id[8].fingerprint == by_id[9].fingerprint and by_id[8].near_next == 1.0
    assert by_id[4].edited_sha256 == hashlib.sha256(("a " + LONG[:1]).encode()).hexdigest()
    assert 0.2 < by_id[5].near_edited < 0.8
    assert fingerprint.edited_fingerprints(none).count() == 0


def _anchors(text):
    """The place and hash of each closed syncmer, found run by run."""
    def of_words(words, seed=42):
        for w in words:
            seed = xxhash.xxh64_intdigest(w, seed)
        return seed

    words = [w.encode() for w in re.findall("[^\\s\u0e00-\U0010ffff]+|\\S", text)]
    if len(words) < 6:
        return [(0, of_words([text.encode()]) >> 36)] if text else []
    out = []
    for at in range(len(words) - 5):
        inner = [of_words(words[i:i + 2]) for i in range(at, at + 5)]
        signed = [h - (1 << 64) if h >> 63 else h for h in inner]
        if min(signed) in (signed[0], signed[-1]):
            out.append((at, of_words([h.to_bytes(8, "little") for h in inner[::2]]) >> 36))
    return out


def _likeness(a, b):
    a, b = ({(before[1] if before else None, here[1], here[0] - (before[0] if before else 0)) for before, here in zip([None, *x], x)} for x in (a, b))
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def test_fingerprints_equal_a_search_run_by_run(spark):
    """Texts made up from a few words, some without spaces."""
    draw = np.random.default_rng(7)
    texts = [" ".join(draw.choice(["oak", "elm", "ash", "fir", "yew", "box", "bay"], int(n))) for n in draw.integers(0, 60, 20)]
    texts += ["".join(draw.choice(list("山川田中水火木"), 40)), "春夏秋冬", "", texts[3] + " " + texts[4], "one " * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in fingerprint.edited_fingerprints(rows).collect():
        text, after = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for got, t in ((r.fingerprint, text), (r.edited_fingerprint, edited)):
            at, found = 0, []
            for i in range(0, len(got), 8):
                at += int(got[i], 16)
                found.append((at, int(got[i + 1:i + 8], 16)))
            assert found == _anchors(t)
        assert r.near_edited == pytest.approx(_likeness(_anchors(text), _anchors(edited)))
        assert r.near_next == pytest.approx(_likeness(_anchors(text), _anchors(after)))


def test_a_passage_has_the_same_anchors_wherever_it_stands(spark):
    passages = ["".join(np.random.default_rng(3).choice(list("天地玄黃宇宙洪荒日月"), 300)), " ".join(f"word{i}" for i in range(300))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([passages[0], "新" + passages[0], passages[1], "new " + passages[1]])], "doc_id long, text string")
    near = {r.doc_id: r.near_next for r in fingerprint.edited_fingerprints(rows).collect()}
    assert near[0] > 0.95 and near[2] > 0.95 and near[1] == near[3] == 0


def test_archives_keep_payloads_and_push_filters_down(spark):
    page = "<p>" + "text " * 50
    pages = spark.createDataFrame([(1, "http://a/\nx", page), (2, None, page), (3, "http://b", None), (4, "http://c", "tiny"), (5, "http://c", "tiny"),
                                   (0, "http://d", page), (None, "http://e", page), (9, "http://f", "long " * 200_000)], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="tickline-test-")
    warc.archive_pages(pages, folder)
    rows = {r.record_id: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(rows) == 8 and rows["urn:page:1"].refers_to == rows["urn:page:2"].refers_to == "urn:page:0"
    assert rows["urn:page:0"].payload == page.encode() and rows["urn:page:5"].record_type == "response"
    assert rows["urn:page:9"].payload_bytes == 1_000_000 and rows["urn:page:1"].payload_bytes == len(page)
    assert spark.read.format("warc").load(folder).filter("record_type = 'revisit'").count() == 2
    reader = warc.WarcReader(folder)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])) == []
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == 2
    warc.archive_pages(pages.limit(0), other := tempfile.mkdtemp(prefix="tickline-test-"))
    assert spark.read.format("warc").load(other).count() == 0


def test_likelihoods(spark, docs, none):
    rows = markov.score_texts(docs.withColumn("learn", F.coalesce(F.col("doc_id") != 4, F.lit(True))), "learn").collect()
    assert len(rows) == len(ODD) + 2 and all(np.isfinite([r.score, r.base_score]).all() for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[4] == 3
    assert markov.score_texts(none.withColumn("learn", F.lit(True)), "learn").count() == 0


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng, n = np.random.default_rng(3), markov.STATES
    shares = lambda *size: (x := rng.random(size)) / x.sum(-1, keepdims=True)
    model = markov.Model({}, np.zeros(5), np.zeros(5), shares(n), shares(n, n), shares(n, 5).T)
    text = np.array([1, 4, 0, 2])
    total = sum(model.start[a] * model.emit[1, a] * model.step[a, b] * model.emit[4, b] * model.step[b, c] * model.emit[0, c]
                * model.step[c, d] * model.emit[2, d] for a in range(n) for b in range(n) for c in range(n) for d in range(n))
    assert model.likelihoods([text, text[:1]])[0] == pytest.approx(np.log10(total))
    before = model.likelihoods([text] * 3).sum()
    start, step, emit = model.expected([text] * 3)
    assert emit.sum() == pytest.approx(12) and step.sum() == pytest.approx(9) and start.sum() == pytest.approx(3)
    better = markov.Model({}, np.zeros(5), np.zeros(5), start / 3, step / step.sum(1, keepdims=True), emit / emit.sum(0))
    assert better.likelihoods([text] * 3).sum() >= before


def test_words_that_disclose_personal_data(spark, docs, none):
    """Invented people and addresses."""
    texts = [f"Note {'abcdefghijklmnop'[i]} says write to Quillon Marsh at q.marsh@example.org about the {w} please" for i, w in
             enumerate(["boat", "farm", "mill", "road"])] + ["please write to the office at any time about the boat"] * 30
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in personal.find(rows).withColumn("clean", personal.redact(F.col("text"), F.col("personal"))).collect()}
    assert "Quillon" not in got[0].clean and "Marsh" not in got[0].clean and "<EMAIL>" in got[0].clean
    assert "write to" in got[0].clean and got[9].clean == texts[9] and got[9].personal == []
    assert personal.find(docs).count() == len(ODD) + 2 and personal.find(docs).columns == [*docs.columns, "personal"]
    assert personal.find(none).count() == 0


def test_repeated_contact_lines_disclose_a_name(spark):
    """An invented person."""
    texts = ["Letters to Brindel under b@example.org please"] * 4 + ["Letters to the office under this roof please"] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal.find(rows).select(personal.redact(F.col("text"), F.col("personal")).alias("clean")).distinct().collect()
    assert {r.clean for r in got} == {"Letters to <TERM> under <EMAIL> please", texts[-1]}


def test_disclosing_words_are_removed_everywhere(spark):
    """An invented person with two different contact lines."""
    line = "Contact the desk of our editor Brindel, who answers all letters within a few days, under b@example.org"
    other = "Letters for Brindel go to b@example.org"
    texts = [f"Page {i} of the paper.\n{line if i else other}\nThanks to BRINDEL for page {i}." for i in range(4)] + ["A letter by Brindel alone."] \
        + ["Contact the desk of our paper, who answers all letters within a few days under the editor"] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.clean for r in personal.find(rows).select("doc_id", personal.redact(F.col("text"), F.col("personal")).alias("clean")).collect()}
    assert got[4] == "A letter by <TERM> alone." and got[5] == texts[5]
    assert not any("brindel" in t.lower() for t in got.values()) and "our editor <TERM>, who" in got[1] and "under <EMAIL>" in got[1]


def test_one_repeated_paragraph_discloses_only_beside_its_value(spark):
    """An invented person whose only contact line is repeated word for word."""
    texts = ["Letters to Brindel under b@example.org please\nSigned BRINDEL"] * 4 + ["A letter by Brindel alone"] \
        + ["Letters to the office under this roof please signed"] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.clean for r in personal.find(rows).select("doc_id", personal.redact(F.col("text"), F.col("personal")).alias("clean")).collect()}
    assert got[0] == "Letters to <TERM> under <EMAIL> please\nSigned <TERM>"
    assert [got[i] for i in range(4, 45)] == texts[4:]


def test_token_files_hold_every_document_in_order(spark, docs, none):
    from tokenizers import Tokenizer
    path, folder = _tokenizer("byte_bpe_50k.json"), tempfile.mkdtemp(prefix="tickline-test-")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, folder, path)
    start = 0
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    ordered = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert len(rows) == len(ordered)
    for doc, r in zip(ordered, rows):
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(none, f"{folder}/none", path)
    assert token_files.read_token_files(spark, f"{folder}/none").count() == 0


def test_added_tokens_in_texts_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer
    path = _tokenizer("byte_bpe_50k.json")
    encoder, library = token_files.SegmentEncoder(path), Tokenizer.from_file(path)
    texts = ["a<|endoftext|>b", None, "plain words", "<|endoftext|>", "two <|endoftext|> <|endoftext|>\n"]
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts] and len(got[0]) == 3


def test_near_copies(spark, docs, none):
    base = [f"word{i}" for i in range(200)]
    near = " ".join([*base[:100], "changed", *base[101:]])
    texts = [" ".join(base), near, re.sub("word", "WORD", near), " ".join(base[:100]), " ".join(base)]
    more = docs.unionByName(spark.createDataFrame([(100 + i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA))
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(more).collect()}
    assert [classes[100 + i] for i in range(5)] == [100, 100, 100, 103, 100] and classes[9] == 8
    kept = near_copies.keep_one_of_each(more)
    assert kept.columns == more.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2, 3, 4, 5, 6, 7, 8, 100, 103]
    assert near_copies.keep_one_of_each(none).count() == 0


def test_different_texts_with_one_id_are_kept(spark):
    """Made-up texts."""
    words = [f"word{i}" for i in range(100)]
    first, near = " ".join(words), " ".join([*words[:-1], "changed"])
    rows = [(1, first), (2, near), (2, "a text of its own"), (3, "one text"), (3, "another text"), (3, "one text"), (1, near)]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.doc_id > 1) == [(2, "a text of its own"), (3, "another text"), (3, "one text")]
    assert len(kept) == 4


def test_texts_stay_in_place_where_near_copies_are_dropped(spark, monkeypatch):
    """Made-up texts: three near copies, one row twice, and one without an id."""
    words = [f"word{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(3)] + [(5, "one text"), (5, "one text"), (6, "another text"), (None, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_copies.keep_one_of_each(docs)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        monkeypatch.setattr(near_copies, "SMALL", 0)
        for result in (kept, near_copies.keep_one_of_each(docs)):
            assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in result.collect()) == [(-1, "another text"), (0, rows[0][1]), (5, "one text"), (6, "another text")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_near_copies_are_found_among_texts_of_one_template(spark, monkeypatch):
    """Made-up forms: all share two thirds of their words, and some pairs nearly all."""
    form = [f"form{i}" for i in range(160)]
    texts = []
    for i in range(150):
        own = [f"own{i}x{k}" for k in range(40)]
        texts += [" ".join(form + own), " ".join(form + own[:-8] + [f"late{i}x{k}" for k in range(8)])]
    texts += [" ".join([*(f"page{k}" for k in range(200)), f"end{i}"]) for i in range(40)]
    links = near_copies.alike(pa.array(texts))
    left, right = np.nonzero(np.ones(links.shape, bool))
    close = near_copies.similarities(pa.array(texts).take(left), pa.array(texts).take(right)) >= near_copies.SIMILARITY
    assert (links == (close.reshape(links.shape) & ~np.eye(len(texts), dtype=bool))).all()
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copy_classes(rows).collect()}
    assert got == {i: (i - i % 2, 1) if i < 300 else (300, 39) for i in range(len(texts))}


def test_signatures_estimate_weighted_similarity():
    a, b = "a b c d e f g h i j k l " * 4 + "m n o p q r s", "a b c d e f g h i j k l " * 3 + "t u v w x y z"
    true = near_copies.similarities(pa.array([a]), pa.array([b]))[0]
    first, second = near_copies.signatures(*near_copies.bags(pa.array([a, b])), 2, 1 << 14)
    assert (first == second).mean() == pytest.approx(true, abs=0.02)

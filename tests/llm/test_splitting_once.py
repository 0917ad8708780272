"""Finding benchmark passages splits each text once."""

from tickline.llm import decontaminate


def test_documents_are_split_into_words_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c d"), (2, "a")], "item_id long, text string")
    found = decontaminate.contamination(docs, items)
    found.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found.collect()) == [(1, 4, 4), (2, 0, 0)]

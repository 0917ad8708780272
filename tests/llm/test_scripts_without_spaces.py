"""Texts without spaces, made up for this test, have the library's ids and are cut into short words."""

import os
import random

import pyarrow as pa
from tickline.llm import pieces
from tickline.llm.segments import cut


def test_ids_of_texts_without_spaces():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = pieces.load(path), SentencePieceProcessor(model_file=path)
    random.seed(8)
    letters = ["的一是不了人我在有他这中大来上国", "ひらがなカタカナ漢字、。ー", "สวัสดีครับ", "한국어텍스트", "abc é—“”…", "😀🎉", " "]
    texts = ["".join(random.choice(random.choice(letters)) for _ in range(random.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(random.choice(letters[0]) for _ in range(4000)), "—".join(["don't", "“quoted”", "a…b"])]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    words = cut(pa.array(texts[-2:-1]), vocabulary._begins).distinct.to_pylist()
    assert max(map(len, words)) <= 12

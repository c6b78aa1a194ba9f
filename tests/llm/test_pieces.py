import os
import random

import numpy as np
import pytest
import sentencepiece

from trailmark.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return PieceVocabulary.from_file(model_path)


@pytest.fixture(scope="module")
def peer(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def test_ids_agree_with_the_model_s_own_library(vocabulary, peer):
    rng = random.Random(21)
    parts = [" ", "  ", "▁", "▁▁", "a", "the", "ing", "\r", "\n", "\t", ";", ")", "{", "é", "漢", "ก", "😀", "<s>", "\x00", "1", "23", "er", " t", "ﬁ", "�", "́", " " * 16]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    ids = [vocabulary.encode(text).tolist() for text in texts]
    assert ids == peer.encode(texts)
    assert [vocabulary.decode(x) for x in ids] == [peer.decode(x) for x in ids]


def test_any_ids_decode_alike(vocabulary, peer):
    rng = random.Random(22)
    for _ in range(10_000):
        ids = [rng.choice([0, 1, 2, 259, 28705, rng.randrange(3, 259), rng.randrange(3, 32_000)]) for _ in range(rng.randint(0, 6))]
        assert vocabulary.decode(ids) == peer.decode(ids), ids


def test_long_words_encode_alike(vocabulary, peer):
    rng = random.Random(23)
    for text in ("a" * 200_000, " " * 100_001, "ab" * 50_000, "".join(rng.choices("etaoinshr", k=100_000))):
        assert vocabulary.encode(text).tolist() == peer.encode(text)


def test_pieces_that_cross_spaces():
    """A small vocabulary made up for the test, compared with joining step by step."""
    scores = {piece: -float(i) for i, piece in enumerate(["b▁", "ab", "b▁a", "▁▁", "aa", "ab▁", "▁ab▁a", "a", "b", "▁"])}
    made_up = PieceVocabulary(scores, {piece: i for i, piece in enumerate(scores)}, list(range(10, 266)), set(), 266)
    rng = random.Random(24)
    for _ in range(3_000):
        text = "".join(rng.choices("ab  c", k=rng.randint(1, 12)))
        parts = list("▁" + text.replace(" ", "▁"))
        while True:
            unions = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not unions:
                break
            _, i = min(unions)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert made_up.encode(text).tolist() == [x for part in parts for x in np.frombuffer(made_up._ids_of_piece(part), np.int32)], text


def test_documents_come_back(documents, vocabulary):
    texts = [None, "", " ", "Two  spaces\n\tand a tab", "é漢🙂" * 50, "same", "same", "word " * 100_000]
    docs = documents(texts).withColumnRenamed("lang", "ids")
    encoded = encode_pieces(docs, vocabulary)
    rows = decode_pieces(encoded, vocabulary).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [t or "" for t in texts]
    assert [r["ids"] for r in rows] == [vocabulary.encode(t or "").tolist() for t in texts]
    assert [r["text"] for r in encode_pieces(docs, vocabulary, and_decode=True).orderBy("doc_id").collect()] == [t or "" for t in texts]
    assert decode_pieces(encode_pieces(docs.limit(0), vocabulary), vocabulary).collect() == []

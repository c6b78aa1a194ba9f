import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from trailmark.llm.bpe import ByteBpe, decode_documents, encode_documents, encoding_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def peer(bpe):
    return tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_ids_agree_with_a_tokenizer_that_uses_the_pattern(bpe, peer):
    rng = random.Random(14)
    pieces = ["'", "'s", "'re", "'ll", "'v", "'t", "'d", "e", "s", "l", "m", " ", "  ", "\n", "\t", " ", "\x1c", "1", "٣", "é", "漢", "!", "?", "🙂", "the", "<|endoftext|>"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert bpe.encode(text).tolist() == peer.encode_ordinary(text), text


def test_long_pieces_merge_alike(bpe, peer):
    rng = random.Random(15)
    for length in (499, 501, 5_000):
        word = "".join(rng.choices("etaoinshr", k=length))
        assert bpe.encode(word).tolist() == peer.encode_ordinary(word)
    assert bpe.decode(bpe.encode("a" * 200_000)) == b"a" * 200_000


def test_documents_come_back_whole(documents, bpe):
    texts = [None, "", " ", "It's they'll  be\n\n\tback 2024!", "é漢🙂" * 50]
    docs = documents(texts).withColumnRenamed("lang", "ids")
    encoded = encode_documents(docs, bpe)
    assert [r["text"] for r in decode_documents(encoded, bpe).orderBy("doc_id").collect()] == [t or "" for t in texts]
    for r, text in zip(encoded.orderBy("doc_id").collect(), texts):
        raw = (text or "").encode()
        assert [raw[a:b] for a, b in zip(r["offsets"], r["offsets"][1:])] == [bpe.tokens[i] for i in r["ids"]]
    for r, text in zip(encoding_digests(docs, bpe).orderBy("doc_id").collect(), texts):
        ids = bpe.encode(text or "")
        want = len(ids), hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(r)[1:] == want
    assert encoding_digests(docs.limit(0), bpe).collect() == []

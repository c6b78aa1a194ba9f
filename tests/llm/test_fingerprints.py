import hashlib
import random

import numpy as np
import pytest

from trailmark.llm.fingerprints import OrderMinHash, as_hex, edited_fingerprints, fingerprint_documents, likeness

HASHER = OrderMinHash()


def write(rng, n):
    return "".join(rng.choices("abcdefgh é", k=n))


def test_kmers_are_numbered_by_occurrence():
    text = "abcdefgh" * 3 + "abcdefgx"
    kmers = HASHER.numbered_kmers(text)
    seen, names = {}, []
    for i in range(len(text) - 7):
        kmer = text[i:i + 8]
        seen[kmer] = seen.get(kmer, 0) + 1
        names.append((kmer, seen[kmer]))
    assert len(set(kmers.tolist())) == len(set(names)) == len(kmers)
    again = HASHER.numbered_kmers("12" + text)
    assert again[-1] == kmers[-1] and set(kmers.tolist()) <= set(again.tolist())


def test_likeness_falls_with_edits_and_moved_text():
    rng = random.Random(12)
    text = write(rng, 3000)
    own = HASHER.signature(text)
    few = "".join(c if rng.random() > 0.003 else "#" for c in text)
    many = "".join(c if rng.random() > 0.05 else "#" for c in text)
    moved = text[1500:] + text[:1500]
    near = [likeness(own, HASHER.signature(x)) for x in (text, few, many, write(rng, 3000))]
    assert near[0] == 1 and near[0] > near[1] > near[2] >= near[3] and near[3] < 0.05
    # The same k-mers in another order are less alike.
    assert likeness(own, HASHER.signature(moved)) < 0.8


@pytest.mark.parametrize("parts", [1, 4, 50])
def test_every_document_meets_its_successor(documents, parts):
    rng = random.Random(13)
    texts = [write(rng, rng.choice([0, 1, 2, 3, 10, 400])) for _ in range(40)] + [None, "é" * 90_000]
    rows = {r["doc_id"]: r for r in edited_fingerprints(documents(texts).repartition(5), parts=parts).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        r = rows[i]
        own, changed, other = map(HASHER.signature, (text, edited, after))
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (as_hex(own), as_hex(changed))
        assert (r["near_edited"], r["near_next"]) == (np.mean(own == changed), np.mean(own == other))


def test_odd_rows(documents):
    docs = documents(["same text", "same text", "b"]).withColumnRenamed("lang", "part")
    prints = [r["fingerprint"] for r in fingerprint_documents(docs).orderBy("doc_id").collect()]
    assert prints[0] == prints[1] != prints[2]
    nameless = docs.selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text", "part")
    assert edited_fingerprints(nameless.union(nameless)).count() == 6
    assert edited_fingerprints(docs.limit(1)).collect()[0]["near_next"] == 1
    assert edited_fingerprints(docs.limit(0)).collect() == []

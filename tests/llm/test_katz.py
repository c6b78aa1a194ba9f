import math
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from trailmark.llm.katz import discounts, score_texts


class PlainKatz:
    """The same model with dictionaries, evaluated token by token."""

    def __init__(self, texts):
        rows = [self.tokens(t) for t in texts]
        self.words = Counter(w for r in rows for w in r)
        self.total = sum(self.words.values())
        self.pairs = Counter((a, b) for r in rows for a, b in zip(["END", *r], r))
        self.cut = {n: d for n, d in enumerate(discounts(Counter(self.words.values())), 1)}
        self.pair_cut = {n: d for n, d in enumerate(discounts(Counter(self.pairs.values())), 1)}

    @staticmethod
    def tokens(text):
        return [*(text or "").lower().split(), "END"]

    def alone(self, word):
        if word in self.words:
            n = self.words[word]
            return n * self.cut.get(n, 1) / (self.total + 1)
        return 1 - sum(self.alone(w) for w in self.words)

    def after(self, word, first):
        if first not in self.words:
            return self.alone(word)
        share = lambda n: n * self.pair_cut.get(n, 1) / (self.words[first] + 1)
        if (first, word) in self.pairs:
            return share(self.pairs[first, word])
        seen = [(b, n) for (a, b), n in self.pairs.items() if a == first]
        return self.alone(word) * (1 - sum(share(n) for _, n in seen)) / (1 - sum(self.alone(b) for b, _ in seen))


def corpus():
    rng = random.Random(9)
    words = [f"W{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    return [" ".join(rng.choices(words, weights, k=rng.randint(0, 40))) for _ in range(80)] + [None, "", "w1\tw2\n w1"]


@pytest.mark.parametrize("shares", [(2e-6, 2e-6), (0.01, 0.01), (0.5, 0.5), (0.02, 0.001), (0.004, 2.0), (0.01, 0.005, 100)])
def test_scores_agree_with_the_plain_model(documents, shares):
    known, new = corpus(), ["w1 w2 unheard w3", "w59 w58 w57 w1 w1", None, "unheard unheard"]
    plain = PlainKatz(known)
    for first in ["END", "w0", "w1", "w59", "unheard"]:
        assert sum(plain.after(w, first) for w in [*plain.words, "unheard"]) == pytest.approx(1)
    rows = {r["doc_id"]: r for r in score_texts(documents(known + new), F.col("doc_id") < len(known), *shares).collect()}
    assert len(rows) == len(known + new) and {r["train_tokens"] for r in rows.values()} == {plain.total}
    whole = plain.total + 0.5 * (len(plain.words) + 1)
    for i, text in enumerate(known + new):
        tokens = plain.tokens(text)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(w in plain.words for w in tokens))
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((plain.words[w] + 0.5) / whole) for w in tokens))
        assert rows[i]["score"] == pytest.approx(sum(math.log10(plain.after(b, a)) for a, b in zip(["END", *tokens], tokens)))


def test_nothing_to_learn_from_or_to_score(documents):
    never = F.lit(None).cast("boolean")
    assert [tuple(r)[1:] for r in score_texts(documents(["a"]), never).collect()] == [(2, 0, pytest.approx(0), pytest.approx(0), 0)]
    assert score_texts(documents([]).withColumnRenamed("lang", "first"), F.lit(True)).collect() == []


def test_repeated_rows_count_as_one_document(documents):
    docs = documents(["a b", "c"])
    rows = {r["doc_id"]: r["n_tokens"] for r in score_texts(docs.union(docs), F.lit(True)).collect()}
    assert rows == {0: 6, 1: 4}


def test_a_very_long_text_is_scored_whole(documents):
    texts = ["a b c " * 400_000, "a b", "x"]
    plain = PlainKatz(texts[:2])
    rows = {r["doc_id"]: r for r in score_texts(documents(texts), F.col("doc_id") < 2, part_tokens=100_000).collect()}
    assert rows[0]["n_tokens"] == 1_200_001
    for i, text in enumerate(texts):
        tokens = plain.tokens(text)
        assert rows[i]["score"] == pytest.approx(sum(math.log10(plain.after(b, a)) for a, b in zip(["END", *tokens], tokens)))

import random

import pytest

from trailmark.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments, score_toxicity

CALM = [f"{a}{b}" for a in ("lam", "tor", "vel", "min", "quo", "ser") for b in ("ba", "co", "di", "fu", "ge", "hi", "jo")]
RUDE = ["zonkhead", "zonkheads", "flumwit", "grobface"]  # insults made up for the test


def brute_segments(scores):
    """The best segment, then the best ones to its left and right, and so on."""
    best = None
    for i in range(len(scores)):
        for j in range(i, len(scores)):
            key = (sum(scores[i:j + 1]), -(j - i))
            if key[0] > 0 and (best is None or key > best[0]):
                best = key, i, j
    if best is None:
        return []
    _, i, j = best
    return brute_segments(scores[:i]) + [(i, j, sum(scores[i:j + 1]))] + [(a + j + 1, b + j + 1, s) for a, b, s in brute_segments(scores[j + 1:])]


def test_segments_agree_with_a_search_of_all():
    rng = random.Random(7)
    for _ in range(300):
        hits = {i: 2.0 ** rng.randint(-3, 3) + rng.random() for i in range(14) if rng.random() < 0.4}
        scores = [hits.get(i, -0.5) for i in range(14)]
        got = maximal_segments(sorted(hits.items()), 0.5)
        want = brute_segments(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert [s for *_, s in got] == pytest.approx([s for *_, s in want])


def write(rng, toxic):
    words = rng.choices(CALM, k=rng.randint(20, 200))
    if toxic:
        at = rng.randrange(len(words))
        words[at:at] = [rng.choice(RUDE), "x", rng.choice(RUDE)]
    return " ".join(words)


def test_unseen_texts_are_told_apart(documents, spark):
    rng = random.Random(8)
    toxic = [int(i % 5 == 0) for i in range(600)]
    docs = documents([write(rng, t) for t in toxic])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic[:400])] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    rows = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    right = sum((rows[i]["score"] >= 0.5) == bool(toxic[i]) for i in range(400, 600))
    assert right >= 196
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = rows[500]["passages"]
    assert any(w in text[500][p["start"]:p["end"]] for p in found for w in RUDE)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["score"] < 0.5 for r in rows.values())


def test_odd_texts_and_missing_labels(documents, spark):
    docs = documents([None, "", "İ" * 3, "a" * 100_000]).withColumnRenamed("lang", "score")
    for rows, score in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1)):
        model = fit_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert [round(r["score"]) for r in score_toxicity(docs, model).collect()] == [score] * 4
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_frequent_words_have_scores_of_their_own(documents, spark):
    rng = random.Random(9)
    # An insult made up for the test, and a harmless word that begins alike.
    texts = [" ".join(rng.choices(CALM, k=30) + ["zonkhead" if i % 2 else "zonkers"]) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = fit_toxicity(documents(texts), labels, known_docs=50)
    assert model.words["zonkhead"] > 1 and model.words["zonkers"] < -1
    assert model.rate_text("a zonkhead")["score"] > 0.5 > model.rate_text("a zonkers")["score"]
    assert len(model.segments("漢字 and more")[1]) == 0 and model.segments("漢字 and more")[0] == 4

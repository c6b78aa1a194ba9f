import random

import xxhash

from trailmark.llm import components as component_steps
from trailmark.llm import simhash
from trailmark.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups, near_fingerprints

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text, k=3):
    words = [w for w in "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text)
             .translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest index reachable over pairs within the distance, by brute force."""
    label = list(range(len(prints)))
    while True:
        new = [min(label[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= distance) for i in range(len(prints))]
        if new == label:
            return label
        label = new


def test_fingerprint_counts_every_shingle():
    rng = random.Random(1)
    texts = ["", " \t\n", "One", "one TWO", "Été à la mer\x1fx", "a b c d a b c d", " ".join(rng.choices(WORDS, k=2000))]
    for text in texts:
        assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_groups_agree_with_all_pairs(documents):
    rng = random.Random(2)
    base = rng.choices(WORDS, k=300)
    texts = [None, "", "  ", "Hello", "hello"]
    for i in range(60):  # a chain of small edits, and texts of their own
        if i % 3 == 0:
            base = base[:]
            base[rng.randrange(300)] = rng.choice(WORDS)
        texts.append(" ".join(base if i % 3 < 2 else rng.choices(WORDS, k=40)))
    got = {r["doc_id"]: r for r in near_duplicate_groups(documents(texts), 3, 2).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == components(prints, 2)


def test_links_connect_what_is_within_each_distance(spark):
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(8):
            prints.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    signed = [x - 2**64 if x >> 63 else x for x in prints]
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    for distance in (0, 1, 2, 3):
        links = near_fingerprints(df, distance).collect()
        assert all((r["a"] % 2**64 ^ r["b"] % 2**64).bit_count() <= distance for r in links)
        label = {x: x for x in signed}
        for _ in prints:
            for r in links:
                label[r["a"]] = label[r["b"]] = min(label[r["a"]], label[r["b"]])
        want = components(prints, distance)
        assert len(set(label.values())) == len(set(want))


def test_crowded_segments_lose_no_link(spark):
    rng = random.Random(4)
    prints = set()
    for half in (0, 32):  # many share one half of their bits and differ in the other
        base = rng.getrandbits(64)
        for _ in range(25):
            x = base ^ rng.getrandbits(32) << half
            for _ in range(8):
                prints.add(x)
                x ^= (1 << half + rng.randrange(32)) ^ (1 << rng.randrange(64))
    prints = sorted(prints)
    signed = [x - 2**64 if x >> 63 else x for x in prints]
    rows = near_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 2).collect()
    label = dict(zip(signed, range(len(signed))))
    while True:
        before = dict(label)
        for r in rows:
            label[r["a"]] = label[r["b"]] = min(label[r["a"]], label[r["b"]])
        if label == before:
            break
    assert [label[x] for x in signed] == components(prints, 2)
    assert len(rows) < 65 * len(prints)


def test_one_document_of_each_group_stays(documents, spark):
    docs = documents(["a b c d", "a b c d", "x y z", None, ""]).withColumnRenamed("lang", "component_id")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert keep_one_per_group(docs.limit(0)).collect() == []


def test_grouping_collects_no_table_on_the_driver(documents, monkeypatch):
    plans = []

    def noted(df, label, store=simhash.stored):
        kept = store(df, label)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(simhash, "stored", noted)
    monkeypatch.setattr(component_steps, "stored", noted)
    noted(near_duplicate_groups(documents(["one two three four", "one two three four", "five"])), "groups")
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_dropped_documents_are_not_collected_on_the_driver(documents):
    kept = keep_one_per_group(documents(["one two three four", "one two three four", "five"]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert "Broadcast" not in plan
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]

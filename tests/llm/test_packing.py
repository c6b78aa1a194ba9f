import itertools
import random
from collections import defaultdict

import numpy as np

from trailmark.llm.packing import optimal_bounds, pack_by_length


def padding(lengths, counts, bounds):
    return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))


def test_bounds_waste_as_little_as_any_choice():
    rng = random.Random(4)
    for _ in range(60):
        lengths = sorted(rng.sample(range(0, 60), rng.randint(1, 9)))
        counts = [rng.randint(1, 20) for _ in lengths]
        k = rng.randint(1, 5)
        best = min(padding(lengths, counts, [*c, lengths[-1]]) for c in itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1))
        bounds = optimal_bounds(np.array(lengths), np.array(counts), k)
        assert len(bounds) <= k and padding(lengths, counts, bounds) == best


def test_batches_are_full_and_hold_every_row(documents):
    rng = random.Random(5)
    texts = [None, "", " \t"] + ["w " * rng.randint(1, 60) for _ in range(300)] + ["w " * 5000, "a b"]
    rows = pack_by_length(documents(texts), n_buckets=4, token_budget=200).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    batches = defaultdict(list)
    for r in rows:
        assert r["n_tokens"] <= r["padded_tokens"]
        batches[r["bucket_id"], r["batch_id"]].append(r)
    for (bucket, batch), members in batches.items():
        size = max(200 // max(members[0]["padded_tokens"], 1), 1)
        last = (bucket, batch + 1) not in batches
        assert len(members) == size or last and len(members) < size
        assert sorted(r["position"] for r in members) == list(range(len(members)))


def test_no_rows_and_repeated_rows(documents):
    assert pack_by_length(documents([])).collect() == []
    docs = documents(["a b"]).withColumnRenamed("lang", "shard")
    assert pack_by_length(docs.union(docs)).count() == 2

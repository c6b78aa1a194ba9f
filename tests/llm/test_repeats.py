import hashlib
import random

from trailmark.llm.repeats import collapse_repeats, repeat_digests, repeated_runs


def runs_by_definition(words):
    """Every maximal stretch of each period, without those that have a smaller one."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(6, 4 * period) and not any(words[i:i + length - q] == words[i + q:i + length] for q in range(1, period)):
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(rng):
    words = []
    while len(words) < 300 and rng.random() < 0.8:
        period = rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 12, 15, 16, 17, 24, 31, 33])
        block = [str(rng.randrange(rng.choice([2, 3, 4]))) for _ in range(period)]
        words += (block * 8)[:int(period * rng.choice([1, 3, 3.9, 4, 4.1, 5, 7]))]
        words += [str(rng.randrange(3)) for _ in range(rng.choice([0, 0, 0, 5]))]
        if rng.random() < 0.2:
            words += words[:40]
    return words


def test_runs_agree_with_their_definition(documents):
    rng = random.Random(31)
    rows = [repetitive_words(rng) for _ in range(1_500)]
    for r in repeated_runs(documents([" ".join(words) for words in rows])).collect():
        words = rows[r["doc_id"]]
        want = runs_by_definition(words)
        assert [tuple(x) for x in r["runs"]] == want, words
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(documents):
    texts = [None, "", " \n", "a", "a\ta a  a a a", "a a a a a a", "a a a a a a", "x y " * 200_000 + "z", " ".join(bin(i)[2:] for i in range(50_000))]
    docs = documents(texts).withColumnRenamed("lang", "runs").withColumnRenamed("source", "collapsed")
    rows = {r["doc_id"]: r for r in repeated_runs(docs).collect()}
    assert [[tuple(x) for x in rows[i]["runs"]] for i in range(len(texts))] == [[], [], [], [], [(0, 6, 1)], [(0, 6, 1)], [(0, 6, 1)], [(0, 400_000, 2)], []]
    assert [rows[i]["collapsed"] for i in range(8)] == ["", "", "", "a", "a", "a", "a", "x y z"]
    assert repeated_runs(docs.limit(0)).collect() == []
    short = {r["doc_id"]: r["text"] for r in collapse_repeats(docs).collect()}
    assert [short[i] for i in range(8)] == [None, "", " \n", "a", "a", "a", "a", "x y z"]


def test_the_longest_run_and_digests(documents):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first, second = repeat_digests(documents(["a a a a a a b c b c b c b c", "no run"])).orderBy("doc_id").collect()
    assert tuple(first) == (0, 2, 6, 8, 2, 4000, sha("0,6,1\n6,8,2\n"), sha("a b c"))
    assert tuple(second) == (1, 0, None, None, None, None, sha(""), sha("no run"))

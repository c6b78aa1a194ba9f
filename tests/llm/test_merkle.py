import hashlib
import random

from pyspark.sql import functions as F

from trailmark.llm.merkle import folded, manifest, proof_digest, row_digest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(nodes):
    """Root and, for every node, its siblings on each level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append("".join(nodes[j] for j in run if j != i))
        nodes, below = [sha("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], ["".join(x) for x in proofs]


def manifest_by_hand(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(r) for r in sources[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    return sorted((leaf_of(r), trees[s][0], root, sha(proof + rest)) for s, rest in zip(names, above) for r, proof in zip(sources[s], trees[s][1]))


def test_manifest_agrees_with_a_tree_built_by_hand(spark):
    rng = random.Random(41)
    sizes = {"large": 2_200, "729": 729, "730": 730, None: 5, "": 1, "é": 4, "Z": 3, "z": 2}
    rows = [(i, source, rng.choice(["en", None]), rng.choice([7, None]), rng.choice(["é\n漢", "", None, str(i)]))
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[5], rows[5], (None, "Z", None, None, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], f"{COLUMNS}, place int, `group` int")
    made = manifest(docs, keep=("place",))
    found = made.select("leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, found)) == manifest_by_hand(rows)
    assert made.filter(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == len(rows)


def test_a_changed_text_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, f"line\n{i}") for i in range(10)], COLUMNS)
    docs = docs.withColumn("copy", F.when(F.col("doc_id") == 4, F.translate("text", "\n", "")).otherwise(F.col("text")))
    copies = docs.withColumn("copy", row_digest(("doc_id", "source", "lang", "n_chars", "copy")))
    made = manifest(copies, keep=("copy",))
    assert [r[0] for r in made.filter(folded(F.col("copy"), F.col("proof")) != F.col("root")).select("doc_id").collect()] == [4]


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, "x" * 3_000_000)], COLUMNS)
    row = manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf_of(docs.first()) and row["proof"] == []
    assert manifest(docs.limit(0)).collect() == []

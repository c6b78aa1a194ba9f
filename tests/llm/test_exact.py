import hashlib

from trailmark.llm.exact import duplicate_groups

TEXTS = ["a b", "ab", "a  b ", None, "", " \n", "a b", "x" * 50_000, "x" * 50_000 + "y", "é", " é", "ab"]


def expected(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\v\f\r"), []).append(i)
    out = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            out[i] = (keep, len(ids), i == keep, hashlib.sha256(content.encode()).hexdigest())
    return out


def test_groups_of_equal_texts(documents):
    got = {r["doc_id"]: tuple(r)[1:] for r in duplicate_groups(documents(TEXTS)).collect()}
    assert got == expected(TEXTS)


def test_full_tables_deal_the_rest_again(documents):
    texts = TEXTS + [f"text {i % 40}" + " " * (i % 7) for i in range(200)]
    got = {r["doc_id"]: tuple(r)[1:] for r in duplicate_groups(documents(texts).repartition(3), table_bytes=700).collect()}
    assert got == expected(texts)


def test_repeated_rows_missing_ids_and_no_rows(documents, spark):
    docs = documents(["t", "t"]).selectExpr("text", "if(doc_id = 0, null, doc_id) as doc_id", "lang as keep_id")
    rows = duplicate_groups(docs.union(docs)).collect()
    assert sorted((r["doc_id"] or -1, r["keep_id"], r["group_size"], r["kept"]) for r in rows) == [(-1, 1, 4, False)] * 2 + [(1, 1, 4, True)] * 2
    assert duplicate_groups(docs.limit(0)).collect() == []

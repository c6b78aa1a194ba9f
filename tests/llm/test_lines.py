from trailmark.llm.lines import drop_boilerplate_lines


def test_only_the_hosts_own_boilerplate_goes(documents):
    a = [f"Menu\nstory {i}\n\nend {i}" for i in range(18)] + ["story 0\nstory 0", "menu "]
    b = ["Menu\nother"] + [f"page {i}" for i in range(30)]
    docs = documents(a, source="a").union(documents(b, first_id=100, source="b"))
    got = {r["doc_id"]: r for r in drop_boilerplate_lines(docs, max_share=0.5, min_pages=10).collect()}
    assert [got[i]["text"] for i in range(20)] == [t.removeprefix("Menu\n") for t in a]
    assert [got[100 + i]["text"] for i in range(31)] == b
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_share_counts_pages_not_lines(documents):
    texts = ["x\nx\nx"] * 4 + [f"y{i}" for i in range(6)]
    drop = lambda share: [r["text"] for r in drop_boilerplate_lines(documents(texts), max_share=share, min_pages=4).orderBy("doc_id").collect()]
    assert drop(0.4) == texts
    assert drop(0.39) == [""] * 4 + texts[4:]


def test_defaults_find_planted_lines_and_leave_clean_pages(documents):
    page = lambda host, i: f"{host} tells story {i}\nand ends it with {i}"
    large = [page("a", i) + "\nAll rights reserved" * (i % 50 == 0) + "\nThank you" * (i % 250 == 0) for i in range(1000)]
    small = [page("b", i) + "\nAll rights reserved" for i in range(4)]
    clean = [page("c", i) + "\nThank you" * (i < 2) for i in range(8)]
    docs = documents(large, source="a").union(documents(small, 1000, "b")).union(documents(clean, 1004, "c"))
    got = [r["text"] for r in drop_boilerplate_lines(docs).orderBy("doc_id").collect()]
    assert got == [t.replace("\nAll rights reserved", "") for t in large + small] + clean


def test_missing_values_and_clashing_columns(documents):
    docs = documents([None, "", "a\r\nb"] + [" m\nz"] * 12).selectExpr("doc_id", "text", "cast(null as string) as source", "lang as line_key", "lang as host")
    got = drop_boilerplate_lines(docs, max_share=0.7, min_pages=3)
    assert got.columns == docs.columns
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [None, "", "a\r\nb"] + [""] * 12
    assert drop_boilerplate_lines(docs.limit(0)).collect() == []

import random
import re

from trailmark.llm.pii import fit_crf, find_personal_data, pattern_spans, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_patterns_find_what_the_plain_ones_do():
    rng = random.Random(6)
    alphabet = list("ab@@..-+__  (1234567890)\né٣")
    # Card number made up for the test; it passes the check digit.
    pieces = ["4111 1111 1111 1111", "10.0.0.255", "0010.1.1.256", "a.b@c.de", "@", "+1 (234) 567-8901", "1.2.3.4.5"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) if rng.random() < 0.1 else rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "+1" + "." * 300_000, "a@" * 100_000, "1." * 100_000):
        pattern_spans(text)


def test_a_number_found_once_is_found_when_repeated(documents):
    # Numbers and addresses made up for the test.
    known = [f"Call +49 30 55{i:05d}, yes, +49 30 55{i:05d}! Or 030 55{i:05d} today." for i in range(50)]
    other = [f"Order 7{i:03d} of {i + 1} parts" for i in range(50)]
    docs = documents(known + other + [None, ""])
    crf = fit_crf(docs)
    rows = {r["doc_id"]: r for r in find_personal_data(docs, crf).collect()}
    assert len(rows) == 102
    for i, text in enumerate(known):
        assert [text[s["start"]:s["end"]] for s in rows[i]["base"]] == [f"+49 30 55{i:05d}"] * 2
        assert [text[s["start"]:s["end"]] for s in rows[i]["spans"]] == [f"+49 30 55{i:05d}"] * 2 + [f"030 55{i:05d}"]
    assert all(not rows[i]["spans"] for i in range(50, 102))
    masked = redact_personal_data(docs, crf)
    assert masked.columns == docs.columns
    texts = [r["text"] for r in masked.orderBy("doc_id").collect()]
    assert texts[0] == "Call [PHONE], yes, [PHONE]! Or [PHONE] today." and texts[50:] == other + [None, ""]


def test_every_repeat_of_a_number_is_found(documents):
    # Numbers made up for the test.
    known = [f"Call +49 30 55{i:05d}, yes, +49 30 55{i:05d}! Item {i} of 70" for i in range(200)]
    forms = ["030 5512345", "(030) 5512345", "030-5512345", "030 551 23 45"]
    many = [["+49 30 5512345"] + [forms[i % n] for i in range(repeats)] for n in (1, 4) for repeats in (1, 3, 6, 40, 300)]
    late = [numbers[::-1] for numbers in many]
    texts = [" or ".join(numbers) for numbers in many + late]
    alone = " or ".join(forms * 10).replace("12345", "54321")
    crf = fit_crf(documents(known + texts + [alone]))
    for (_, spans), text, numbers in zip(crf.find(texts), texts, many + late):
        assert [text[a:b] for _, a, b in spans] == numbers
    assert crf.find([alone]) == [([], [])]


def test_no_documents(documents):
    docs = documents([])
    assert find_personal_data(docs, fit_crf(docs)).collect() == []

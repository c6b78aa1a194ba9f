import random

from trailmark.llm.secrets import SecretNetwork, pattern_spans
from trailmark.llm.spans import overlapping
from trailmark.llm.toxicity import maximal_segments


def test_overlapping_spans_agree_with_comparing_all():
    rng = random.Random(3)
    for _ in range(500):
        spans = sorted((("a", start, start + rng.randint(1, 9)) for start in rng.choices(range(40), k=rng.randint(0, 8))), key=lambda s: s[1])
        starts = sorted(rng.choices(range(40), k=rng.randint(0, 8)))
        stretches = [(start, start + 4) for start in starts]
        want = [[s for s in spans if s[1] < end and start < s[2]] for start, end in stretches]
        assert list(overlapping(stretches, spans)) == want


def test_long_texts_take_time_in_proportion():
    """A hundred thousand segments, in a falling and in a rising row, and as many hashes (made up) in one text."""
    apart = [(30 * i, 1.0) for i in range(100_000)]
    assert len(maximal_segments(apart, 0.1)) == 100_000
    near = [(5 * i, 1.0) for i in range(100_000)]
    assert [s[:2] for s in maximal_segments(near, 0.1)] == [(0, near[-1][0])]
    text = " ".join(f"{i:040x}" for i in range(100_000))
    base, every = SecretNetwork.random().find([text])[0]
    assert len(base) == 100_000 and base == pattern_spans(text) and set(base) <= set(every)

"""Spans found in texts: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def ordered(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def as_arrow(spans: list[list[Span]]) -> pa.Array:
    """One list of spans for each text, as a column."""
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans], ARROW_SPANS)


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def overlapping(stretches: Iterable[tuple[int, int]], spans: list[Span]) -> Iterator[list[Span]]:
    """For each stretch of text, those of ``spans`` that overlap it.

    Both are walked once, side by side: ``spans`` by start, stretches so that
    neither their starts nor their ends go back."""
    at, near = 0, []
    for start, end in stretches:
        near = [span for span in near if span[2] > start]
        while at < len(spans) and spans[at][1] < end:
            if spans[at][2] > start:
                near.append(spans[at])
            at += 1
        yield near


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of spans that
    overlap, the first to start covers the others."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += text[at:start], f"[{kind.upper()}]"
        at = max(at, end)
    return "".join(parts) + text[at:]

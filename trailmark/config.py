"""Configuration values of a tracked site and of the reporting window."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class SiteConfig:
    """Names and constants of one tracked site.

    The visitor cookies are the site's own first-party cookies; ``apex_host``
    is the bare domain that the site redirects to its canonical host.
    """

    session_cookie: str = "_vsid"
    external_id_cookie: str = "_veid"
    apex_host: str = "example.com.br"
    calling_code: str = "55"
    default_currency: str = "BRL"
    meta_configured: bool = True
    ga4_configured: bool = True
    meta_test_event_code: str | None = None


DEFAULT_SITE = SiteConfig()


@dataclass(frozen=True)
class ReportWindow:
    """A reporting window ending at ``now`` (epoch seconds): the ``days`` before
    it, or from ``start`` (epoch seconds) where that is given.

    The window is expressed in each table's own unit: epoch seconds for web
    tables, epoch milliseconds for CRM tables and calendar dates for daily
    spend tables (of which ``days`` before ``now`` span ``days + 1``).
    """

    now: int
    days: int = 30
    start: int | None = None

    def __post_init__(self) -> None:
        if self.start is None and self.days < 1:
            raise ValueError(f"days must be 1 or more, got {self.days}")
        if self.start is not None and self.start > self.now:
            raise ValueError("the window starts after its end")

    @classmethod
    def between(cls, first_day: str, last_day: str) -> "ReportWindow":
        """The UTC days from ``first_day`` to ``last_day`` (ISO dates), both whole."""
        end = cls.ending(last_day).now + SECONDS_PER_DAY - 1
        return cls(now=end, start=cls.ending(first_day).now)

    @classmethod
    def ending(cls, day: str, days: int = 30) -> "ReportWindow":
        d = _dt.date.fromisoformat(day)
        now = int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())
        return cls(now=now, days=days)

    @property
    def start_s(self) -> int:
        return self.now - self.days * SECONDS_PER_DAY if self.start is None else self.start

    @property
    def start_ms(self) -> int:
        return self.start_s * 1000

    @property
    def end_ms(self) -> int:
        return self.now * 1000

    @property
    def start_date(self) -> _dt.date:
        return _dt.datetime.fromtimestamp(self.start_s, _dt.timezone.utc).date()

    @property
    def end_date(self) -> _dt.date:
        return _dt.datetime.fromtimestamp(self.now, _dt.timezone.utc).date()


# The reporting period of the packaged datasets ends on 2026-07-01 00:00 UTC.
REPORT_END_DAY = "2026-07-01"
DEFAULT_WINDOW = ReportWindow.ending(REPORT_END_DAY)
# Whole months before it, for reports that compare or show a development.
MAY = ReportWindow.between("2026-05-01", "2026-05-31")
HALF_YEAR = ReportWindow.between("2026-01-01", "2026-06-30")


@dataclass(frozen=True)
class FeedPage:
    """Paging parameters of a feed; ``max_limit`` is the largest page allowed."""

    limit: int
    offset: int = 0
    max_limit: int = 500
    extra: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (1 <= int(self.limit) <= int(self.max_limit)):
            raise ValueError(f"limit must be between 1 and {self.max_limit}, got {self.limit}")
        if int(self.offset) < 0:
            raise ValueError(f"offset must not be negative, got {self.offset}")

"""Independent DuckDB SQL stating what each report returns, used as a test oracle.

Each ``sql/<name>.sql`` file holds the reference SQL of the report of the
same name, over views named after the input tables.  A few building blocks
are shared by textual inclusion: ``__HITS__`` (distinct hits with cookies and
campaign tags), ``__SESSIONS__``, ``__SESSION_CHANNEL__``,
``__LEAD_ATTRIBUTION__`` and ``__EVENTS__`` (logged conversion events).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def _expand(sql: str) -> str:
    blocks = {
        "__HITS__": lambda: _body("_hits"),
        "__SESSIONS__": lambda: "(" + _expand(_body("sessions_from_page_hits")) + ")",
        "__SESSION_CHANNEL__": lambda: _expand(_body("session_channel")),
        "__EVENTS__": lambda: "(" + _expand(_body("_events")) + ")",
        "__REQUESTS__": lambda: "(" + _body("tracker_request_parse") + ")",
        "__BOTS__": lambda: "(" + _body("bot_flags") + ")",
        "__LEAD_ATTRIBUTION__": lambda: _expand(_body("lead_attribution")),
    }
    for marker, text in blocks.items():
        if marker in sql:
            sql = sql.replace(marker, text())
    return sql


def load_oracles() -> dict[str, str]:
    return {p.stem: _expand(_body(p.stem)) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


ORACLE_SQL: dict[str, str] = load_oracles()

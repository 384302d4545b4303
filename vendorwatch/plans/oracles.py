"""Reference SQL of the jobs, for DuckDB over the same tables.

Each ``sql/<job>.sql`` states what one job returns in plain SQL, written
independently of the Spark plan (for example, streaks are recomputed per
anchor in the gaps-and-islands form). The tests compare each job with it.
``<<name>>`` in a file stands for the text of ``sql/parts/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Streaming jobs return the same rows as their batch forms.
STREAM_EQUIVALENTS = {
    "notification_run": "dispatch_summary",
}


def oracle_names() -> list[str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
    names += [k for k, v in STREAM_EQUIVALENTS.items() if v in names]
    return sorted(set(names))


def oracle_sql(name: str) -> str:
    target = STREAM_EQUIVALENTS.get(name, name)
    return _read(SQL_DIR / f"{target}.sql")


def _read(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub("<<([a-z_]+)>>", lambda part: _read(SQL_DIR / "parts" / f"{part[1]}.sql").strip(), text)

"""Reference SQL statements that state what some jobs return.

Each ``sql/<job>.sql`` file is a DuckDB statement over the landed tables,
registered as views under their own names.  Statements whose first line is
``-- with monthly stages`` continue the WITH list of ``_monthly_stages.sql``,
which restates cleaning, the join, revenue and segments once.  A file whose
only line is ``-- failed rows of: a, b, ...`` stands for the failed rows of
those check statements together.  They are independent restatements used to
test the Spark jobs, never to run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STAGES_MARKER = "-- with monthly stages"
FAILURES_MARKER = "-- failed rows of:"


def _compose(body: str, stages: str) -> str:
    lines = body.strip().splitlines()
    if not lines or lines[0].strip() != STAGES_MARKER:
        return body.strip()
    rest = "\n".join(lines[1:]).strip()
    stages = stages.strip()
    if rest.startswith(","):
        return f"{stages}\n{rest}"
    return f"{stages}\n{rest}"


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped with the library."""
    stages = (SQL_DIR / "_monthly_stages.sql").read_text()
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
    out = {name: _compose(text, stages) for name, text in texts.items()
           if not text.strip().startswith(FAILURES_MARKER)}
    for name, text in texts.items():
        if text.strip().startswith(FAILURES_MARKER):
            parts = [n.strip() for n in text.strip()[len(FAILURES_MARKER):].split(",")]
            union = "\nUNION ALL\n".join(f"SELECT * FROM ({out[n]}) WHERE NOT passed" for n in parts)
            out[name] = union
    return out

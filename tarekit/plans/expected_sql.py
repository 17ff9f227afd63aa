"""Expected results stated as DuckDB SQL: an independent statement of what several jobs
return, over the landed tables registered as views under their names
(``scale_messages``, ``device_registry``). Used to check the Spark jobs."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != "landing_layers")


def _body(name: str) -> str:
    """One job's own select. ``{other_job}`` in it stands for that job's rows."""
    lines = (_SQL_DIR / f"{name}.sql").read_text().splitlines()
    body = "\n".join(line for line in lines if not line.startswith("--")).strip()
    return re.sub(r"\{([a-z]\w+)\}", lambda other: f"({_body(other[1])})", body)


def statement(name: str) -> str:
    """The full statement for one job: the shared layer expressions followed
    by the job's own select."""
    layers = (_SQL_DIR / "landing_layers.sql").read_text()
    body = _body(name)
    if body.upper().startswith("WITH "):
        return "WITH " + layers.strip() + ",\n" + body[5:]
    return "WITH " + layers.strip() + "\n" + body

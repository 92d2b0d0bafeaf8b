"""DuckDB statements that state independently what several jobs return.

They are used by the test suite as oracles over the same Parquet tables,
registered as views under their table names.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` beside the jobs; ``{{other}}`` stands for the
    statement of another job, used as a subquery."""
    text = resources.files("telpulse.plans").joinpath("sql", f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    folder = resources.files("telpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

"""DuckDB SQL that states what each job returns, used to check the jobs.

Each `<query>.sql` file is one statement over the input tables registered as
views under their own names. Statements over the catalog start from the
shared fragments `catalog_cte.sql` (raw lines to catalog) and
`features_cte.sql` (catalog to vocabularies and feature sets), spliced in
where `{{catalog_cte}}` or `{{features_cte}}` appears.
"""

from __future__ import annotations

import os

from marquee.config import NULL_MARKERS
from marquee.functions.text import WS

_DIR = os.path.dirname(os.path.abspath(__file__))


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


FRAGMENTS = ("catalog_cte.sql", "features_cte.sql")


def _read(name: str) -> str:
    with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def _expand(text: str) -> str:
    text = text.replace("{{features_cte}}", _read("features_cte.sql"))
    text = text.replace("{{catalog_cte}}", _read("catalog_cte.sql"))
    return text.replace("{{null_markers}}", _quoted(NULL_MARKERS)).replace("{{ws}}", WS)


def names() -> list[str]:
    """Query names that have a statement."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and f not in FRAGMENTS)


def statement(name: str) -> str:
    """The complete DuckDB statement for query `name`."""
    return _expand(_read(f"{name}.sql"))


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}

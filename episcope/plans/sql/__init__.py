"""DuckDB reference SQL for the exactly specified queries.

Each ``<query>.sql`` file states, over the landed tables registered as views
under their own names, what the query of the same name returns.  The tests
run both and compare.  ``{panel}`` inside a file is replaced by the shared
state-panel definition, ``{weather}`` by the
daily and weekly weather definitions, and ``{cfr:<deaths>,<confirmed>,<places>,<scale>}``
by an exact half-even ratio expression.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def ratio_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """Exact half-even rounding of ``scale * num / den`` with integer arithmetic; 0.0 when den = 0."""
    a = f"(abs(CAST({num} AS BIGINT)) * {scale * 10 ** places})"
    b = f"abs(CAST({den} AS BIGINT))"
    q, r = f"({a} // {b})", f"({a} % {b})"
    up = f"(CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN COALESCE({den}, 0) = 0 THEN 0.0 ELSE "
            f"sign({num}) * sign({den}) * ({q} + {up}) / {float(10 ** places)} END)")


def _expand(text: str) -> str:
    for name in ("panel", "weather", "linelist", "frame", "latest", "ranking",
                 "registry", "acks"):
        text = text.replace("{" + name + "}", (HERE / f"_{name}.sql").read_text().strip())
    return re.sub(r"\{cfr:([^,}]+),([^,}]+),(\d+),(\d+)\}",
                  lambda m: ratio_sql(m.group(1), m.group(2), int(m.group(3)), int(m.group(4))),
                  text)


def reference_sql() -> dict[str, str]:
    """{query name: DuckDB SQL} for every reference file in this folder."""
    return {p.stem: _expand(p.read_text()) for p in sorted(HERE.glob("*.sql"))
            if not p.stem.startswith("_")}

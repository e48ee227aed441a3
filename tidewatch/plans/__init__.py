"""Query plans: functions of ``(spark, folder)`` that read the benchmark tables
and return one report or pipeline output each.

Some plans have an independent formulation in plain SQL (``sql/<name>.sql``)
over the same tables; the tests run those in DuckDB and compare.
"""

from __future__ import annotations

import re
from importlib import resources


def _fragment(name: str) -> str:
    folder = resources.files(__package__).joinpath("sql")
    piece = folder.joinpath(f"_{name}.sql")
    return (piece if piece.is_file() else folder.joinpath(f"{name}.sql")).read_text().strip()


def reference_sql(name: str) -> str:
    """SQL text stating what the plan (or shared piece) ``name`` returns, over views named after the tables.

    ``{{piece}}`` in a file stands for the shared query ``sql/_piece.sql``, or that of the plan ``piece``.
    """
    plan = resources.files(__package__).joinpath("sql", f"{name}.sql")
    text = plan.read_text() if plan.is_file() else _fragment(name)
    for _ in range(5):
        found = re.findall(r"\{\{(\w+)\}\}", text)
        if not found:
            break
        for piece in set(found):
            text = text.replace("{{" + piece + "}}", _fragment(piece))
    return text


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))

"""DuckDB statements that state what the queries return, used to test the Spark jobs.

``silver_tables.sql`` and ``gold_tables.sql`` define the clean and summary tables as
common table expressions over the raw landing tables; each ``<query>.sql`` file is the
body of one query over them. ``reference_sql(name)`` joins them into one statement.
"""

from __future__ import annotations

from importlib.resources import files


def _read(name: str) -> str:
    return (files(__package__) / name).read_text(encoding="utf-8")


def _body(text: str) -> str:
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def available() -> list[str]:
    """Query names that have a reference statement."""
    shared = {"silver_tables.sql", "gold_tables.sql"}
    return sorted(p.name[:-4] for p in files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name not in shared)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name`` over views ``raw_clients``,
    ``raw_achats`` and ``landed_files``."""
    shared = _body(_read("silver_tables.sql")) + ",\n" + _body(_read("gold_tables.sql"))
    body = _body(_read(f"{name}.sql"))
    joiner = "\n" if body.startswith(",") else "\n"
    return f"WITH {shared}{joiner}{body}"

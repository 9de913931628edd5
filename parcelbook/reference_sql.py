"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file, kept beside the job's code in ``operators``,
``plans`` or ``streaming``, is a final SELECT over the common table
expressions of ``operators/star_schema.sql`` and the landed tables
(``courier_feed``, ``delivery_feed``, ``settled_ledger``, ``cursor_log``),
registered as views. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "parcelbook.operators"
_PACKAGES = ("parcelbook.operators", "parcelbook.plans", "parcelbook.streaming")


def _read(name: str) -> str:
    for package in _PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise FileNotFoundError(f"{name}.sql")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and entry.name != "star_schema.sql":
                names.append(entry.name[:-4])
    return sorted(names)


def statement(name: str) -> str:
    """The full statement for job ``name``: the shared expressions, then its SELECT."""
    base = _strip_comments(_read("star_schema")).strip().rstrip(",")
    body = _strip_comments(_read(name)).strip()
    if body[:5].upper() == "WITH ":  # its own expressions join the shared ones
        return "WITH " + base + ",\n" + body[5:]
    return "WITH " + base + "\n" + body

"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

The tests run these over the same tables, registered as views under their
table names, and compare them with the Spark jobs.  Shared definitions
(cleaned bids, merged auctions) are prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Common table expressions the statements can refer to.
CLEAN_BIDS_CTE = "dedup_bids"
MERGED_AUCTIONS_CTE = "merged_auctions"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The full statement for ``name``: shared CTEs followed by its own SQL."""
    body = _read(name).strip().rstrip(";")
    shared = _read("_shared").strip().rstrip(",")
    if body.upper().startswith("WITH "):
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"


def available() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))

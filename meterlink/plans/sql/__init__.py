"""Reference SQL (DuckDB dialect) stating the result of queries.

One file per query, named after it.  The SQL reads the input tables as
views named after them and is used by the tests as an independent statement
of what each query returns.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """All reference SQL by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))

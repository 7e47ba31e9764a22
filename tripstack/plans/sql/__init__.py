"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each file is named after the job it describes and reads the raw tables under their
table names.  They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name → reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))

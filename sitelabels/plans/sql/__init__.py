"""Reference SQL of the named jobs, for DuckDB over the raw base tables.

Each ``<job>.sql`` states what its job returns in plain SQL, independently
of the Spark code, and the test suite compares the two. The files share
``normalised.sql``: common table expressions that normalise codes the way
:mod:`sitelabels.sources.tables` does and build the default results view,
screening levels and analyte group.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "normalised")


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Complete DuckDB query of job ``name``."""
    prelude = _body((HERE / "normalised.sql").read_text())
    body = _body((HERE / f"{name}.sql").read_text())
    joiner = "\n" if re.match(r"(?is)^select\b", body) else ",\n"
    return f"WITH {prelude}{joiner}{body}"

"""DuckDB reference SQL that defines the expected query results independently of the Spark code.

Each file is named after its query and stored in the adjacent `sql` folder. An `-- include: name` line
expands to the common table expressions in `sources/sql/shared/name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_sql_statements() -> dict[str, str]:
    """Load the available reference SQL, keyed by query name. The statements read the extract's tables as views."""
    return {
        path.stem: _expand_includes(path)
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }


def _expand_includes(path: Path) -> str:
    shared_dir = _PACKAGE / "sources" / "sql" / "shared"
    return _INCLUDE.sub(
        lambda match: _expand_includes(shared_dir / f"{match[1]}.sql"),
        path.read_text(encoding="utf-8"),
    )

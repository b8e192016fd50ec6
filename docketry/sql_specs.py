"""Reference SQL specs for the named queries, in DuckDB's dialect.

Specs live in the ``sql`` folder of each query's package and favour clarity over speed; the tests
compare their results with the Spark jobs. A file can include another as a subquery with
``{{name}}``, or with ``{{name 2024-10-04}}`` to override ``$as_of`` in that subquery.
"""

import re
from datetime import date
from pathlib import Path

from docketry.period import DEFAULT_AS_OF

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: ([\d-]+))?\}\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_specs() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(_SQL_FILES)


def load_spec(name: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Load a spec and render it as SQL that depends only on views of the source tables."""
    return render_sql(_SQL_FILES[name].read_text(encoding="utf-8"), as_of)


def render_sql(sql: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Substitute the as-of date and expand the includes in a SQL template."""

    def expand_include(match: re.Match) -> str:
        return f"(\n{load_spec(match[1], date.fromisoformat(match[2]) if match[2] else as_of)})"

    return _INCLUDE_PATTERN.sub(
        expand_include, sql.replace("$as_of", f"DATE '{as_of}'")
    )

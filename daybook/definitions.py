"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each job with an exact result has a ``.sql`` file of the same name next to its code. The file is a
naive implementation, usually at one row per day, that the tests compare the job against.

In these files, ``{{name}}`` includes another file as a subquery. ``{{name after feed}}`` evaluates
it with the feed applied and the run date advanced, and ``{{name earlier}}`` evaluates it against
the earlier snapshots of the account and lookup tables. A trailing ``on 2022-01-15`` overrides the
run date.
"""

import re
from functools import cache
from pathlib import Path

from daybook.sources.schemas import EARLIER_PREFIX, REFERENCE_TABLES

_INCLUDE_PATTERN = re.compile(
    r"\{\{(\w+)( after feed)?( earlier)?(?: on ([\d-]+))?\}\}"
)
_POST_FEED_SUBSTITUTIONS = {"version_log": "merged_log", "run_date": "refresh_date"}
_EARLIER_TABLE_CTES = ", ".join(
    f"{name} AS (FROM {EARLIER_PREFIX}{name})" for name in REFERENCE_TABLES
)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def render_definition(
    name: str, after_feed: bool = False, run_date: str | None = None
) -> str:
    """Render the named definition as a single self-contained query over the input tables."""

    def expand_include(match: re.Match) -> str:
        query = f"(\n{render_definition(match[1], after_feed or bool(match[2]), match[4] or run_date)})"
        return f"(WITH {_EARLIER_TABLE_CTES} FROM {query})" if match[3] else query

    if run_date and name == "run_date":
        return f"SELECT DATE '{run_date}'"
    if after_feed and name in _POST_FEED_SUBSTITUTIONS:
        return render_definition(_POST_FEED_SUBSTITUTIONS[name])
    return _INCLUDE_PATTERN.sub(
        expand_include, _files()[name].read_text(encoding="utf-8")
    )

"""Reference DuckDB SQL for each job's output, written against views named after the input tables.

The files live in the ``sql`` directory next to the code they describe. They favor clarity over
scalability and use different algorithms from the jobs, so tests can cross-check the results.

A ``{name}`` placeholder expands to another file's statement. ``{revised name}`` does the same,
but substitutes ``revised_<part>.sql`` for each included statement that has such a file.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{(revised )?([a-z_]+)\}")


def render_statement(name: str, revised: bool = False) -> str:
    """Return a SQL statement with its placeholders expanded recursively."""
    sql_files = _files()
    template = sql_files.get(
        f"revised_{name}" if revised else name, sql_files[name]
    ).read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(
        lambda match: f"(\n{render_statement(match[2], revised or bool(match[1]))})",
        template,
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

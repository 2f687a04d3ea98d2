"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

The SQL favours clear correctness over performance: it compares all pairs and uses plain windows.
Each file is named after the table it computes and may select from the other files by name.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_STRIP = f"regexp_replace('^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$"

# String macros that SQL files apply by function chaining, e.g. (title).$strip
_MACROS = {
    "strip": _STRIP,
    "key": f"{_STRIP}.upper().nullif('')",
    "email": f"{_STRIP}.lower().nullif('')",
    "fold": r"lower().regexp_replace('[^\p{L}\p{N}_]+', ' ', 'g').trim()",
    "time": (
        f"regexp_extract('{_TIMESTAMP_PATTERN}')"
        ".try_strptime(['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])"
    ),
    # DuckDB's levenshtein counts bytes, so map multibyte characters to single bytes first.
    "narrow": "translate((SELECT wide FROM alphabet), (SELECT narrow FROM alphabet))",
}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained statement that computes the named table from the input tables."""
    return prepend_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_ctes(query: str) -> str:
    """Expand macros and prepend the query's dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def expand_sql(sql: str) -> str:
        sql = Template(sql).safe_substitute(_MACROS)
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                ctes[name] = expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))
        return sql

    ctes["result"] = expand_sql(query)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"

"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark code independently.

`sql/` has one folder per query module and one for shared steps. Each file is a single SELECT
over the input tables. A file declares its dependencies on other files with a line
`-- uses: first, second`, and each dependency is prepended as a common table expression (CTE).
`${other}` inlines another file as a subquery. `${other: part=variant}` does the same but overrides
one of its dependencies, for example to replace all raw rows with those as of an earlier date.
"""

import re
from collections.abc import Mapping
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for folder in (files(__package__) / "sql").iterdir()
    for file in folder.iterdir()
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)(?:: (\w+)=(\w+))?\}")


def exists(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render the named query and its dependencies as an executable SQL statement."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[(overrides or {}).get(cte_name, cte_name)].read_text(
                encoding="utf-8"
            )
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = _SUBQUERY_PATTERN.sub(
                lambda m: f"({render_statement(m[1], {m[2]: m[3]})})", sql
            )

    add_cte(name)
    body = ctes.pop(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if ctes else body

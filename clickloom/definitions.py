"""Reference SQL definitions for validating job outputs locally with DuckDB.

The jobs do not use these definitions. Each is stored in a `sql` directory next to the code it
describes and reads the source tables by name. The following syntax lets them share logic:

- a `-- uses: a, b` line includes those definitions as CTEs of the same name;
- `{a}` inlines definition a as a subquery, `{a over b}` also replaces the event export with b, and
  `{a through 20210410}` restricts its input to shards up to and including that date;
- `hash(x, y)` expands to the surrogate key of its arguments, and `_SQL_MACROS` defines four more macros.
"""

from __future__ import annotations

import re
from pathlib import Path

from clickloom.functions.keys import NULL_KEY_PLACEHOLDER

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# SQL template for each macro; @ is the argument placeholder.
_SQL_MACROS = {
    "clean": "lower(trim(coalesce(@, ''), ' '))",
    "param_text": "coalesce(param(@).string_value, param(@).int_value::varchar, param(@).double_value::varchar)",
    "param": "(list_filter(event_params, lambda p: p.key = '@')[1].value)",
    "capitalise": (
        "array_to_string(list_transform(string_split(@, ''), lambda c, i: case when i = 1"
        r" or regexp_full_match(@[i - 1], '[\s[:punct:]]') and not regexp_full_match(@[i - 1], '[''=`]')"
        " then upper(c) else c end), '')"
    ),
}


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def definition(name: str, export: str = "raw_events") -> str:
    """Render a definition as a self-contained SELECT statement whose `export_rows` CTE reads from `export`."""
    ctes = {"export_rows": f"select * from {export}"}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[cte_name].read_text()
            for dependencies in re.findall(r"-- uses: (.*)", sql):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = expand_sql(sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} as (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"with {cte_clauses}\nselect * from {name}"


def expand_sql(sql: str) -> str:
    """Expand the macros and subquery references in a SQL string."""

    def expand_surrogate_key(match: re.Match) -> str:
        parts = ", ".join(
            f"coalesce({part.strip()}::varchar, '{NULL_KEY_PLACEHOLDER}')"
            for part in match[1].split(",")
        )
        return f"md5(concat_ws('-', {parts}))"

    def expand_subquery(match: re.Match) -> str:
        name = match[1]
        export = match[2] or "raw_events"
        last_shard = match[3]
        relation = f"({definition(export)})" if export in _SQL_FILES else export
        return "({})".format(
            definition(
                name,
                (
                    f"{relation} where table_suffix <= '{last_shard}'"
                    if last_shard
                    else relation
                ),
            )
        )

    for macro, template in _SQL_MACROS.items():
        sql = re.sub(
            rf"\b{macro}\(([\w.]+)\)",
            lambda match: template.replace("@", match[1]),
            sql,
        )
    sql = re.sub(r"\bhash\(([^()]*)\)", expand_surrogate_key, sql)
    return re.sub(
        r"\{([a-z_]+)(?: over (\w+))?(?: through (\d+))?\}", expand_subquery, sql
    )

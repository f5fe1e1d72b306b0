"""DuckDB reference queries over the raw tables, defining each job's expected output with default settings.

The queries favour clear correctness over performance and share no code with the Spark jobs.
The tests compare each job's output with the query of the same name. SQL files support two
header directives:

``-- uses: a b``
    The query depends on the files ``a`` and ``b`` and selects from them by name.
``-- doubles: x y``
    These decimal columns are cast to double when the file is the top-level query.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable


def _get_sql_file(name: str) -> Traversable:
    return resources.files(__name__) / f"{name}.sql"


def _parse_header(text: str, directive: str) -> list[str]:
    return " ".join(re.findall(rf"^-- {directive}: (.*)", text, re.MULTILINE)).split()


def has_statement(name: str) -> bool:
    """Whether there is a statement of this name. Models, sketches and database files have none."""
    return _get_sql_file(name).is_file()


def statement(name: str) -> str:
    """Build a self-contained query from the named file, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            text = _get_sql_file(cte_name).read_text(encoding="utf-8")
            for dependency in _parse_header(text, "uses"):
                add_cte(dependency)
            ctes[cte_name] = text

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{text})" for cte_name, text in ctes.items()
    )
    casts = ", ".join(
        f"{column}::DOUBLE AS {column}"
        for column in _parse_header(ctes[name], "doubles")
    )
    return f"WITH {definitions}\nSELECT * {f'REPLACE ({casts}) ' if casts else ''}FROM {name}"

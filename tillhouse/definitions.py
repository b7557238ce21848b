"""Reference SQL definitions of the jobs.

Each query is stored in the ``sql`` folder next to its job, uses the DuckDB dialect and reads the change feed files as
views. The queries favour clear correctness over speed, and the tests validate the Spark jobs against them.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_CTE_PATTERN = re.compile(r"^(\w+) AS \(.*?^\)", re.MULTILINE | re.DOTALL)


def get_sql_definition(job: Callable) -> str | None:
    """Return the SQL query named after ``job`` with the shared CTEs it needs, or ``None`` if there is no query."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.is_file():
        return None
    query = f"SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
    shared_sql = (files(__package__) / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    required_ctes = []
    for cte_match in reversed(list(_CTE_PATTERN.finditer(shared_sql))):
        if re.search(
            rf"\b(FROM|JOIN) {cte_match[1]}\b", " ".join([query, *required_ctes])
        ):
            required_ctes.insert(0, cte_match[0])
    return (
        "WITH " + ",\n".join(required_ctes) + "\n" + query if required_ctes else query
    )

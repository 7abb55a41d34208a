"""Reference SQL implementations of the jobs, for DuckDB.

The queries favour clarity over scalability: they explode each row into all of its windows and sort
entire groups. The tests compare the Spark jobs against them. Each job's query is stored as
``sql/<job name>.sql`` in its package. It references the input tables by name and may use the shared
CTEs below.
"""

import re
from collections.abc import Callable
from importlib.resources import files

from coursepulse.schema import COURSE_TOPIC, REQUIRED_FIELDS, USER_TOPIC, VIDEO_TOPIC


def _read(package: str, name: str) -> str | None:
    path = files(package) / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None


def _common_relations() -> dict[str, str]:
    """Return the SQL of each shared CTE by name, in dependency order."""
    package = "coursepulse.operators"
    ctes = {"archive_records": _read(package, "archive_records")}
    for prefix, table in (
        ("user", USER_TOPIC),
        ("course", COURSE_TOPIC),
        ("video", VIDEO_TOPIC),
        ("archive", "archive_records"),
    ):
        required_fields = REQUIRED_FIELDS.get(table, REQUIRED_FIELDS[COURSE_TOPIC])
        is_accepted = " AND ".join(f"{name} IS NOT NULL" for name in required_fields)
        ctes[f"{prefix}_decoded"] = _read(package, "decoded").replace("$records", table)
        ctes[f"{prefix}_accepted"] = (
            f"SELECT * FROM {prefix}_decoded WHERE {is_accepted}"
        )
    ctes["all_topics"] = " UNION ALL ".join(
        f"SELECT '{topic}' AS topic, * FROM {topic}" for topic in REQUIRED_FIELDS
    )
    return ctes


def sql_definition(job: Callable) -> str | None:
    """Return the reference query for ``job`` with default parameters, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    query = _read(package, job.__name__) if package else None
    if query is None:
        return None
    required_ctes: list[str] = []
    for name, body in reversed(_common_relations().items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *required_ctes)):
            required_ctes.insert(0, f"{name} AS (\n{body}\n)")
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM (\n{query})"
        if required_ctes
        else query
    )

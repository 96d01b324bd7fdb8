"""Reference queries in DuckDB SQL that define each job's expected output. Tests validate the jobs against them.

Each query lives in the ``sql`` directory next to its job and reads the raw tables by name. A
``-- uses: a, b`` line declares its dependencies on other definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Macros shared across definitions. Each takes a single bare column name.
_SQL_MACROS = {
    "readable_date": r"""CASE WHEN regexp_full_match({0}, ' *\d{{4}}-\d\d-\d\d([ T].*)?', 's')
        AND left(ltrim({0}, ' '), 4) BETWEEN '1678' AND '2261' THEN try_cast(left(ltrim({0}, ' '), 10) AS DATE) END""",
    "readable_number": r"""CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END""",
    "unpadded": r"regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')",
    "stage_rank_of": """CASE WHEN stage_thresholds_m.action - {0} > 1e-9 THEN 0
        WHEN stage_thresholds_m.minor - {0} > 1e-9 THEN 1 WHEN stage_thresholds_m.moderate - {0} > 1e-9 THEN 2
        WHEN stage_thresholds_m.major - {0} > 1e-9 THEN 3 ELSE 4 END""",
    "to_cents": """(CASE WHEN abs({0} - (floor({0} * 100) + 0.5) / 100) <= 1e-9
        THEN floor({0} * 100) + abs(floor({0} * 100) % 2) ELSE round({0} * 100) END / 100 + 0.0)""",
}


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order, dependencies first."""
    deps = re.findall(
        r"\w+",
        " ".join(
            re.findall(r"^-- uses:(.*)", _SQL_FILES[name].read_text(), re.MULTILINE)
        ),
    )
    return list(
        dict.fromkeys(
            [*(step for dep in deps for step in _resolve_dependencies(dep)), name]
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the expected output of job ``name`` at the default run timestamp."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_SQL_FILES[step].read_text()})"
        for step in _resolve_dependencies(name)
    )
    expanded = re.sub(
        rf"({'|'.join(_SQL_MACROS)})\(([\w.]+)\)",
        lambda m: _SQL_MACROS[m[1]].format(m[2]),
        ctes,
    )
    return f"WITH {expanded}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, including shared steps."""
    return sorted(_SQL_FILES)

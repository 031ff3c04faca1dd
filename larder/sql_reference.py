"""DuckDB SQL that states what each checkable query returns, used to test the Spark jobs.

Each ``.sql`` file beside the operator code holds one query over the raw
tables ``order_lines`` and ``recipe_lines``. A file may start with a line
``-- uses: a, b`` naming other files whose queries it reads as tables; they
are prepended as common table expressions.
"""

from __future__ import annotations

import re
from importlib import resources

SQL_PACKAGES = ["larder.operators", "larder.plans", "larder.streaming"]
HELPER_VIEWS = {"annotated_sales"}
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def _sql_files() -> dict[str, str]:
    found = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def _dependencies(text: str) -> list[str]:
    deps: list[str] = []
    for line in _USES.findall(text):
        deps.extend(d.strip() for d in line.split(",") if d.strip())
    return deps


def _with_dependencies(name: str, files: dict[str, str]) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _dependencies(files[n]):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _without_comments(files[name])
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_without_comments(files[dep])}\n)" for dep in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _without_comments(text: str) -> str:
    """The query without its leading comment lines and trailing semicolon."""
    lines = text.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip().rstrip(";")


def reference_sql() -> dict[str, str]:
    """Name -> complete DuckDB query, for every query with a reference SQL file."""
    files = _sql_files()
    return {name: _with_dependencies(name, files) for name in files if name not in HELPER_VIEWS}

"""What the reports compute, stated a second time in plain DuckDB SQL. The tests compare the two.

Each statement lies in the ``sql`` folder beside its report's code, under the report's name. It may
select from the tables and from other statements. Files that start with an underscore serve only that
purpose.
"""

import re
from collections.abc import Sequence
from importlib.resources import files

PACKAGES = ("tillworks.plans", "tillworks.matrices", "tillworks.jobs")


def load_sql_definitions(packages: Sequence[str] = PACKAGES) -> dict[str, str]:
    """The packages' statements by report name, each complete with those that it selects from."""
    known = {
        name.lstrip("_"): text
        for name, text in _read_sql_statements([*PACKAGES, *packages]).items()
    }

    def complete(name: str) -> str:
        sources = sorted(known.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", known[name]))
        steps = ",\n".join(f"{source} AS (\n{complete(source)})" for source in sources)
        return (
            f"WITH {steps}\nSELECT * FROM (\n{known[name]})\n"
            if sources
            else known[name]
        )

    return {
        name: complete(name)
        for name in _read_sql_statements(packages)
        if not name.startswith("_")
    }


def _read_sql_statements(packages: Sequence[str]) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in sorted((files(package) / "sql").iterdir(), key=str)
    }

"""What the queries return, stated a second time in plain DuckDB SQL, to test them against.

A file's ``-- uses:`` line names the other files that it reads as tables, and ``${name}`` stands for
the text of another file.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """The SQL in ``name.sql`` as one statement that reads only the input tables."""
    return prepend_ctes(f"-- uses: {name}\nSELECT * FROM {name}")


def has_statement(name: str) -> bool:
    """Whether there is SQL for the query of this name."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def prepend_ctes(text: str) -> str:
    """``text`` with everything that it uses placed before it as common table expressions."""
    parts = ",\n".join(
        f"{name} AS MATERIALIZED (\n{part})"
        for name, part in _resolve_dependencies(text).items()
    )
    return f"WITH {parts}\nSELECT * FROM (\n{text}\n)" if parts else text


def _resolve_dependencies(text: str) -> dict[str, str]:
    parts: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", text, flags=re.MULTILINE):
        for name in line.split(", "):
            part = _read_sql(name)
            parts |= _resolve_dependencies(part) | {name: part}
    return parts


def _read_sql(name: str) -> str:
    text = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: "\n" + _read_sql(match[1]), text)

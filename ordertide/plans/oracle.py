"""Independent SQL definitions of the tables, for checking the DataFrame
plans against another engine.

Each ``sql/<table>.sql`` file is one SELECT over the raw extracts or over
other tables by name; :func:`reference_sql` inlines the tables it names as
common table expressions, so the result runs against views of the raw
extracts alone.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _files(extra_dirs: tuple[Path, ...] = ()) -> dict[str, Path]:
    files = {p.stem: p for p in SQL_DIR.glob("*.sql")}
    for d in extra_dirs:
        files.update({p.stem: p for p in Path(d).glob("*.sql")})
    return files


@cache
def _text(path: Path) -> str:
    return path.read_text()


def available(extra_dirs: tuple[Path, ...] = ()) -> list[str]:
    """Names with a SQL definition, here and in ``extra_dirs``."""
    return sorted(_files(extra_dirs))


def reference_sql(name: str, extra_dirs: tuple[Path, ...] = ()) -> str:
    """The SQL of ``name`` with every table it depends on inlined.  Files in
    ``extra_dirs`` may name the tables defined here."""
    files = _files(extra_dirs)

    def body_of(n: str) -> str:
        return _text(files[n])

    def deps(n: str) -> list[str]:
        text = re.sub(r"--[^\n]*", "", body_of(n))
        return [m for m in sorted(files) if m != n and re.search(rf"\b{re.escape(m)}\b", text)]

    order: list[str] = []

    def visit(n: str) -> None:
        for d in deps(n):
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{body_of(n).strip()}\n)" for n in order[:-1]]
    body = body_of(name).strip()
    if ctes and re.sub(r"--[^\n]*", "", body).strip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS q"
    return (f"WITH {', '.join(ctes)}\n" if ctes else "") + body

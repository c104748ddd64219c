"""Portable SQL statements of the pipeline and its reports, for checking the Spark jobs
against an independent SQL engine over the same raw tables.

Each statement reads the raw tables by name (labeled_connections,
unlabeled_connections, intake_batches, dashboard_selections) and the derived
relations below, which ``statement`` prepends as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Derived relations in dependency order: name -> file computing it.
RELATIONS = (
    ("deduplicated_records", "deduplicated_records"),
    ("parsed_records", "parsed_records"),
    ("cleaned_data", "cleaned_table"),
    ("cleaned_data_skip_zero_iqr", "cleaned_table_skip_zero_iqr"),
    ("missing_counts", "missing_cell_count"),
    ("outlier_totals", "outlier_counts"),
    ("fitted_bounds", "iqr_bounds"),
)
_DEPENDS = {
    "deduplicated_records": (),
    "parsed_records": ("deduplicated_records",),
    "cleaned_data": ("parsed_records",),
    "cleaned_data_skip_zero_iqr": ("parsed_records",),
    "missing_counts": ("deduplicated_records",),
    "outlier_totals": ("parsed_records",),
    "fitted_bounds": ("parsed_records",),
}


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    derived = {file for _, file in RELATIONS} - {"missing_cell_count", "outlier_counts", "iqr_bounds"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in derived)


def statement(name: str) -> str:
    """The complete statement for one query, with the derived relations it uses."""
    body = _strip_comments(text(name))
    needed: list[str] = []

    def need(rel: str) -> None:
        for dep in _DEPENDS[rel]:
            need(dep)
        if rel not in needed:
            needed.append(rel)

    for rel, _ in RELATIONS:
        if re.search(rf"\b{rel}\b", body):
            need(rel)
    if not needed:
        return body
    files = dict(RELATIONS)
    ctes = ",\n".join(f"{rel} AS (\n{_strip_comments(text(files[rel]))}\n)" for rel, _ in RELATIONS if rel in needed)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"

"""SQL statements that state what a report returns, kept beside its code.

Each ``<report>.sql`` file next to a report module is a plain SQL statement
over the stored tables, registered as views under their own names.  It is the
direct join-then-group reading of the report, used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = (
    "tessera.operators.adoption",
    "tessera.operators.traffic",
    "tessera.operators.checks",
    "tessera.operators.edge",
    "tessera.operators.grants",
    "tessera.operators.capacity",
    "tessera.operators.quality",
    "tessera.operators.entities",
    "tessera.sources",
    "tessera.plans",
)


def statement(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    """Every ``.sql`` statement in the report packages, by report name."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        try:
            root = resources.files(pkg)
        except ModuleNotFoundError:
            continue
        for entry in root.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))

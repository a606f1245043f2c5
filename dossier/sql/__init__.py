"""DuckDB SQL stating what each job of ``dossier.jobs`` returns, used to test the jobs.

``<name>.sql`` expects the input tables registered as views under their
own names and uses the sample-run settings defined at the top of ``dossier.jobs``.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

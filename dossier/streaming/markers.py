"""Small commit markers that make a micro-batch's side effects idempotent on replay."""

from __future__ import annotations

from dossier.sources.filesystem import exists, open_fs


def is_complete(path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` file exists)."""
    return exists(f"{path}/_SUCCESS")


def mark(path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, p = open_fs(path)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(p):
        pass

"""Plain-SQL statements of what some jobs return, kept beside the jobs as executable
specifications. Each file is named after the job it states and reads the raw tables as views
named after them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


_STREAMING = _HERE.parent / "streaming"


def statement(job: str) -> str:
    """The statement file named ``job`` beside the batch jobs or the streaming jobs."""
    for folder in (_HERE, _STREAMING):
        path = folder / f"{job}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(job)


def available() -> list[str]:
    return sorted(p.stem for folder in (_HERE, _STREAMING) for p in folder.glob("*.sql"))

"""Fake DB-API connections that simulate catalogs. Each connection also acts as its own cursor."""

import re
from pathlib import Path


class AcceptingConnection:
    """Accepts every statement and returns no result set."""

    description = None

    def cursor(self):
        return self

    def execute(self, statement: str) -> None:
        pass

    def close(self) -> None:
        pass


class CannedResponseConnection(AcceptingConnection):
    """Returns canned rows for known statements and raises KeyError for any other."""

    description = [("answer",)]

    def __init__(self, answers: dict[str, list]):
        self._answers = answers
        self._rows = []

    def execute(self, statement: str) -> None:
        self._rows = self._answers[statement]

    def fetchall(self) -> list:
        return self._rows


class FileBackedConnection(AcceptingConnection):
    """Stores one file per object to share state across tasks.

    Dropping an object whose file contains 'locked' fails until its owner is changed.
    """

    def __init__(self, state_dir: str):
        self._folder = Path(state_dir)

    def execute(self, statement: str) -> None:
        name = re.search(
            r"(?:CATALOG|SCHEMA|TABLE|VIEW) (?:IF (?:NOT )?EXISTS )?([\w.]+)", statement
        )[1]
        object_path = self._folder / name
        dependencies = re.findall(r"(?:REFERENCES|FROM|JOIN) ([\w.]+)", statement)
        for required_name in (
            dependencies if statement.startswith("CREATE") else [name, *dependencies]
        ):
            if not (self._folder / required_name).exists():
                raise RuntimeError(f"{required_name} not found")
        if not statement.startswith("DROP"):
            object_path.write_text("")
        elif object_path.read_text() == "locked":
            raise RuntimeError(f"PERMISSION_DENIED: {name}")
        else:
            object_path.unlink()

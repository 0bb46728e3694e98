"""Persistent status log of extraction runs, for warehouse operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from studymart.sources.folders import Folder

IN_PROGRESS = "IN PROGRESS"
FAILURE = "FAILURE"
SUCCESS = "SUCCESS"


class RunLog:
    """Run status log with one small numbered file per status change. A killed process leaves its run in progress."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def status(self) -> str | None:
        """Return the latest recorded status, or None before the first run."""
        entries = self._entries()
        return self._folder.read_text(entries[-1]) if entries else None

    def history(self) -> list[str]:
        return [self._folder.read_text(name) for name in self._entries()]

    @contextmanager
    def run(self) -> Iterator[None]:
        """Record the run as in progress on entry, then as a success on exit or a failure if the block raises."""
        self._record(IN_PROGRESS)
        try:
            yield
        except BaseException:
            self._record(FAILURE)
            raise
        self._record(SUCCESS)

    def _entries(self) -> list[str]:
        return [name for name in self._folder.names() if name.isdigit()]

    def _record(self, status: str) -> None:
        self._folder.create_text(
            f"{max(map(int, self._entries()), default=0) + 1:08d}", status
        )

"""Numbered, immutable revisions of an output.

Overwriting a directory in place exposes partial output if the job fails, and object stores cannot swap
directories atomically. Each write therefore goes to a new ``revision=<number>`` directory, which is committed only
once Spark writes its ``_SUCCESS`` marker. Revisions are never modified or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter

from headworks.sources.files import Location

SUCCESS_MARKER = "_SUCCESS"
_REVISION_DIR_PATTERN = re.compile(r"revision=(?P<number>\d+)(?:-(?P<tag>.+))?")


def is_complete(revision: Location) -> bool:
    return (revision / SUCCESS_MARKER).exists()


def mark_complete(revision: Location) -> None:
    (revision / SUCCESS_MARKER).write_text("")


def get_revision_tag(revision: Location) -> str | None:
    """Return the tag of the run that wrote a revision, or ``None`` if it is untagged."""
    return _REVISION_DIR_PATTERN.fullmatch(revision.name)["tag"]


@dataclass(frozen=True)
class Revisions:
    """The revisions in a directory, oldest first."""

    folder: Location

    def started(self) -> list[Location]:
        return [
            child
            for child in self.folder.children()
            if _REVISION_DIR_PATTERN.fullmatch(child.name)
        ]

    def complete(self) -> list[Location]:
        return [revision for revision in self.started() if is_complete(revision)]

    def current(self) -> Location | None:
        """Return the latest complete revision, which is the one visible to readers."""
        return next(filter(is_complete, reversed(self.started())), None)

    def superseded(self) -> list[Location]:
        """Return all revisions older than the current one, including incomplete ones."""
        revisions = self.started()
        current = self.current()
        return revisions[: revisions.index(current)] if current in revisions else []

    def written_by(self, tag: str | None) -> Location | None:
        """Return the current revision if it was written by the run tagged ``tag``."""
        current = self.current() if tag else None
        return current if current and get_revision_tag(current) == tag else None

    def pattern(self) -> str:
        """Return a glob that matches all existing and future revisions."""
        return (self.folder / "revision=*").path

    def next(self, tag: str | None = None) -> Location:
        revisions = self.started()
        number = (
            int(_REVISION_DIR_PATTERN.fullmatch(revisions[-1].name)["number"]) + 1
            if revisions
            else 1
        )
        return self.folder / (f"revision={number:08d}" + (f"-{tag}" if tag else ""))

    def save(self, writer: DataFrameWriter, tag: str | None = None) -> Location:
        """Write a new revision, unless the current one was already written by the run tagged ``tag``."""
        revision = self.written_by(tag)
        if revision is None:
            revision = self.next(tag)
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.mode("errorifexists").save(revision.path)
        return revision

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging directory and commit it as the next revision only if all writes succeed."""
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        except BaseException:
            staging_dir.remove_at_exit()
            raise
        revision = self.next()
        staging_dir.rename(revision)
        mark_complete(revision)

    def save_text(self, file_name: str, text: str) -> Location:
        """Write a new revision containing a single small text file and return the file's location."""
        revision = self.next()
        (revision / file_name).write_text(text)
        mark_complete(revision)
        return revision / file_name

"""Fault injection helpers that fail a job just before its commit, with all data written, or just after it."""

from contextlib import contextmanager, nullcontext
from pathlib import Path
from unittest.mock import patch

from whistlebook.sources.tables import TableStore
from whistlebook.sources.versions import VersionLog


class Stop(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopped_before_commit():
    with patch.object(VersionLog, "commit", side_effect=Stop):
        yield


@contextmanager
def stopped_after_commit():
    original_commit = VersionLog.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise Stop

    with patch.object(VersionLog, "commit", commit_then_fail):
        yield


@contextmanager
def stopped_in(store, stop):
    """Inject `stop`, one of the two faults above, only for tables in a directory named `store`."""
    original_change = TableStore.change

    @contextmanager
    def change_with_fault(self, **kwargs):
        with (
            stop() if Path(self.folder).name == store else nullcontext()
        ), original_change(self, **kwargs) as transaction:
            yield transaction

    with patch.object(TableStore, "change", change_with_fault):
        yield


@contextmanager
def unreadable_rows(parquet_file):
    """Temporarily corrupt a Parquet file's data, leaving its footer intact, so that reading any row fails."""
    checksum_file = parquet_file.with_name(f".{parquet_file.name}.crc")
    contents = parquet_file.read_bytes()
    checksums = checksum_file.read_bytes()
    footer = contents[-8 - int.from_bytes(contents[-8:-4], "little") :]
    # An empty checksum file disables checksum verification, so the footer stays readable.
    checksum_file.write_bytes(b"")
    parquet_file.write_bytes(
        contents[:4].ljust(len(contents) - len(footer), b"\xff") + footer
    )
    yield
    parquet_file.write_bytes(contents)
    checksum_file.write_bytes(checksums)

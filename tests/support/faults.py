"""Fault injection helpers for failing a job at a chosen point."""

from contextlib import contextmanager

import pytest

from cohortloom.sources import files


@contextmanager
def stopping_at(folder_part: str, *, after_marking: bool = False):
    """Inject and expect a failure just before (or after) a folder matching `folder_part` is marked complete."""
    original_mark_complete = files.mark_complete

    def mark_complete_or_fail(spark, folder):
        if folder_part not in folder or after_marking:
            original_mark_complete(spark, folder)
        if folder_part in folder:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "mark_complete", mark_complete_or_fail)
        yield


def get_file_mtimes(folder):
    """Map every file under a folder to its modification time, to verify that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }

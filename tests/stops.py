"""Fault injection helpers that interrupt a job just before or just after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from daybook.sources.stored import StoredTable


@contextmanager
def _interrupt_at_commit(table_name: str, number: int, commits: bool) -> Iterator[None]:
    """Inject a failure at the given commit of the named table and assert that the block raises."""
    original_publish = StoredTable._publish

    def publish_or_fail(table, commit):
        if not (table.path.endswith(f"/{table_name}") and commit.number == number):
            return original_publish(table, commit)
        if commits:
            original_publish(table, commit)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


interrupt_before_commit = partial(_interrupt_at_commit, commits=False)
interrupt_after_commit = partial(_interrupt_at_commit, commits=True)

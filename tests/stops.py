"""Fault injection to simulate a job crashing at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from chalkline.sources import files


@contextmanager
def stopped_at_commit_of(table: str, after: bool = False):
    """Fail the enclosed job just before the table's commit, or just after it if ``after`` is set."""
    original_create_text = files.create_text

    def create_text_or_fail(spark, path: str, text: str) -> None:
        should_fail = f"/{table}/" in path
        if after or not should_fail:
            original_create_text(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with (
        patch.object(files, "create_text", create_text_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield

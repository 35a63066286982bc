"""Inject a job failure after the data files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from gaugewatch.sources.folder import Folder


@contextmanager
def stopped_before_commit(table: str = "") -> Iterator[None]:
    """Fail commits to ``table`` (any table by default) and assert that the enclosed code raises."""
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        if folder.uri.endswith(table):
            raise RuntimeError("stopped by the test")
        original_write_text(folder, name, text)

    with patch.object(Folder, "write_text", failing_write_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

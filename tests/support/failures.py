"""Fault injection to simulate a node failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from adtally.storage import folders


@contextmanager
def stopped(when, table):
    """Inject a failure ``before`` or ``after`` a commit to ``table``; expect the block to raise."""
    original_publish = folders.publish_small_text

    def publish_with_failure(spark, folder, name, text):
        is_target = folder.endswith(f"/{table}/commits")
        if when == "after" or not is_target:
            original_publish(spark, folder, name, text)
        if is_target:
            raise OSError("stopped by the test")

    with patch.object(folders, "publish_small_text", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

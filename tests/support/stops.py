"""Fault injection that fails a job after its output is fully written but before it is published."""

from __future__ import annotations

from unittest import mock

from wattloom.sources.files import Files


class Stopped(Exception):
    pass


def fail_on_publish(suffix: str):
    """Return a context manager in which publishing any path ending in `suffix` raises `Stopped`."""
    original_publish = Files.publish

    def publish_or_fail(fs: Files, staging_path: str, path: str) -> None:
        if path.endswith(suffix):
            raise Stopped(path)
        original_publish(fs, staging_path, path)

    return mock.patch.object(Files, "publish", publish_or_fail)

"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(target: object, name: str, after: bool = False) -> Iterator[None]:
    """Patch ``target.name`` to raise an error and assert that the block fails with it.

    If ``after`` is true, the original call completes before the error is raised.
    """
    original = getattr(target, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise ConnectionError("stopped on purpose")

    with mock.patch.object(target, name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield

"""Fault injection helpers for job tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(
    owner: object, function: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the given call to a function, and assert that the block raises it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, function, inject_failure)
        yield

"""Retry jobs after transient failures. Batched commits make retries safe."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pricehouse.errors import IntegrityError

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retries(
    func: Callable[[], Result], max_retries: int = 2, delay_seconds: float = 0.0
) -> Result:
    """Call ``func``, retrying up to ``max_retries`` times with ``delay_seconds`` between attempts.

    Errors from invalid input or configuration are deterministic, so they are not retried.
    """
    for _ in range(max_retries):
        try:
            return func()
        except (ValueError, IntegrityError):
            raise
        except Exception as exc:
            log.warning("attempt failed, retrying in %.0f s: %s", delay_seconds, exc)
            time.sleep(delay_seconds)
    return func()

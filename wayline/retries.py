"""Retry handling for failed job steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import AnalysisException

from wayline.errors import RefusedInput, StepFailed

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retries:
    """Retry a failed step up to `limit` times, waiting `delay` seconds between attempts.

    Spark already retries lost tasks. This policy covers failures that Spark does
    not recover from, such as storage outages and commit conflicts.
    """

    limit: int = 3
    delay: float = 5.0

    def attempt(self, step: Callable[..., Result], *args: object) -> Result:
        """Run an idempotent step with retries. Invalid input and invalid arguments fail immediately."""
        failures = 0
        while True:
            try:
                return step(*args)
            except (RefusedInput, AnalysisException, ValueError):
                raise
            except Exception as error:
                failures += 1
                if failures > self.limit:
                    raise StepFailed(
                        f"step '{step.__name__}' failed {failures} times"
                    ) from error
                log.warning(
                    "step '%s' failed and will be retried: %s", step.__name__, error
                )
                time.sleep(self.delay)

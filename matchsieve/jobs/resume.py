"""Resumable multi-step runs with retries and completion markers."""

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from matchsieve.errors import MatchsieveError
from matchsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single run of a recurring job. Restarting with the same `run_id` resumes it."""

    warehouse: Warehouse
    run_id: str
    retries: int = 2
    retry_delay_seconds: float = 10.0

    def step(
        self, name: str, tables: Sequence[str], action: Callable[[], object]
    ) -> None:
        """Execute `action`, which reads or writes `tables`, unless this run already completed it.

        The completion marker is valid only while the table versions are unchanged. If another job
        has since overwritten one of the tables, this step and its downstream steps are rerun.
        """
        if self.warehouse.files.exists(self._marker(name, tables)):
            log.info("Run %s: step %s is already done", self.run_id, name)
            return
        self._attempt(name, action)
        self.warehouse.files.create_text(self._marker(name, tables), "")

    def _attempt(self, name: str, action: Callable[[], object]) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                action()
                return
            except Exception as error:
                if retries_left == 0 or isinstance(error, MatchsieveError):
                    raise
                log.warning(
                    "Run %s: step %s failed and is retried: %s",
                    self.run_id,
                    name,
                    error,
                )
                time.sleep(self.retry_delay_seconds)

    def _marker(self, name: str, tables: Sequence[str]) -> str:
        versions = repr([self.warehouse.version(table) for table in tables])
        digest = hashlib.sha256(versions.encode()).hexdigest()[:16]
        return self.warehouse.path(f"runs/{self.run_id}/{name}-{digest}")

"""Job run tracking: record the status of each run, whether it succeeds or fails."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from hazeline.period import utc_now
from hazeline.session import create_small_df
from hazeline.storage.table import timed_id
from hazeline.storage.warehouse import Warehouse

log = logging.getLogger("hazeline")


class JobFailed(RuntimeError):
    """Raised when a job has insufficient input to proceed."""


@dataclass
class Run:
    """The status of a single job run. Run IDs sort chronologically."""

    job: str
    run_id: str = field(default_factory=timed_id)
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    success: bool = False
    steps: dict[str, str] = field(default_factory=dict)
    facts: dict[str, str] = field(default_factory=dict)
    error: str | None = None

    @contextmanager
    def step(self, name: str, warn_on: type[Exception] | tuple = ()) -> Iterator[None]:
        """Record the enclosed step's status. Exceptions in ``warn_on`` become warnings."""
        self.steps[name] = "FAILED"
        try:
            yield
            self.steps[name] = "SUCCESS"
        except warn_on as error:
            self.warn(name, str(error))

    def warn(self, step: str, reason: str) -> None:
        """Set a step's status to WARNING, and record and log the reason."""
        self.steps[step], self.facts[f"{step}_warning"] = "WARNING", reason
        log.warning("%s, %s: %s", self.job, step, reason)

    def note(self, **metadata: object) -> None:
        """Record counts and other run metadata as strings, skipping None values."""
        self.facts |= {
            name: str(value) for name, value in metadata.items() if value is not None
        }


@contextmanager
def tracked_run(warehouse: Warehouse, job: str, dry_run: bool = False) -> Iterator[Run]:
    """Log the enclosed run and append it to the runs table unless ``dry_run`` is set."""
    run = Run(job)
    try:
        yield run
        run.success = True
    except Exception as error:
        run.error = f"{type(error).__name__}: {error}"
        raise
    finally:
        run.finished_at = utc_now()
        log.log(logging.INFO if run.success else logging.ERROR, "%s", run)
        if not dry_run:
            runs_table = warehouse.runs
            runs_table.append(
                create_small_df(warehouse.spark, runs_table.schema, [asdict(run)])
            )

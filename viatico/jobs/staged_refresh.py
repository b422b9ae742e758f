"""Run the refresh as five workflow scheduler tasks: three independent extracts, then integration and load.

Tasks exchange data as JSON records in the run directory. A task is finished once its output exists, so an
interrupted run resumes where it stopped. Use a new directory to start a new run.
"""

import json
import logging
import time
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation

from viatico.errors import LoadRejectedError
from viatico.jobs.extraction import MALFORMED_REPORT, set_aside_malformed
from viatico.jobs.refresh import (
    load_warehouse,
    observed_counts,
    report_blocking_countries,
    require_loadable,
)
from viatico.plans.extracts import (
    Extracts,
    Sources,
    extract_ageing,
    flatten_costs,
    flatten_prices,
)
from viatico.plans.integration import (
    STAGES,
    integrate,
    align_sources,
    union_sources,
    stage_totals,
    select_unique_matches,
)
from viatico.schemas import INTEGER, TEXT, struct_of
from viatico.session import create_local_df, run_concurrently
from viatico.storage.filesystem import HadoopPath
from viatico.storage.scratch import ScratchFolder
from viatico.storage.tables import Table

log = logging.getLogger(__name__)

EXTRACT_TASKS = ("ageing", "costs", "prices")
TASKS = (*EXTRACT_TASKS, "integrate", "load")

RETRY_DELAY = timedelta(minutes=5)


class StagedRefresh:
    """A single refresh run that stores its intermediate results in ``run_dir``."""

    def __init__(
        self,
        sources: Sources,
        target: Table,
        run_dir: str,
        run_time: datetime | None = None,
        retry_delay: timedelta = RETRY_DELAY,
    ):
        self._sources = sources
        self._target = target
        self._run_time = run_time
        self._retry_delay = retry_delay
        self._spark = target.spark
        self._saved = {
            task: Table(self._spark, f"{run_dir}/{task}", file_format="json")
            for task in TASKS[:-1]
        }
        self._outcome = HadoopPath(self._spark, f"{run_dir}/outcome.json")

    def run(self) -> DataFrame:
        """Run the unfinished tasks and return the row count (``n_rows``) after each ``stage``."""
        run_concurrently(
            self._spark, *(partial(self.run_task, task) for task in EXTRACT_TASKS)
        )
        self.run_task("integrate")
        self.run_task("load")
        outcome = self.outcome()
        counts = [(stage, outcome[stage]) for stage in (*STAGES, "warehouse")]
        return create_local_df(
            self._spark, counts, struct_of(stage=TEXT, n_rows=INTEGER)
        )

    def run_task(self, task: str) -> None:
        """Run one of ``TASKS`` unless it has already finished, retrying once on failure."""
        task_fn = {
            "ageing": lambda: self._saved["ageing"].replace(
                extract_ageing(self._sources.ageing)
            ),
            "costs": lambda: self._save_documents(
                "costs", flatten_costs(self._sources.cost_docs)
            ),
            "prices": lambda: self._save_documents(
                "prices", flatten_prices(self._sources.price_docs)
            ),
            "integrate": self._integrate,
            "load": self._load,
        }[task]
        if self.is_finished(task):
            log.info("task %s is already finished", task)
            return
        try:
            task_fn()
        except Exception:
            log.exception(
                "task %s failed and is tried again in %s", task, self._retry_delay
            )
            time.sleep(self._retry_delay.total_seconds())
            task_fn()

    def is_finished(self, task: str) -> bool:
        return self._outcome.exists() if task == "load" else self._saved[task].exists()

    def outcome(self) -> dict:
        """Return the counts of a finished run, with the rejection reason, if any, under ``refusal``."""
        return json.loads(self._outcome.read_text())

    def raise_if_refused(self) -> None:
        if rejection_reason := self.outcome()["refusal"]:
            raise LoadRejectedError(rejection_reason)

    def _save_documents(self, task: str, flattened_df: DataFrame) -> None:
        staging_table = self._saved[task]
        with ScratchFolder(self._spark) as scratch:
            staging_table.replace(
                set_aside_malformed(
                    flattened_df, staging_table.report(MALFORMED_REPORT), scratch
                )
            )

    def _integrate(self) -> None:
        """Stage all integrated rows using a single aggregation, falling back to a join if a country is duplicated."""
        extracts = Extracts(
            **{task: self._saved[task].read() for task in EXTRACT_TASKS}
        )
        aligned_df = align_sources(union_sources(extracts))
        observation = Observation()

        def validate_counts(_: DataFrame) -> dict[str, int]:
            counts = observed_counts(observation)
            report_blocking_countries(aligned_df, counts["repeated"], self._target)
            require_loadable(counts)
            return counts

        staging_table = self._saved["integrate"]
        try:
            staging_table.replace(
                select_unique_matches(aligned_df.observe(observation, *stage_totals())),
                check=validate_counts,
            )
        except LoadRejectedError:
            staging_table.replace(
                integrate(extracts), notes=observed_counts(observation)
            )

    def _load(self) -> None:
        staging_table = self._saved["integrate"]
        integrated_df = staging_table.read()
        counts = staging_table.version().notes
        try:
            require_loadable(counts)
            report = load_warehouse(integrated_df, self._target, self._run_time)
            rejection_reason, n_rows = report.refusal, report.n_rows
        except LoadRejectedError as exc:
            rejection_reason, n_rows = str(exc), self._target.read().count()
            log.error(
                "the load of %s was refused: %s", self._target.path, rejection_reason
            )
        self._outcome.create_text(
            json.dumps({**counts, "warehouse": n_rows, "refusal": rejection_reason})
        )

"""A service deployment and its operational procedures."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cardiolake.intake.publishing import publish_csv_batch
from cardiolake.reports.statistics import store_statistics
from cardiolake.sources.tables import table_path
from cardiolake.sources.topics import FolderTopic
from cardiolake.streaming.runs import StreamRun, await_streams
from cardiolake.streaming.scoring import read_store, start_scoring

logger = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """Raised to terminate the scoring stream during a recovery drill."""


@dataclass(frozen=True)
class Deployment:
    """The topic, rejected records, model, store and stream checkpoints of one service, all under ``home``.

    The topic and store are saved as ``record_messages`` and ``stored_predictions``, so ``home`` also works as a
    data directory for the named jobs.
    """

    spark: SparkSession
    home: str

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(table_path(self.home, "record_messages"))

    @property
    def model_path(self) -> str:
        return f"{self.home}/model"

    @property
    def store_path(self) -> str:
        return table_path(self.home, "stored_predictions")

    def store(self) -> DataFrame:
        """Read the documents currently in the store."""
        return read_store(self.spark, self.store_path)

    def score_backlog(
        self,
        messages: DataFrame | None = None,
        on_stored: Callable[[int], None] | None = None,
    ) -> None:
        """Score unprocessed messages with the currently saved model. Defaults to this deployment's topic."""
        messages = self.topic.stream(self.spark) if messages is None else messages
        run = StreamRun(f"{self.home}/progress")
        await_streams(
            start_scoring(messages, self.model_path, self.store_path, run, on_stored)
        )

    def process_delivery(self, csv_lines: DataFrame) -> DataFrame:
        """Publish a batch of CSV lines, score and store them, and return statistics for the whole store."""
        publish_csv_batch(csv_lines, self.topic, f"{self.home}/rejects")
        self.score_backlog()
        return store_statistics(self.store())

    def recovery_drill(self, messages: DataFrame, stop_in_batch: int) -> bool:
        """Score a backlog, injecting a failure after a micro-batch is written but before it is committed.

        The stream is then restarted to finish the backlog, and run once more with no new input.
        Return whether the backlog had enough batches to trigger the failure.
        """
        failure_injected = False

        def inject_failure(batch_id: int) -> None:
            nonlocal failure_injected
            if batch_id >= stop_in_batch:
                failure_injected = True
                raise SimulatedFailure(
                    f"recovery drill: stopping after batch {batch_id} was stored"
                )

        try:
            self.score_backlog(messages, inject_failure)
        except StreamingQueryException:
            if not failure_injected:
                raise
            logger.info("The stream stopped as planned; restarting it")
            self.score_backlog(messages)
        self.score_backlog(messages)
        return failure_injected

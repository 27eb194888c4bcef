"""Tests that results are unchanged when workers and their shuffle output are lost during a job."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from clickloom.llm import jobs


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate losing the only worker during Spark jobs that read a shuffle, and assert that a stage is retried.

    The failure is injected at most once per job, so every job can finish.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def get_stage_ids(job_ids: set[int]) -> list[int]:
        return [
            stage
            for job in filter(None, map(tracker.getJobInfo, job_ids))
            for stage in job.stageIds
        ]

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.005):
            active_job_ids = set(tracker.getActiveJobsIds())
            if affected_job_ids.isdisjoint(active_job_ids) and len(
                get_stage_ids(active_job_ids)
            ) > len(active_job_ids):
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert any(
        stage.currentAttemptId > 0
        for stage in filter(
            None, map(tracker.getStageInfo, get_stage_ids(affected_job_ids))
        )
    )


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, jobs.sentence_piece_report],
    ids=["pipeline", "encoding"],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    expected = sorted(job(spark, sample_dir).collect())
    with losing_shuffle_output(spark):
        assert sorted(job(spark, sample_dir).collect()) == expected

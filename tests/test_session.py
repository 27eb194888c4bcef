import threading
import time

import pytest

from clickloom.session import defaults, setting, run_concurrently

SPARK_CONF_KEY = "spark.sql.files.minPartitionNum"


def test_defaults_do_not_override_explicit_config(spark):
    with setting(spark, SPARK_CONF_KEY, 3):
        with defaults(spark, {SPARK_CONF_KEY: "5"}):
            assert spark.conf.get(SPARK_CONF_KEY) == "3"
        assert spark.conf.get(SPARK_CONF_KEY) == "3"
    assert spark.conf.get(SPARK_CONF_KEY, None) is None


def test_defaults_persist_until_last_overlapping_context_exits(spark):
    first_context = defaults(spark, {SPARK_CONF_KEY: "5"})
    second_context = defaults(spark, {SPARK_CONF_KEY: "6"})
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SPARK_CONF_KEY) == "5"
    assert spark.conf.get(SPARK_CONF_KEY, None) is None


def test_steps_run_concurrently_and_inherit_job_description(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def get_job_description():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("nightly load")
    try:
        assert (
            run_concurrently(spark, get_job_description, get_job_description)
            == ["nightly load"] * 2
        )
    finally:
        spark.sparkContext.setJobDescription(None)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_steps = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed_steps.append(time.sleep(0.2))
        )
    assert completed_steps

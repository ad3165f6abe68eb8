"""Jobs that share a SparkSession must restore its original state."""

import time

import pytest

from tillflow.session import once, session_defaults, session_settings, run_concurrently

CHOSEN = "spark.sql.shuffle.partitions"
UNSET = "spark.sql.files.maxRecordsPerFile"


@pytest.mark.parametrize(
    ("scope", "within"),
    [(session_settings, ["3", "3"]), (session_defaults, ["8", "3"])],
)
def test_settings_are_restored_after_failure(spark, scope, within):
    def get_conf_values():
        return [spark.conf.get(key, None) for key in (CHOSEN, UNSET)]

    with pytest.raises(InterruptedError), scope(spark, {CHOSEN: 3, UNSET: 3}):
        assert get_conf_values() == within
        raise InterruptedError
    assert get_conf_values() == ["8", None]


def test_concurrent_jobs_compute_shared_result_once(spark):
    @once
    def compute_slow_result():
        time.sleep(0.1)
        return object()

    results = run_concurrently(spark, dict.fromkeys("abc", compute_slow_result))
    assert results["a"] is results["b"] is results["c"]

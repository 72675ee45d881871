"""Verify that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shopstrata.llm import jobs


@contextmanager
def losing_every_shuffle_once(spark) -> Iterator[set[int]]:
    """Unregister each new shuffle's map output once, as soon as any of it is available."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    watcher = threading.Thread(target=drop_shuffle_outputs)
    watcher.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        watcher.join()


@pytest.mark.parametrize("job", [jobs.near_duplicate_classes, jobs.token_ids])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_shop, job):
    expected = sorted(job(spark, sample_shop).collect())
    with losing_every_shuffle_once(spark) as lost_ids:
        assert sorted(job(spark, sample_shop).collect()) == expected
    assert lost_ids

"""Plans that maintain a store leave it as it is when they run again."""

import pytest

from eventweir.plans import bookkeeping, curation, deliveries, metrics
from eventweir.schemas import DAILY_METRICS
from tests.support import event, rows, write_tables

# Each plan with the columns that say what this run did, rather than what is stored.
INCREMENTAL_PLANS = {
    bookkeeping.audit_upsert: (),
    bookkeeping.quality_results_latest_attempt: (),
    curation.merge_new_events: (),
    deliveries.manifest_insert_if_absent: (),
    metrics.daily_metrics_upsert: ("added", "action"),
    metrics.metrics_by_run_date: (),
}


@pytest.mark.parametrize("plan", INCREMENTAL_PLANS, ids=lambda plan: plan.__name__)
def test_running_again_changes_nothing(spark, data_root, tmp_path, plan):
    def stored():
        return rows(
            plan(spark, f"{data_root}/sf0.001", str(tmp_path)).drop(
                *INCREMENTAL_PLANS[plan]
            )
        )

    once = stored()
    assert once and stored() == once


def test_a_run_date_that_has_lost_all_its_events_keeps_no_counts(spark, tmp_path):
    for name, event_id, counts in [("first", "a", [(1,)]), ("second", None, [])]:
        data_dir = write_tables(tmp_path / name, raw_events=[event(event_id)])
        stored = metrics.metrics_by_run_date(spark, data_dir, f"{tmp_path}/store")
        assert rows(stored, "cnt") == counts

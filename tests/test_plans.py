"""Physical-plan properties of the batch reports."""

import os
import re

import pytest

from pixelflow.plans import reports

BATCH_REPORTS = [
    "event_counts", "revenue_by_loyalty", "product_funnel", "abandoned_checkouts", "abandoned_checkouts_ignoring_nulls",
    "profiles_without_events", "events_with_contacts", "events_per_user", "converting_session_pairs",
    "converting_sessions", "tier_revenue_end_to_end", "user_activity_summary", "checkout_funnel_by_day",
    "cart_to_purchase_time", "abandoned_checkouts_by_tier", "basket_pairs", "contacts_without_events",
    "category_item_value", "events_by_tier_and_type", "repeat_buyers", "latest_user_attributes", "dedupe_profiles",
    "clean_contacts", "contact_changes", "unmatched_users", "identity_sources", "recent_raw_events",
    "recent_enriched_events", "event_items", "ecommerce_fields", "product_funnel_all_users",
    "top_products_by_purchases", "duplicate_transactions", "daily_event_counts", "revenue_by_country",
    "session_summary", "sanitize_ids", "approx_daily_users", "approx_revenue_quantiles",
    "approx_distinct_buyers_by_sku", "parse_pixel_requests", "rejected_requests", "reject_reason_counts",
    "consent_state", "carry_identity", "consent_gate", "replay_pushes", "gate_outcomes", "consent_decisions_by_day",
    "recent_pushes", "client_user_links", "checkout_step_dropoff", "collector_retry_share",
]

# Windows whose rows are bounded summaries rather than events: block offsets,
# per-partition offsets, a top-k rank.
SMALL_WINDOW_REPORTS = {"top_products_by_purchases"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_batch_reports(spark, folder, name):
    plan = plan_text(getattr(reports, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["revenue_by_loyalty", "repeat_buyers", "duplicate_transactions",
                                  "category_item_value", "abandoned_checkouts_ignoring_nulls"])
def test_event_type_filter_reaches_the_scan(spark, folder, name):
    plan = plan_text(getattr(reports, name)(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*\(event_type", plan)


@pytest.mark.parametrize("name", ["event_counts", "revenue_by_loyalty", "events_per_user"])
def test_scans_read_only_needed_columns(spark, folder, name):
    plan = plan_text(getattr(reports, name)(spark, folder))
    assert "payload" not in plan or name == "revenue_by_loyalty"
    assert "enriched_at" not in plan


@pytest.mark.parametrize("name", [n for n in BATCH_REPORTS if n not in SMALL_WINDOW_REPORTS])
def test_no_unpartitioned_window_over_events(spark, folder, name):
    plan = plan_text(getattr(reports, name)(spark, folder))
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            # Without a partition key, the first entry is the sort order or the frame.
            assert not re.match(r"specifiedwindowframe|[^,]* (ASC|DESC) NULLS", spec), line

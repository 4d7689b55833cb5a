"""Named reports and jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the pipeline's
tables as Parquet (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs
that write (collect, enrich, contacts, exports, streams) work in a fresh
folder under the session's shared checkpoint folder and return what they
stored, read back.

Tables read:

* ``hit_log``              collector request log
* ``collected_events``     raw events as stored by the collector
* ``enriched_history``     the enriched event snapshot
* ``crm_profiles``         CRM export (``file_pos`` orders the records)
* ``contact_details``      contact export (``file_pos`` orders the records)
* ``user_contacts_prior``  the stored per-user contact table
* ``datalayer_pushes``     browser data-layer pushes
* ``currency_rates``       published exchange rates to the euro
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.operators import analytics as A
from pixelflow.operators import approx as X
from pixelflow.operators import contacts as C
from pixelflow.operators import enrich as E
from pixelflow.operators import ingest as G
from pixelflow.operators import tracking as TR
from pixelflow.operators import visits as V
from pixelflow.operators.currency import currency_normalised_revenue as _revenue_in_euro
from pixelflow.operators.identity_graph import identity_clusters as _clusters
from pixelflow.operators.items import ecommerce_fields as _ecommerce_fields
from pixelflow.operators.items import event_items as _event_items
from pixelflow.operators.recommend import product_recommendations as _recommendations
from pixelflow.plans import jobs
from pixelflow.session import ensure_settings, new_run_dir
from pixelflow.sources.exports import read_events_json
from pixelflow.sources.store import CONTACTS, DAILY_USERS, ENRICHED, RAW, REJECTED, Store

# Fixed parameters of the standard reports.
FUNNEL_USER = "user-0042"
ENRICH_NOW = "2025-07-01 00:00:00"
CONTACTS_NOW = "2025-07-01 06:00:00"
LIVE_SINCE = "2025-06-16 00:00:00"
UPDATE_NOW = "2025-07-02 00:00:00"
LIVE_NOW = "2025-07-02 06:00:00"
FEED_SIZE = 50
TOP_K = 20
RECENT_PUSHES = 5
RECOMMENDED = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_settings(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _t(name):
    return lambda spark, folder: table(spark, folder, name)


raw_events, enriched_history, hit_log = _t("collected_events"), _t("enriched_history"), _t("hit_log")
crm_profiles, contact_details = _t("crm_profiles"), _t("contact_details")
user_contacts_prior, datalayer_pushes = _t("user_contacts_prior"), _t("datalayer_pushes")


# ---------------------------------------------------------------- reports on stored events


def event_counts(spark, folder):
    return A.event_counts(raw_events(spark, folder))


def revenue_by_loyalty(spark, folder):
    return A.revenue_by_loyalty(enriched_history(spark, folder))


def product_funnel(spark, folder):
    return A.product_funnel(enriched_history(spark, folder), FUNNEL_USER)


def abandoned_checkouts(spark, folder):
    return A.abandoned_checkouts(enriched_history(spark, folder))


def abandoned_checkouts_ignoring_nulls(spark, folder):
    return A.abandoned_checkouts_ignoring_nulls(enriched_history(spark, folder))


def profiles_without_events(spark, folder):
    return A.profiles_without_events(crm_profiles(spark, folder), enriched_history(spark, folder))


def events_with_contacts(spark, folder):
    return A.events_with_contacts(enriched_history(spark, folder), user_contacts_prior(spark, folder))


def events_per_user(spark, folder):
    return A.events_per_user(user_contacts_prior(spark, folder), enriched_history(spark, folder))


def converting_session_pairs(spark, folder):
    return A.converting_session_pairs(enriched_history(spark, folder))


def converting_sessions(spark, folder):
    return A.converting_sessions(enriched_history(spark, folder), user_contacts_prior(spark, folder))


def tier_revenue_end_to_end(spark, folder):
    """Revenue by tier straight from raw events and the CRM export, enriching only purchases."""
    raw = raw_events(spark, folder).where(F.col("event_type") == A.PURCHASE)
    purchases = E.join_profiles(E.with_resolved_user(raw), crm_profiles(spark, folder)).select(
        E.I.blank_to_null(F.col("crm_loyalty_status")).alias("loyalty_status"),
        A.P.revenue(F.col("_v")).alias("revenue"),
    )
    return A.revenue_by_tier(purchases)


def user_activity_summary(spark, folder):
    return A.user_activity_summary(enriched_history(spark, folder))


def checkout_funnel_by_day(spark, folder):
    return A.checkout_funnel_by_day(enriched_history(spark, folder))


def cart_to_purchase_time(spark, folder):
    return A.cart_to_purchase_time(enriched_history(spark, folder))


def abandoned_checkouts_by_tier(spark, folder):
    return A.abandoned_checkouts_by_tier(enriched_history(spark, folder))


def basket_pairs(spark, folder):
    return A.basket_pairs(enriched_history(spark, folder))


def contacts_without_events(spark, folder):
    return A.contacts_without_events(contact_details(spark, folder), enriched_history(spark, folder))


def category_item_value(spark, folder):
    return A.category_item_value(enriched_history(spark, folder))


def events_by_tier_and_type(spark, folder):
    return A.events_by_tier_and_type(enriched_history(spark, folder))


def repeat_buyers(spark, folder):
    return A.repeat_buyers(enriched_history(spark, folder))


def latest_user_attributes(spark, folder):
    return C.latest_user_attributes(enriched_history(spark, folder))


def dedupe_profiles(spark, folder):
    return E.dedupe_profiles(crm_profiles(spark, folder))


def clean_contacts(spark, folder):
    return C.clean_contacts(contact_details(spark, folder))


def contact_changes(spark, folder):
    return C.contact_changes(
        enriched_history(spark, folder), contact_details(spark, folder), user_contacts_prior(spark, folder),
        CONTACTS_NOW,
    )


def show_user_contacts(spark, folder):
    return user_contacts_prior(spark, folder)


def unmatched_users(spark, folder):
    return E.unmatched_users(raw_events(spark, folder), crm_profiles(spark, folder))


def identity_sources(spark, folder):
    return E.identity_sources(raw_events(spark, folder))


def recent_raw_events(spark, folder):
    return A.recent_events(raw_events(spark, folder), "created_at", FEED_SIZE)


def recent_enriched_events(spark, folder):
    return A.recent_events(enriched_history(spark, folder), "enriched_at", FEED_SIZE)


def event_items(spark, folder):
    return _event_items(enriched_history(spark, folder))


def ecommerce_fields(spark, folder):
    return _ecommerce_fields(enriched_history(spark, folder))


def product_funnel_all_users(spark, folder):
    return A.product_funnel_all_users(enriched_history(spark, folder))


def top_products_by_purchases(spark, folder):
    return A.top_products_by_purchases(enriched_history(spark, folder), TOP_K)


def duplicate_transactions(spark, folder):
    return A.duplicate_transactions(raw_events(spark, folder))


def daily_event_counts(spark, folder):
    return A.daily_event_counts(raw_events(spark, folder))


def revenue_by_country(spark, folder):
    return A.revenue_by_country(enriched_history(spark, folder))


def session_summary(spark, folder):
    return A.session_summary(enriched_history(spark, folder))


def sanitize_ids(spark, folder):
    return A.sanitize_ids(raw_events(spark, folder))


def approx_daily_users(spark, folder):
    return X.approx_daily_users(raw_events(spark, folder))


def approx_revenue_quantiles(spark, folder):
    return X.approx_revenue_quantiles(enriched_history(spark, folder))


def approx_distinct_buyers_by_sku(spark, folder):
    return X.approx_distinct_buyers_by_sku(enriched_history(spark, folder))


# ---------------------------------------------------------------- collector


def _classified(spark, folder):
    return G.classify_requests(G.parse_pixel_requests(hit_log(spark, folder)))


def parse_pixel_requests(spark, folder):
    return G.parse_pixel_requests(hit_log(spark, folder))


def rejected_requests(spark, folder):
    return G.rejected_requests(_classified(spark, folder))


def reject_reason_counts(spark, folder):
    return G.reject_reason_counts(_classified(spark, folder))


def collect_events(spark, folder):
    """Run the collector over the whole request log into a fresh store; return the stored raw events."""
    store = Store(spark, new_run_dir(spark, "collect"))
    jobs.collect_events(spark, hit_log(spark, folder), store)
    return store.read(RAW)


def collected_rejects(spark, folder):
    store = Store(spark, new_run_dir(spark, "collect"))
    jobs.collect_events(spark, hit_log(spark, folder), store)
    return store.read(REJECTED)


def export_events_json(spark, folder):
    """Export the raw events as JSON Lines into a fresh folder and read the documents back."""
    target = new_run_dir(spark, "export") + "/events_json"
    jobs.export_events(raw_events(spark, folder), target)
    return read_events_json(spark, target)


# ---------------------------------------------------------------- enrichment and contacts


def enrich_events(spark, folder):
    """Enrich every raw event into a fresh store's snapshot; return the snapshot."""
    store = Store(spark, new_run_dir(spark, "enrich"))
    jobs.enrich(spark, store, crm_profiles(spark, folder), ENRICH_NOW, raw=raw_events(spark, folder))
    return store.read(ENRICHED)


def build_user_contacts(spark, folder):
    """Upsert the contact table from the stored one into a fresh store; return the new snapshot."""
    store = Store(spark, new_run_dir(spark, "contacts"))
    jobs.build_contacts(
        spark, store, contact_details(spark, folder), CONTACTS_NOW,
        enriched=enriched_history(spark, folder), target=user_contacts_prior(spark, folder),
    )
    return store.read(CONTACTS)


def update_enriched_events(spark, folder):
    """Bring the stored enriched table up to date with the collected events and the CRM export; returns the table."""
    store = Store(spark, new_run_dir(spark, "update"))
    store.replace(ENRICHED, enriched_history(spark, folder))
    jobs.update_enriched(spark, store, crm_profiles(spark, folder), UPDATE_NOW, raw=raw_events(spark, folder))
    return store.read(ENRICHED)


def nightly_refresh(spark, folder):
    """Run the nightly chain over the request log, starting from the stored contact table; returns the contact table."""
    store = Store(spark, new_run_dir(spark, "nightly"))
    store.replace(CONTACTS, user_contacts_prior(spark, folder))
    jobs.nightly_refresh(
        spark, hit_log(spark, folder), crm_profiles(spark, folder), contact_details(spark, folder), store, "whole log", CONTACTS_NOW
    )
    return store.read(CONTACTS)


def backfill_from_pushes(spark, folder):
    """Rebuild enriched events from the push log in a fresh store; returns them."""
    store = Store(spark, new_run_dir(spark, "backfill"))
    jobs.backfill(spark, datalayer_pushes(spark, folder), crm_profiles(spark, folder), store, "whole log", now=ENRICH_NOW)
    return store.read(ENRICHED).drop("id")


# ---------------------------------------------------------------- push log


def consent_state(spark, folder):
    return TR.consent_state(datalayer_pushes(spark, folder))


def carry_identity(spark, folder):
    return TR.carry_identity(datalayer_pushes(spark, folder))


def consent_gate(spark, folder):
    return TR.consent_gate(datalayer_pushes(spark, folder), require_login=True)


def replay_pushes(spark, folder):
    return TR.replay_pushes(datalayer_pushes(spark, folder))


def gate_outcomes(spark, folder):
    return TR.gate_outcomes(datalayer_pushes(spark, folder))


def consent_decisions_by_day(spark, folder):
    return TR.consent_decisions_by_day(datalayer_pushes(spark, folder))


def recent_pushes(spark, folder):
    return TR.recent_pushes(datalayer_pushes(spark, folder), RECENT_PUSHES)


def client_user_links(spark, folder):
    return TR.client_user_links(datalayer_pushes(spark, folder))


def identity_clusters(spark, folder):
    return _clusters(TR.logins(datalayer_pushes(spark, folder)))


# ---------------------------------------------------------------- streams


def _stream_run(spark, label):
    run = new_run_dir(spark, label)
    return Store(spark, run), f"{run}/_checkpoint"


def collect_stream(spark, folder):
    """The collector as a stream over the request-log file(s); returns the stored raw events."""
    from pixelflow.streaming import jobs as S

    store, ckpt = _stream_run(spark, "collect-stream")
    S.collect_stream(spark, f"{folder.rstrip('/')}/hit_log.parquet", store, ckpt)
    return store.read(RAW)


def collect_backlog_while_live(spark, folder):
    """Load the older half of the request log while the newer one is streamed into the same store; returns the stored raw events."""
    from pixelflow.streaming import jobs as S

    store, ckpt = _stream_run(spark, "collect-backlog")
    S.collect_backlog_while_live(spark, f"{folder.rstrip('/')}/hit_log.parquet", store, ckpt, LIVE_SINCE)
    return store.read(RAW)


def enrich_stream(spark, folder):
    from pixelflow.streaming import jobs as S

    store, ckpt = _stream_run(spark, "enrich-stream")
    S.enrich_stream(spark, f"{folder.rstrip('/')}/collected_events.parquet", crm_profiles(spark, folder), store, ckpt)
    return store.read(ENRICHED)


def stream_event_counts(spark, folder):
    from pixelflow.streaming import jobs as S

    store, ckpt = _stream_run(spark, "event-counts")
    S.stream_event_counts(spark, f"{folder.rstrip('/')}/collected_events.parquet", store, ckpt)
    return store.read(S.EVENT_COUNTS)


def stream_revenue_by_loyalty(spark, folder):
    from pixelflow.streaming import jobs as S

    store, ckpt = _stream_run(spark, "tier-revenue")
    S.stream_revenue_by_loyalty(spark, f"{folder.rstrip('/')}/enriched_history.parquet", store, ckpt)
    return A.revenue_by_tier(store.read(S.TIER_REVENUE))


def consent_gate_stream(spark, folder):
    from pixelflow.streaming import jobs as S

    store, ckpt = _stream_run(spark, "gate-stream")
    S.consent_gate_stream(spark, f"{folder.rstrip('/')}/datalayer_pushes.parquet", store, ckpt)
    return store.read(S.PIXEL_REQUESTS)


# ---------------------------------------------------------------- further reports


def checkout_step_dropoff(spark, folder):
    return A.checkout_step_dropoff(enriched_history(spark, folder))


def collector_retry_share(spark, folder):
    return G.collector_repeats(hit_log(spark, folder))


def session_attribution(spark, folder):
    return A.session_attribution(enriched_history(spark, folder))


def product_recommendations(spark, folder):
    return _recommendations(enriched_history(spark, folder), RECOMMENDED)


def currency_normalised_revenue(spark, folder):
    return _revenue_in_euro(enriched_history(spark, folder), table(spark, folder, "currency_rates"))


def client_visits(spark, folder):
    return V.client_visits(datalayer_pushes(spark, folder))


def weekly_retention(spark, folder):
    return V.weekly_retention(enriched_history(spark, folder))


def rolling_active_users(spark, folder):
    """Summarise the users of every day into a fresh store, and answer from these summaries."""
    store = Store(spark, new_run_dir(spark, "daily-users"))
    store.append(DAILY_USERS, X.daily_user_sketches(raw_events(spark, folder)))
    return X.rolling_active_users(store.read(DAILY_USERS))


def live_user_contacts(spark, folder):
    """Stream the raw events into a store that holds the enriched and contact tables; returns the contact table kept current."""
    from pixelflow.streaming import jobs as S

    store, ckpt = _stream_run(spark, "live-contacts")
    store.replace(ENRICHED, enriched_history(spark, folder))
    store.replace(CONTACTS, user_contacts_prior(spark, folder))
    S.live_contacts(
        spark, f"{folder.rstrip('/')}/collected_events.parquet", crm_profiles(spark, folder), contact_details(spark, folder), store, ckpt, LIVE_NOW
    )
    return store.read(CONTACTS)

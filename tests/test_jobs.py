"""Stored tables: snapshots, appends, upserts and the JSON export."""

import datetime as dt
import json
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from pixelflow import schemas
from pixelflow.sources.store import  RAW, ConflictError, Store
from tests import fixtures as fx

T0 = dt.datetime(2025, 6, 1, 8, 0, 0)


def fresh_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="pixelflow-store-"))


def request_log(spark, n, start=1):
    rows = [(start + i, T0 + dt.timedelta(seconds=i),
             f"/collect-pixel?eventType=page_view&sessionId=s{i}&payload=%7B%7D") for i in range(n)]
    rows.append((start + n, T0, "/collect-pixel?eventType=nope&payload=%7B%7D"))
    return spark.createDataFrame(rows, schemas.HIT_LOG)


def test_writers_at_the_same_time_get_ids_of_their_own(spark):
    store = fresh_store(spark)
    store.ensure_tables()
    rows = fx.raw_events(spark)
    with ThreadPoolExecutor(6) as pool:
        entries = list(pool.map(lambda _: store.append(RAW, rows), range(12)))
    assert sorted(e["number"] for e in entries) == list(range(2, 14))
    assert sorted(r.id for r in store.read(RAW).select("id").collect()) == list(range(1, 12 * rows.count() + 1))


def test_a_rewrite_of_a_changed_table_is_refused(spark):
    store = fresh_store(spark)
    store.ensure_tables()
    version = store.version(RAW)
    store.append(RAW, fx.raw_events(spark))
    with pytest.raises(ConflictError):
        store.replace(RAW, store.empty(RAW), based_on=version)
    assert store.read(RAW).count() == 12

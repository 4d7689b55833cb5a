"""State of the streaming consent gate: the decisions and logins of each browser.

This module imports nothing from the package, so Spark can ship its function
to Python workers by value.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

# Push events that become pixel requests when consent and login allow.
ECOMMERCE_EVENTS = ("add_to_cart", "checkout", "purchase")

OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("client_id", T.StringType()),
    T.StructField("session_id", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("event", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("ecommerce", T.StringType()),
])

# Browsers are dealt over this many groups with one state each: calling Python for every
# single browser takes longer than judging its pushes.  A checkpoint is bound to this number.
GROUPS = 2**14

# Per group, every consent decision as [client_id, session_id, seq, decision] and every
# login as [client_id, seq, user id], each a JSON array in seq order.
STATE = T.StructType([T.StructField("consents", T.StringType()), T.StructField("logins", T.StringType())])

_COLUMNS = [f.name for f in OUTPUT.fields]
# All that a blocked push leaves behind is its seq.
_BLOCKED = {name: pd.NaT if name == "ts" else None for name in _COLUMNS if name != "seq"}


def _as_of(history: list, seq: int):
    """The value of the latest [seq, value] at or before ``seq``; None before the first."""
    at = bisect_right(history, seq, key=lambda entry: entry[0])
    return history[at - 1][1] if at else None


def _values(column: pd.Series) -> list:
    return [None if value != value else value for value in column.tolist()]  # only NaN differs from itself


def _histories(entries: list) -> dict:
    """[*key, seq, value] entries as lists of (seq, value) per key."""
    histories: dict = {}
    for *key, seq, value in entries:
        histories.setdefault(tuple(key), []).append((seq, value))
    return histories


def _once(entries: list, place: int) -> list:
    """Entries in order of the seq at ``place``, those of a push that came in twice kept once."""
    return [entry for entry, _ in groupby(sorted(entries, key=lambda entry: entry[place]))]


def gate_browser(key, frames, state: GroupState):
    """The ecommerce pushes of a group of browsers that may be sent, by each browser's decisions and logins known so far.

    A push is judged as of its own place in the log, so one that arrives late
    isn't lost and doesn't borrow a later decision.  Blocked pushes follow with
    nothing but their seq, so that the first verdict on a push can be told from
    those on copies of it.
    """
    consents, logins = map(json.loads, state.get) if state.exists else ([], [])
    pushes = pd.concat(frames, ignore_index=True)
    decisions = pushes[(pushes["event"] == "consent_update") & pushes["consent_value"].notna()]
    named = pushes[(pushes["event"] == "user_login") & pushes["login_id"].notna()]
    if len(decisions) or len(named):
        consents += [[browser, page, int(seq), bool(value)] for browser, page, seq, value in zip(
            *(_values(decisions[name]) for name in ("client_id", "session_id", "seq", "consent_value")))]
        logins += [[browser, int(seq), user] for browser, seq, user in zip(*(_values(named[name]) for name in ("client_id", "seq", "login_id")))]
        consents, logins = _once(consents, 2), _once(logins, 1)
        state.update((json.dumps(consents), json.dumps(logins)))
    asked = pushes[pushes["event"].isin(ECOMMERCE_EVENTS)].sort_values("seq")
    of_page, of_browser = _histories(consents), _histories(logins)
    places = list(zip(*(_values(asked[name]) for name in ("client_id", "session_id", "seq"))))
    allowed = [bool(_as_of(of_page.get((browser, page), []), seq)) for browser, page, seq in places]
    users = pd.Series([_as_of(of_browser.get((browser,), []), seq) for browser, _, seq in places], index=asked.index, dtype=object)
    sent = np.array(allowed, dtype=bool) & users.notna().to_numpy()
    yield asked[sent].assign(user_id=users[sent])[_COLUMNS]
    if not sent.all():
        yield pd.DataFrame(_BLOCKED | {"seq": asked["seq"][~sent]}, columns=_COLUMNS)

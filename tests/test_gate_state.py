"""The per-browser gate function on hand-made pushes, without a stream."""

import pandas as pd

from pixelflow.streaming import gate_state


class FakeState:
    """Stands in for Spark's GroupState: holds one tuple between calls."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def pushes(rows):
    cols = ["client_id", "session_id", "seq", "ts", "event", "consent_value", "login_id", "login_email", "ecommerce"]
    pdf = pd.DataFrame(rows, columns=cols)
    pdf["ts"] = pd.to_datetime(pdf["ts"])
    return pdf


def run(gate, state, rows):
    out = list(gate(("b1",), iter([pushes(rows)]), state))
    return out[0]


def test_gate_sends_only_consented_logged_in_pushes():
    state = FakeState()
    first = run(gate_state.gate_browser, state, [
        ("b1", "p1", 1, "2024-01-01 10:00:00", "consent_update", True, None, None, None),
        ("b1", "p1", 2, "2024-01-01 10:00:01", "purchase", None, None, None, '{"v": 1}'),
        ("b1", "p1", 3, "2024-01-01 10:00:02", "user_login", None, "u1", None, None),
        ("b1", "p1", 4, "2024-01-01 10:00:03", "purchase", None, None, None, '{"v": 2}'),
        ("b1", "p2", 5, "2024-01-01 10:00:04", "checkout", None, None, None, '{"v": 3}'),
    ])
    assert first["seq"].tolist() == [4]
    assert first["user_id"].tolist() == ["u1"]
    second = run(gate_state.gate_browser, state, [
        ("b1", "p1", 6, "2024-01-02 10:00:00", "add_to_cart", None, None, None, '{"v": 4}'),
    ])
    assert second["seq"].tolist() == [6]


def test_late_push_is_judged_as_of_its_own_place():
    state = FakeState()
    run(gate_state.gate_browser, state, [
        ("b1", None, 1, "2024-01-01 10:00:00", "consent_update", True, None, None, None),
        ("b1", None, 3, "2024-01-01 10:00:02", "user_login", None, "u1", None, None),
        ("b1", None, 6, "2024-01-01 10:00:05", "consent_update", False, None, None, None),
        ("b1", None, 7, "2024-01-01 10:00:06", "user_login", None, "u2", None, None),
        ("b1", None, 9, "2024-01-01 10:00:08", "purchase", None, None, None, "{}"),
    ])
    late = run(gate_state.gate_browser, state, [
        ("b1", None, 8, "2024-01-01 10:00:07", "purchase", None, None, None, "{}"),
        ("b1", None, 5, None, "purchase", None, None, None, "{}"),
        ("b1", None, 2, "2024-01-01 10:00:01", "purchase", None, None, None, "{}"),
    ])
    assert late[["seq", "user_id"]].values.tolist() == [[5, "u1"]]


def test_browsers_of_one_group_keep_their_own_decisions_and_logins():
    state = FakeState()
    # Made-up browsers that share a page load id.
    first = run(gate_state.gate_browser, state, [
        ("b1", "p1", 1, "2024-01-01 10:00:00", "consent_update", True, None, None, None),
        ("b2", "p1", 2, "2024-01-01 10:00:01", "consent_update", False, None, None, None),
        ("b1", "p1", 3, "2024-01-01 10:00:02", "user_login", None, "u1", None, None),
        ("b2", "p1", 4, "2024-01-01 10:00:03", "user_login", None, "u2", None, None),
        ("b2", "p1", 5, "2024-01-01 10:00:04", "purchase", None, None, None, "{}"),
        ("b1", "p1", 6, "2024-01-01 10:00:05", "purchase", None, None, None, "{}"),
    ])
    assert first[["client_id", "seq", "user_id"]].values.tolist() == [["b1", 6, "u1"]]
    second = run(gate_state.gate_browser, state, [
        ("b2", "p1", 7, "2024-01-01 11:00:00", "consent_update", True, None, None, None),
        ("b2", "p1", 8, "2024-01-01 11:00:01", "checkout", None, None, None, "{}"),
        ("b1", "p1", 9, "2024-01-01 11:00:02", "checkout", None, None, None, "{}"),
        ("b3", "p1", 10, "2024-01-01 11:00:03", "checkout", None, None, None, "{}"),
    ])
    assert second[["client_id", "seq", "user_id"]].values.tolist() == [["b2", 8, "u2"], ["b1", 9, "u1"]]


def test_copies_change_no_state_and_blocked_pushes_leave_their_seq():
    state, decision, login = FakeState(), ("b1", "p1", 2, None, "consent_update", True, None, None, None), ("b1", "p1", 3, None, "user_login", None, "u1", None, None)
    blocked, allowed = ("b1", "p1", 1, "2024-01-01 10:00:00", "purchase", None, None, None, "{}"), ("b1", "p1", 4, "2024-01-01 10:00:01", "purchase", None, None, None, "{}")
    sent, rest = gate_state.gate_browser(("b1",), iter([pushes([blocked, decision, login, allowed])]), state)
    assert sent[["seq", "user_id", "ecommerce"]].values.tolist() == [[4, "u1", "{}"]]
    assert rest["seq"].tolist() == [1] and rest.drop(columns="seq").isna().all(axis=None)
    before = state.value
    run(gate_state.gate_browser, state, [login, decision, decision])
    assert state.value == before

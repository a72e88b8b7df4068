"""Vendor health (consecutive failures and breaker) against a brute-force replay of the log."""

from __future__ import annotations

import random

import pytest

from stockweave.operators import health


def replay(rows, threshold=10):
    """The failure counter and breaker a process replaying the log in seq order would keep."""
    state, out = {}, {}
    for seq, run, provider, status, _ in sorted(rows):
        failures, tripped = state.get((run, provider), (0, False))
        failures = 0 if status == 200 else failures + 1
        tripped = tripped or failures >= threshold
        state[(run, provider)] = (failures, tripped)
        out[seq] = (failures, tripped)
    return out


@pytest.mark.parametrize("chunk_seqs", [1, 3, 7, 50, health.CHUNK_SEQS])
def test_failures_and_breaker_match_a_replay_at_any_chunk_size(spark, chunk_seqs):
    # A made-up response log: one hot run, mostly failing calls, in shuffled landing order.
    rnd = random.Random(7)
    rows = []
    for seq in rnd.sample(range(1, 1000), 400):
        run = rnd.choice(["hot", "hot", "hot", "cold"])
        ok = rnd.random() < 0.25
        rows.append((seq, run, rnd.choice(["primary", "fallback"]), 200 if ok else 503, "[]" if ok else "busy"))
    rows.append((1000, "hot", "profile", 200, "{truncated"))  # a 200 whose body does not parse fails
    log = spark.createDataFrame(rows, "seq bigint, run_id string, provider string, http_status int, body string")
    got = {r.seq: (r.failures, r.tripped) for r in health.provider_health(log, chunk_seqs=chunk_seqs).collect()}
    expected = replay([r if r[4] != "{truncated" else (*r[:3], 503, r[4]) for r in rows])
    assert got == expected
    assert any(t for _, t in expected.values())

"""Heaviest API users, against a brute-force count in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hashcatalog.operators import retention
from hashcatalog.plans import reports
from hashcatalog.sources.tables import read_table
from tables import DAY, NOW, make_folder

# Invented call log: user 7 makes a third of the calls, anonymous calls,
# a NULL timestamp, a user missing from the users table (99), a NULL count
# in the summaries, a tie between users 3 and 4, and user 5 repeated in users.
CALLS = (
    [(NOW - DAY - i, "search", 7) for i in range(10)]
    + [(NOW - 40 * DAY, "download ", 3)] * 4
    + [(NOW - 2 * DAY, "search", 4)] * 2
    + [(None, "search", 99), (NOW - 3 * DAY, None, 99)]
    + [(NOW - DAY, "search", None)] * 6
    + [(NOW - 400 * DAY, "Search", 5), (NOW + 3600, "search", 6)]
)
DAILY = [
    (dt.date(2026, 5, 1), "search", 4, 2),
    (dt.date(2026, 5, 1), "search", 5, None),
    (dt.date(2026, 5, 1), "search", None, 50),
    (dt.date(2025, 1, 1), "search", 8, 1),
    (dt.date(2026, 5, 2), "search", 5, 3),
]
USERS = [
    (3, NOW - 10 * DAY, "192.0.2.3"),
    (4, None, None),
    (5, NOW - 200 * DAY, ""),
    (5, NOW - 20 * DAY, ""),
    (6, NOW - DAY, "2001:db8::6"),
    (7, NOW - 5 * DAY, "192.0.2.7"),
    (8, NOW - 30 * DAY, "192.0.2.8"),
]


def brute_force(k):
    raw, summed = defaultdict(int), defaultdict(int)
    for _, _, user in CALLS:
        if user is not None:
            raw[user] += 1
    for _, _, user, n in DAILY:
        if user is not None:
            summed[user] += n or 0
    logins = defaultdict(list)
    for user, login, _ in USERS:
        logins[user].append(login)
    ranked = sorted(set(raw) | set(summed), key=lambda u: (-(raw[u] + summed[u]), u))[:k]
    return [
        (
            rank,
            u,
            raw[u],
            summed[u],
            raw[u] + summed[u],
            u in logins,
            max((x for x in logins.get(u, []) if x is not None), default=None),
        )
        for rank, u in enumerate(ranked, 1)
    ]


def test_top_users_match_brute_force(spark):
    folder = make_folder(spark, api_calls=CALLS, api_calls_daily=DAILY, users=USERS)
    for k in (1, 3, 20):
        got = [tuple(r) for r in reports.top_api_users(spark, folder, k).orderBy("rank").collect()]
        assert got == brute_force(k)


def test_ranking_unchanged_by_tier_one(spark):
    folder = make_folder(spark, api_calls=CALLS, api_calls_daily=DAILY, users=USERS)
    calls, daily, users = (read_table(spark, folder, t) for t in ("api_calls", "api_calls_daily", "users"))
    rolled = retention.merge_daily_counts(daily, retention.rollup_calls_daily(calls, NOW))
    kept = retention.expire_raw_calls(calls, NOW)
    before = retention.top_api_users(calls, daily, users).select("rank", "user_id", "total_calls")
    after = retention.top_api_users(kept, rolled, users).select("rank", "user_id", "total_calls")
    assert sorted(before.collect()) == sorted(after.collect())

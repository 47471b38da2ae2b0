"""Generators for small tables with many ties, boundary values and invalid records.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from footfall.schema import ACTIONS, RAW_COLUMNS
from footfall.sources.csv_exports import HEADER
from tests.support import timestamp_at, make_erasure_request, event

DAY = 86_400

# Offsets on and adjacent to the minute, session gap, hour and day boundaries.
# Second 9000 of day 27 falls in the Central European daylight saving time gap.
DAYS = (0, 0, 1, 2, 7, 7, 8, 14, 22, 26, 27, 27, 28, 29)
SECONDS = (
    0,
    0,
    1,
    59,
    60,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
    5401,
    9000,
    DAY - 1800,
    DAY - 1,
)

EDGE_CASE_VALUES = {
    "user_id": (None, None, None, "unknown_user", "unknown_user", "", " ", "U1", "u1 "),
    "session_id": (None, "", "S1"),
    "action": (None, "", "VIEW", "view ", "view>click", "swipe"),
    "timestamp": (
        None,
        "",
        "2026-03-02",
        "2026-3-2 1:02:03",
        "2026-03-02T00:00:00",
        "2026-03-02 00:00:00 ",
        "2026-03-02 00:00:00.5",
        "2026-03-02 24:00:00",
        "2026-03-02 23:59:60",
        "2026-02-30 10:00:00",
        "0000-01-01 00:00:00",
    ),
    "region": (
        None,
        "",
        "Неизвестно",
        " north",
        'a "b", c; d',
        "back\\",
        "～",
        "\U0001f3d9",
    ),
    "device": (None, "", "unknown", "smart_tv"),
    "duration_sec": (None, 0, -5, DAY, 3 * DAY, 2**31 - 1),
    "product_id": (None, "", "p1" + "&x" * 2000),
    "price": (None, 0.0, -0.01, math.nan, math.inf, 1.005, 2.675, 1e-9, 0.1 + 0.2),
}

MALFORMED_LINES = (
    "",
    "   ",
    HEADER,
    "\t",
    "\0\0\0",
    "\x1a",
    *(
        f"u1,s1,view,2026-03-02 00:00:00,north,mobile,5,p1,{p}"
        for p in ("12f", "5d", "0x1p3")
    ),
    "u1,s1,view",
    " padded , line ",
    "#u1,s1",
    'u1,s1,view,2026-03-02 00:00:00,"cut off',
    "u1;s1;view;2026-03-02 00:00:00;north;mobile;5;p1;1.5",
    "u1,s1,view,2026-03-02 00:00:00,north,mobile,5,p1,1.5,",
    "u1,s1,view,2026-03-02 00:00:00,north,mobile,5.5,p1,1.5",
    "u1,s1,view,2026-03-02 00:00:00,north,mobile,2147483648,p1,1.5",
    "u1,s1,view,2026-03-02 00:00:00,north,mobile,n/a,p1,1.5",
    'u1,s1,view,2026-03-02 00:00:00,north,mobile,5,p1,"1,5"',
    "u1,s1,view,2026-03-02 00:00:00,north,mobile,5,p1,1,5",
    "u1,s1,view,2026-03-02 00:00:00,north,mobile,5,p1,15 руб",
)


def history(seed=1, size=2500):
    """Generate raw events in which one user, session and product each have about a third of rows."""
    rng, rows = random.Random(seed), []
    while len(rows) < size:
        session = _generate_skewed_key(rng, "s", 300)
        user, day = _generate_skewed_key(rng, "u", 120), rng.choice(DAYS)
        for _ in range(rng.randint(1, 9)):
            rows.append(
                _generate_edge_case_event(
                    rng, day * DAY + rng.choice(SECONDS), user, session
                )
            )
    rows += [rng.choice(rows) for _ in range(size // 20)] + rows[:1] * 40
    rows += [
        event(3570 + 3 * step, user_id="robot", session_id="r") for step in range(25)
    ]
    rows += [
        event(5, user_id=user, session_id="twins") for user in (None, "unknown_user")
    ]
    rng.shuffle(rows)
    return rows


def generate_feed(seed=2, size=1500):
    """Generate new, duplicate and updated events with lags on both sides of each threshold."""
    rng = random.Random(seed)
    events = history(seed, size)
    events += [
        {**row, "price": rng.choice([7.0, -1.0])}
        for row in history()[:200] + events[:200]
    ]
    lags = (
        0,
        0,
        0,
        0.5,
        60,
        61,
        3600,
        3601,
        DAY,
        DAY + 0.001,
        3 * DAY,
        -1,
        -DAY,
        -DAY - 1,
    )
    ids = rng.sample(range(10**10, 10**10 + 10 * len(events)), len(events))
    return [
        {
            "arrival_id": n,
            "received_at": _parse_event_time(row) + timedelta(seconds=rng.choice(lags)),
            **row,
        }
        for n, row in zip(ids, events)
        # Redeliver only one of the two events that are identical after cleaning.
        if (row["session_id"], row["user_id"]) != ("twins", "unknown_user")
    ]


def lines(seed=3):
    """Generate CSV exports with malformed lines, odd names, wrong or missing headers, or no data."""
    rng = random.Random(seed)
    csv_lines = [
        _to_csv_line(row, rng)
        for row in history(seed, 600)
        if math.isfinite(row["price"] or 0)
    ]
    csv_lines += MALFORMED_LINES * 2
    rng.shuffle(csv_lines)
    files = {
        "a.csv": [HEADER, *csv_lines[:400]],
        "b + c/d=50%.csv": ["wrong,header", *csv_lines[400:500]],
        "_007": ["", *csv_lines[500:600]],
        "": [HEADER, *csv_lines[600:]],
        "only_header.csv": [HEADER],
    }
    numbered_lines = [
        (name, *line) for name, body in files.items() for line in enumerate(body, 1)
    ]
    rng.shuffle(numbered_lines)
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line": line}
        for line_id, (name, line_no, line) in enumerate(numbered_lines)
    ]


def generate_erasure_requests(seed=4, size=60):
    """Generate erasure requests with tied timestamps; about a third target the most active user."""
    rng = random.Random(seed)
    user_ids = [
        *EDGE_CASE_VALUES["user_id"],
        *(_generate_skewed_key(rng, "u", 200) for _ in range(size)),
    ]
    return [
        make_erasure_request(n, rng.randrange(5), user)
        for n, user in enumerate(user_ids)
    ]


def _generate_skewed_key(rng, prefix, cardinality):
    return f"{prefix}{1 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _generate_edge_case_event(rng, second, user, session):
    row = event(
        second,
        user_id=user,
        session_id=session,
        action=rng.choice([*ACTIONS, "view", "view", "add_to_cart"]),
        region=rng.choice(["north", "north", "north", "юг"]),
        device=rng.choice(["mobile", "desktop"]),
        duration_sec=rng.choice([1, 59, 60, 300, 301, 1800]),
        product_id=_generate_skewed_key(rng, "p", 9),
        price=rng.choice([5.0, 99.99, 100.0, 500.0, 500.01]),
    )
    overrides = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.06
    }
    return {**row, **overrides}


def _parse_event_time(row):
    try:
        return datetime.fromisoformat(row["timestamp"] or "")
    except ValueError:
        return timestamp_at(0)


def _to_csv_line(row, rng):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if rng.random() < 0.1 else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[c] for c in RAW_COLUMNS
    )
    return buffer.getvalue()

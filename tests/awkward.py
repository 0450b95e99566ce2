"""Small edge-case tables with frequent ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed lines. Values are sampled from short lists so that
rows often match on some columns and differ on others.
"""

import json
import random
from datetime import date, timedelta

from eventweir.operators.quality import EVENT_SUITE
from eventweir.schemas import RAW_FIELDS
from tests.support import MAY_1, at, iso_timestamp

FILE_NAMES = [
    "a.jsonl",
    "A.jsonl",
    "a.jsonl ",
    "007",
    "2025-05-01",
    "sp ace+plus%41.jsonl",
    "glob[1]{x,y}*?.jsonl",
    "co:lon=equals#hash.jsonl",
    "nested/name.jsonl",
    "_underscore.jsonl",
    "ünï.jsonl",
]

TIMESTAMPS = [
    *[iso_timestamp(minutes=30 * step) for step in range(6)],
    *[iso_timestamp(days=days, minutes=61) for days in (0, 1, 7, 8)],
    iso_timestamp(minutes=180, microseconds=1),
    "2025-05-01T05:30:00+05:30",
    "2025-04-30T16:00:00.5-08:00",
    "2025-05-01T00:10:00",
    "2025-05-01T23:59:59.999999999Z",
    "1969-12-31T23:59:59.999999Z",
    "2035-05-01T00:00:00Z",
    "2025-02-30T00:00:00Z",
    "2025-05-01T24:00:00Z",
    "2025-05-01 00:00:00",
    " 2025-05-01T00:00:00Z",
    "2025-05-01T00:00:00Z\n",
    "",
    None,
]
DATES = [
    *[str(MAY_1 + timedelta(days)) for days in (0, 0, 1, 3, 4, 6, 7, 8, 14, 31)],
    *["1969-12-31", "2024-02-29", "2025-02-29", "2025-5-1", "2025-05-01T00", "", None],
]
FIELD_VALUES = {
    "event_id": [
        *[f"e{n}" for n in range(150)],
        *["hot"] * 60,
        "E1",
        "e1 ",
        "",
        "",
        None,
    ],
    "ts": TIMESTAMPS,
    "dt": DATES,
    "user_id": [*range(1, 25), *[7] * 12, 2**53 + 1, 2**53, -(2**63), None],
    "session_id": ["s1", "s2", "", None],
    "event_type": [
        *["view", "click", "signup"] * 3,
        "view ",
        "View",
        "",
        "it's \\ %s",
        None,
    ],
    "subreddit": [*"abcdefghijklm", "", "～", "\U0001f600", "long " * 900, None],
    "device": ["web", "ios", "", None],
    "country": ["NZ", "nz", None],
    "ingested_at": [*TIMESTAMPS[:3], *TIMESTAMPS[-5:]],
}
MALFORMED_LINES = [
    *[
        "",
        "  \t",
        "{}",
        "[]",
        " [ ] ",
        "[{}]",
        "null",
        "17",
        '"text"',
        "true",
        "[1, 2]",
        "1,2",
    ],
    *['[{"event_id": "x"}, 3]', '[{"event_id": "x"}, null]', '[[{"event_id": "x"}]]'],
    *[
        '{"event_id": "cut',
        '{"event_id": "cut"',
        "{'event_id': 'quoted'}",
        "<html>",
        "]",
    ],
    '{"event_id": 5, "user_id": "12"}',
    '{"event_id": true, "user_id": 1.5}',
    '{"event_id": "big", "user_id": 9223372036854775808}',
    '{"Event_Id": "case", "extra": {"event_id": "nested"}, "tags": [1], "rate": 1e3}',
    '  {"event\\u005fid": "esc\\u00e4ped \\" : \\\\", "user_id": null, "n": -20} ',
    '[{"event_id": "p", "user_id": "guest"}, {"event_id": "q", "user_id": 4}]',
]
DETAILS = [
    "n=3",
    "n=12 (max=99)",
    "p=1.25",
    "p=7.",
    "p= 4",
    "p=x=5",
    "no figure",
    "",
    None,
]
CHECK_NAMES = [check.name for check in EVENT_SUITE.checks]
FEEDS = ["main"] * 5 + ["Main", "side", "side/warehouse", ""]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return (
        _generate_delivery_tables(rng)
        | _generate_run_metadata_tables(rng)
        | _generate_other_tables(rng)
    )


def _generate_delivery_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def make_event() -> dict:
        return {name: choice(values) for name, values in FIELD_VALUES.items()}

    def random_run_date() -> date:
        return MAY_1 + timedelta(choice([0, 1, 1, 7, 8, 20]))

    file_names = FILE_NAMES + [f"f{n}.jsonl" for n in range(25)]
    raw_events = [
        make_event() | {"raw_file": choice(file_names), "run_dt": random_run_date()}
        for _ in range(750)
    ]
    lines = [
        json.dumps(make_event(), ensure_ascii=choice([True, False])) for _ in range(150)
    ]
    lines += MALFORMED_LINES * 2
    clean_lines = [
        ("clean", n, json.dumps(make_event() | {"event_id": str(n % 19)}))
        for n in range(20)
    ]
    return {
        "raw_events": raw_events + rng.choices(raw_events, k=100),
        "raw_lines": [
            *[
                (choice([*FILE_NAMES, "unlisted"]), line_no, line)
                for line_no, line in enumerate(lines)
            ],
            *clean_lines,
            ("blank", 0, " "),
        ],
        "raw_files": [
            (
                name,
                f"run of {name}",
                random_run_date(),
                at(hours=choice([0, 1]) + 2 * (name == "007")),
            )
            for name in [*FILE_NAMES, "clean", "blank", "empty: none"]
        ],
    }


def _generate_run_metadata_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    run_ids = [f"r{n}" for n in range(260)]
    folders = ["warehouse/curated/dt=1", "warehouse", "curated/dt=1", "w%", "", None]

    def random_date() -> date:
        return date(2025, 3, 10) + timedelta(rng.randrange(40))

    def random_timestamp():
        return at(days=choice([-45, -31, -30, -1, 0]), hours=choice([0, 0, 1, 2]))

    def make_audit_row(run_id: str) -> tuple:
        started_at = random_timestamp()
        finished_at = choice(
            [None, *[started_at + timedelta(hours=h) for h in (-1, 0, 0.001, 1, 1, 2)]]
        )
        status = choice(["SUCCESS"] * 4 + ["FAILED", "FAILED", "RUNNING", "success"])
        raw_path = choice(
            ["data/raw/a.jsonl", "data/raw/b", "A.jsonl", "data/raw/", None]
        )
        feed = choice(FEEDS)
        folder = choice(folders)
        notes = choice(DETAILS)
        return run_id, feed, started_at, finished_at, status, raw_path, folder, notes

    def make_stats_row(run_id: str) -> tuple:
        volume = choice([*[100] * 20, *range(90, 110), 0, -5, 700, 9_000, 10**10])
        counts = (
            volume,
            choice([0, 90, 95, 98, 99, 120]),
            3,
            choice([0, 500, 520, 900]),
            10,
        )
        return (
            run_id,
            random_date(),
            choice([run_id, run_id, "same"]),
            *counts,
            random_timestamp(),
        )

    def make_message(message_id: int) -> tuple:
        return (
            message_id,
            choice([*run_ids[180:], "", None]),
            choice([*FEEDS, None]),
            choice(["RUNNING", "RUNNING", "SUCCESS", "FAILED", "success", None]),
            choice([*FILE_NAMES, "", None]),
            choice(DATES),
            choice([random_timestamp(), random_timestamp(), random_timestamp(), None]),
        )

    def make_check_result() -> tuple:
        return (
            choice(run_ids),
            choice(CHECK_NAMES),
            choice([True, False]),
            choice(DETAILS),
            random_timestamp(),
        )

    processed_files = ["a.jsonl", "ünï.jsonl", *[f"f{n}.jsonl" for n in range(12, 70)]]
    file_templates = [
        "x.parquet",
        "_x.parquet",
        ".x.parquet",
        "x.PARQUET",
        "sub/x.parquet",
        "/x.parquet",
    ]
    paths = {
        f"{choice(FEEDS)}/{choice(folders)}{choice(['', '', '_old'])}/{choice(file_templates).replace('x', str(n))}"
        for n in range(600)
    }
    paths |= {f"{n}.parquet" for n in range(6)} | {"main/warehouse"}
    check_results = [make_check_result() for _ in range(1_500)]
    return {
        "run_audit": [make_audit_row(run_id) for run_id in run_ids[:220]],
        "run_stats": [make_stats_row(run_id) for run_id in run_ids[20:]],
        "quality_results": check_results + rng.choices(check_results, k=100),
        "processed_files": [
            (name, random_date(), choice(run_ids), random_timestamp())
            for name in processed_files
        ],
        "run_messages": [make_message(message_id) for message_id in range(400)],
        "stored_files": [
            (path, choice([0, 1, 1, 2**27]), random_timestamp())
            for path in sorted(paths)
        ],
    }


def _generate_other_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    rule_types = [
        "non_null",
        "allowed_values",
        "allowed_values",
        "no_duplicates",
        "NON_NULL",
        None,
    ]
    allowed_value_lists = [
        None,
        [],
        [None],
        ["7", "web", "web", None],
        ["view", "", "NZ", "9007199254740993"],
    ]
    columns = [*RAW_FIELDS, "Device", "raw_file", None]
    return {
        "check_rules": [
            (
                f"rule {n}",
                choice(rule_types),
                choice(columns),
                choice(allowed_value_lists),
                choice([None, 0, 30, 100]),
            )
            for n in range(80)
        ],
        "published_metrics": [
            (MAY_1, "view", 5),
            (MAY_1, "view ", 6),
            (date(2020, 1, 1), "", 0),
        ],
        "events": [
            (n % 7, choice([1, None]), choice(["view", "error", None]))
            for n in range(20)
        ],
        "lineitem": [(n % 9, choice([1, 2, None])) for n in range(20)],
    }

"""Small synthetic input tables in which every known data quality issue occurs frequently."""

from datetime import datetime, timedelta
from random import Random

from daybook.functions.rules import RESIDENCY_YEARS
from daybook.sources.schemas import EARLIER_PREFIX, REFERENCE_TABLES

REGIONS = ("eu", "us", "xx", "")
SKEWED_USER = ("eu", 77)

_EXAMS = [
    ("2012", "4", None),
    ("2014", "10", "20"),
    ("2015", "04", "19"),
    ("2016", "2", "29"),
    ("2017", "10", "19"),
    ("2018", "4", "20"),
    ("2019", "10", None),
    ("2020", "4", "5"),
    ("2020", "10", "28"),
    ("2021", "4", None),
    ("2021", "10", "19"),
    ("2022", "4", "1"),
    ("2023", "10", "1"),
    ("2024", "4", "1"),
    ("2026", "4", "1"),
    ("1998", "4", "1"),
    ("2033", "4", "1"),
    ("2030", "10", "19"),
    ("2000", "4", "20"),
    ("2021", "2", "30"),
    ("2021", "13", "1"),
    ("tbd", "4", None),
    (None, "4", "1"),
    ("2021", None, None),
    ("2021", " 4", "1"),
    ("2021", "4", ""),
    ("2021", "4", "1\n"),
    ("٢٠٢١", "4", "1"),
    ("0000", "4", "1"),
    ("21", "4", "1"),
]

_ATTRIBUTE_CHOICES = {
    "profession": ["student"] * 4
    + ["physician"] * 4
    + ["Physician", "nurse", "", " ", None],
    "exam_id": [*range(15), *range(len(_EXAMS)), 999, -1, None, None, None],
    "preclinical_exam_id": [None] * 20 + [*range(12), 19, 999, -1],
    "graduation_year": [
        *range(2018, 2029),
        None,
        None,
        None,
        -1,
        0,
        9999,
        2**63 - 1,
        -(2**63),
    ],
    "profession_country_id": [
        "US",
        "US",
        "GD",
        "PR",
        "DE",
        "us",
        " US",
        "US\n",
        "",
        None,
    ],
    "aspired_speciality_id": [*range(9), 99, -1, None],
    "occupation_id": [*range(10), 99, -1, None],
    "study_objective_id": [0, 1, 2, 99, None],
    "stage": [
        "preclinical",
        "clinical",
        "final year",
        "residency",
        "practice",
        "",
        None,
    ],
    "occupation_text": [
        None,
        "",
        " ",
        "\t",
        "resident",
        " Resident\t",
        "RESIDENT\r\n1",
        "é",
        "医学生",
        "e\N{COMBINING ACUTE ACCENT}",
        "É",
        "long " * 300,
    ],
}

_SAVE_GAPS = [
    timedelta(seconds=s) for s in (0, 0, 1, 0.5, 1799, 1800, 1800.5, 1801, 7200)
]
_SAVE_GAPS += [timedelta(days=d) for d in (1, 1, 2, 9, 45, 62, 183)]
_BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2018-11-04 00:20",
        "2019-10-19 23:59:59",
        "2019-10-20",
        "2020-02-29 12:00",
        "2020-06-01",
        "2021-04-20",
        "2021-06-30",
        "2021-07-01",
        "2021-12-31 23:59:59",
        "2022-01-01",
        "2022-01-20",
        "2022-03-01",
    )
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    users = [(region, user_id) for region in ("eu", "us") for user_id in range(1, 23)]
    users += [
        SKEWED_USER,
        ("xx", 1),
        ("", 2),
        ("eu", 23560),
        ("us", 125100),
        ("eu", 2**40),
    ]
    saves = [row for user in users for row in _generate_history(rng, *user)]
    logged_saves = [row for row in saves if rng.random() < 0.85] + _build_edge_cases()
    accounts = [user for user in users if rng.random() < 0.9 or user == SKEWED_USER]
    accounts += [
        (region, user_id) for region in ("eu", "us") for user_id in range(100, 106)
    ]
    accounts += rng.choices(accounts, k=5)
    log = logged_saves + rng.choices(logged_saves, k=40)
    rng.shuffle(log)
    tables = {
        "profile_versions": log,
        "profile_feed": _generate_feed(rng, saves),
        "user_accounts": [
            {"region": region, "id": user_id} for region, user_id in accounts
        ],
        **_build_lookup_tables(),
        **_generate_other_logs(rng),
    }
    return tables | {
        EARLIER_PREFIX + name: _generate_earlier_snapshot(rng, tables[name])
        for name in REFERENCE_TABLES
    }


def _generate_earlier_snapshot(rng: Random, current_rows: list[dict]) -> list[dict]:
    """Return a snapshot with some rows missing, some given another row's values, and some added."""
    rows = [row for row in current_rows if rng.random() < 0.9]
    for index in rng.sample(range(len(rows)), k=len(rows) // 8):
        rows[index] = rng.choice(current_rows) | {
            key: rows[index][key] for key in ("region", "id")
        }
    existing_keys = {(row["region"], row["id"]) for row in current_rows}
    candidate_keys = [
        (region, id_) for region in ("eu", "us") for id_ in (*range(1, 23), 99, 999)
    ]
    extra_keys = [key for key in candidate_keys if key not in existing_keys]
    return rows + [
        current_rows[0] | {"region": region, "id": id_} for region, id_ in extra_keys
    ]


def _apply_random_edit(rng: Random, row: dict) -> dict:
    changed_columns = rng.sample(
        sorted(_ATTRIBUTE_CHOICES), k=rng.choice([0, 0, 1, 1, 2, 4])
    )
    return {
        **row,
        **{name: rng.choice(_ATTRIBUTE_CHOICES[name]) for name in changed_columns},
    }


def _generate_history(rng: Random, region: str, user_id: int) -> list[dict]:
    timestamp = datetime(2018, 6, 1) + timedelta(hours=rng.randrange(24 * 1000))
    row = {name: rng.choice(values) for name, values in _ATTRIBUTE_CHOICES.items()}
    row |= {
        "region": region,
        "user_id": user_id,
        "version": rng.choice([0] * 8 + [-3, 5]),
    }
    created_at = timestamp - timedelta(days=rng.choice([0, 0, 6, 7, 90]))
    rows = []
    is_skewed = (region, user_id) == SKEWED_USER
    for _ in range(250 if is_skewed else rng.choice([1, 2, 5, 12, 30])):
        timestamp += rng.choice(_SAVE_GAPS[:-3] if is_skewed else _SAVE_GAPS)
        bad_timestamps = [
            None,
            timestamp - timedelta(days=rng.randrange(200)),
            rng.choice(_BOUNDARY_TIMESTAMPS),
        ]
        row = _apply_random_edit(rng, row) | {
            "version": row["version"] + rng.choice([1] * 30 + [11, 10**12]),
            "created_at": None if rng.random() < 0.1 else created_at,
            "updated_at": (
                rng.choice(bad_timestamps) if rng.random() < 0.15 else timestamp
            ),
        }
        rows.append(row)
    return rows


def _build_edge_cases() -> list[dict]:
    def make_row(region, user_id, version, updated, created="2019-01-01", **attributes):
        timestamps = {"created_at": created, "updated_at": updated}
        timestamps = {
            name: text and datetime.fromisoformat(text)
            for name, text in timestamps.items()
        }
        return {
            "region": region,
            "user_id": user_id,
            "version": version,
            **timestamps,
            **attributes,
        }

    physician_report = {"updated": "2020-02-29 08:00", "profession": "physician"}
    return [
        # Residency reports that tie within the EU and across regions, on a leap day.
        make_row(
            "eu", 100, 1, **physician_report, created="2013-01-01", occupation_id=3
        ),
        make_row("eu", 100, 2, **physician_report, occupation_id=3),
        make_row("eu", 100, 9, **physician_report, occupation_id=5),
        make_row("us", 100, 9, "2020-02-29 08:00", occupation_id=2),
        make_row("us", 100, 10, "2020-02-29 08:00", occupation_id=0),
        make_row("xx", 100, 1, "2020-02-29 08:00", occupation_id=1),
        # Dates before and after the semester calendar's range, and beyond the specialist horizon.
        make_row(
            "eu",
            101,
            1,
            **physician_report,
            created="2000-01-01",
            occupation_id=1,
            exam_id=1,
        ),
        make_row("eu", 101, 2, "2031-02-01", exam_id=2),
        make_row("us", 102, 1, "2020-01-01", created="2000-03-01"),
        make_row("eu", 103, 1, "2025-06-01", profession="physician", occupation_id=1),
        # A user with no timestamps, and one whose history starts between the two run dates.
        make_row("eu", 104, 1, None, created=None),
        make_row("eu", 105, 2, "2022-01-10", exam_id=0),
    ]


def _generate_feed(rng: Random, saves: list[dict]) -> list[dict]:
    candidate_saves = [row for row in saves if row["user_id"] % 2]
    rows = [_apply_random_edit(rng, row) for row in rng.choices(candidate_saves, k=70)]
    for row in rng.choices(candidate_saves, k=30):
        updated_at = datetime(2022, 1, 1) + timedelta(hours=rng.randrange(-200, 800))
        user_id = row["user_id"] + rng.choice([0, 0, 0, 500])
        version = row["version"] + rng.choice([0, 1, 40])
        new_save = {"user_id": user_id, "version": version, "updated_at": updated_at}
        rows.append(_apply_random_edit(rng, row) | new_save)
    rows += [_apply_random_edit(rng, row) for row in rng.choices(rows, k=25)]
    for null_columns in (["region"], ["user_id"], ["version"], ["region", "version"]):
        rows.append(rng.choice(saves) | dict.fromkeys(null_columns))
    rng.shuffle(rows)
    delivery_ids = rng.sample(range(-20, 1000), k=len(rows))
    arrival_times = (
        datetime(2022, 1, 1) + timedelta(days=rng.random() * 31) for _ in rows
    )
    return [
        {"delivery_id": delivery_id, "received_at": received_at, **row}
        for delivery_id, received_at, row in zip(delivery_ids, arrival_times, rows)
    ]


def _build_lookup_tables() -> dict[str, list[dict]]:
    def build_table(columns: str, get_region_rows) -> list[dict]:
        return [
            {"region": region, "id": id_, **dict(zip(columns.split(), values))}
            for region in REGIONS[:3]
            for id_, values in enumerate(get_region_rows(region))
        ]

    specialities = [
        ("Heart", "Inner"),
        ("Lung", "Inner"),
        ("Heart", "Surgery"),
        ("Bone", "Surgery"),
    ]
    specialities += [
        ("Skin", None),
        (None, "Inner"),
        ("", ""),
        ("Eye", "Head"),
        ("heart", "Inner"),
    ]
    occupation_names = ["student", *RESIDENCY_YEARS, "specialist", "doctor t7", None]

    def build_occupations(region: str) -> list[tuple]:
        return [
            (name, None if name == "doctor t4" else f"{name} ({region[::-1]})")
            for name in occupation_names
        ]

    return {
        "specialities": build_table(
            "name speciality_group", lambda region: specialities[region == "us" :]
        ),
        "occupations": build_table("name label", build_occupations),
        "study_objectives": build_table(
            "label", lambda region: [(f"Exam {region}",), ("Job",), (None,)]
        ),
        "exams": build_table(
            "year month day", lambda region: [] if region == "xx" else _EXAMS
        ),
    }


def _generate_other_logs(rng: Random) -> dict[str, list[dict]]:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_event_time() -> datetime:
        minutes = rng.choice([0, 0, 0.5, 1, 2, 700, 1439.99])
        return datetime(2024, 1, 20) + timedelta(
            days=rng.randrange(16), minutes=minutes
        )

    def random_order_time() -> datetime:
        days = rng.randrange(40) * 91 + rng.choice([0, 0, 1])
        return datetime(1994, 1, 1) + timedelta(days=days, hours=rng.choice([0, 0, 13]))

    events = [
        {
            "event_id": rng.randrange(100),
            "ts": maybe_null(random_event_time()),
            "user_id": maybe_null(rng.choice([1] * 8 + [*range(12)])),
            "event_type": rng.choice(["view"] * 4 + ["View", "click", "", None]),
        }
        for _ in range(400)
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": maybe_null(rng.choice([1] * 15 + [*range(30)])),
            "o_orderdate": maybe_null(random_order_time()),
            "o_orderpriority": maybe_null(rng.choice(["high", "low", "LOW"])),
        }
        for key in range(200)
    ]
    line_items = [
        {
            "l_orderkey": rng.randrange(210),
            "l_shipdate": maybe_null(random_order_time()),
        }
        for _ in range(900)
    ]
    return {
        "events": events + events[:30],
        "orders": orders,
        "lineitem": line_items + line_items[:20],
    }

"""Small synthetic source tables with edge-case values, ties and duplicates."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywing.sources.datasets import SCHEMAS, table_path

_CODES = ["q", "Q", "q ", "j", "w", "x", "é", "𝒜", "￠", "", "unknown", None]
_NAMES = [
    "California Quail",
    "california quail",
    "Quail ",
    "Jay (blue)",
    "Émeu",
    "a.b",
    "(odd)",
    " ",
    "",
    None,
]
_COUNTS = [
    "1",
    "2",
    "3",
    "40",
    "0",
    "-1",
    "2.5",
    "-2.5",
    ".5",
    "5.",
    " 4",
    "+2",
    "1e2",
    "007",
    "2147483647",
]
_BAD_COUNTS = [
    "NA",
    "",
    "12+",
    "1,200",
    "2147483648",
    "1e400",
    "NaN",
    'say "two"\nor three',
    None,
]
_AREAS = [
    "US-CA",
    "ES-CA",
    "CA-ON",
    "US-NY",
    "US-NY ",
    "MX-OAX",
    "us-ca",
    "?",
    "",
    "𝒜𝒜-é",
    None,
]
_COORDINATES = [
    (40.0, -75.0),
    (40.003, -75.0),
    (40.2, -75.3),
    (-0.2, -0.2),
    (0.0, 0.1),
    (52.0, 179.999),
    (52.0, -179.999),
    (52.0, 180.0),
    (90.0, 10.0),
    (90.0, -120.0),
    (89.999, 170.0),
    (0.0, 0.0),
    (-120.0, 40.0),
    (float("nan"), 1.0),
    (None, 3.0),
]
_WORDS = [
    *(
        "#Owl",
        "#owl",
        "#a#b",
        "x#a",
        "/#a",
        "&#39;",
        "##two",
        "#птаха",
        "#ÉTÉ",
        "#_1",
        "#",
        "𝒜#glued",
        "😀#free",
        "#鳥",
    ),
    *(
        "CALIFORNIA quail",
        "quails",
        "Quail",
        "jay (blue)",
        "jay (blue)s",
        "émeu",
        "aXb",
        "a.b",
        "x(odd)",
        "(odd)",
    ),
    *("california  quail", "_quail_", "2quail", "\n"),
]


def _generate_observations(choice):
    for checklist in range(260):
        site = choice([0, 0, 0, *range(24)])
        checklist_fields = {
            "sub_id": choice([f"S{checklist}"] * 20 + ["S1", "", None]),
            "loc_id": choice([f"L{site}"] * 20 + ["", None]),
            "proj_period_id": choice(["P1", "P2", "P3"] * 6 + [None]),
            "subnational1_code": choice(_AREAS),
            "year": choice([2019, 2021, 2021, 2022, 2023] * 3 + [None]),
            "month": choice([1, 1, 2, 6, 7, 12] * 3 + [None]),
            "day": choice([1, 8, 9, 15, 16, 28]),
        }
        for _ in range(choice([1, 1, 3, 9])):
            coordinates = choice(
                [_COORDINATES[site % len(_COORDINATES)]] * 9 + [choice(_COORDINATES)]
            )
            row = checklist_fields | {
                "obs_id": choice([f"O{choice(range(1500))}"] * 20 + ["", None]),
                "latitude": coordinates[0],
                "longitude": coordinates[1],
                "species_code": choice(["q", "j", *_CODES]),
                "how_many": choice(_COUNTS[:3] * 9 + _COUNTS + _BAD_COUNTS),
                "valid": choice([1, 1, 1, 1, 1, 2, -1, 0, 0, None]),
                "reviewed": choice([0, 1, -(2**63), None]),
            }
            if row["valid"] == 0:
                row |= choice(
                    [{}] * 9
                    + [
                        {"month": 2, "day": 30},
                        {"year": 0},
                        {"year": 2**40},
                        {"month": 13},
                        {"day": -1},
                    ]
                )
            yield from [row] * choice([1] * 8 + [2])
            if checklist % 20 == 0:
                yield row | {"sub_id": f"again{checklist}"}


def _generate_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(null_weight=1):
        # 2023-03-12 has a skipped hour in zones that start daylight saving time on that date.
        day = choice(
            [
                datetime(2023, 2, 28),
                datetime(2023, 3, 12),
                datetime(2023, 3, 13),
                datetime(2023, 6, 4),
            ]
        )
        return choice(
            [
                day
                + timedelta(
                    hours=choice([0, 1, 2, 6]), microseconds=choice([0, 0, 1, -1])
                )
            ]
            * 9
            + [None] * null_weight
        )

    def make_ticket(key):
        return {
            "id": key,
            "user_id": choice([1, 1, 2, 3, None]),
            "created_at": random_timestamp(),
            "updated_at": random_timestamp(),
            "channel": choice(["email", "Email", "chat ", "", None]),
            "status": choice(["open", "open", "spam", "spam ", None]),
            "subject": choice(["", 'it\'s "odd"\n😀', None]),
        }

    def make_event(key):
        return {
            "id": key,
            "user_id": choice([1, 1, 2, 4, None]),
            "occurred_at": random_timestamp(),
            "stored_at": random_timestamp(0),
            "event_name": choice(["search", "error", None]),
            "payload": choice(["", "{broken", None]),
        }

    birds = list(_generate_observations(choice))
    updates = [
        choice(birds)
        | {
            "update_id": key,
            "edited_at": random_timestamp(0),
            "obs_id": choice([f"O{choice(range(60))}"] * 9 + [None]),
        }
        for key in range(150)
    ]
    changes = [
        make_ticket(choice([3] * 20 + list(range(70))))
        | {
            "change_id": key,
            "change_kind": choice(["insert", "update", "delete", "DELETE"]),
            "updated_at": random_timestamp(0),
        }
        for key in range(200)
    ]
    return {
        "birds": birds,
        "bird_updates": updates + updates[::7],
        "sites": [
            {
                "loc_id": choice([f"L{choice(range(22))}"] * 20 + ["", None]),
                "proj_period_id": choice(
                    ["P1", "P2", "P3", "P1", "P2", "P3", "P4", None]
                ),
                "nearby_feeders": choice(["1", "1", "1", "NA", None]),
                "population_atleast": choice(
                    ["1"] * 8
                    + ["2.0", " 3", "4e0", "1.0004", "1.0005", "0.9995", "NA", None]
                ),
                "count_area_size_sq_m_atleast": choice(
                    ["0.01"] * 6 + ["1.01", "1.010", " 0.01", "375.01", None]
                ),
            }
            for _ in range(130)
        ],
        "species": [
            *(
                {"species_code": code, "american_english_name": name}
                for code, name in zip(_CODES, _NAMES)
            ),
            {"species_code": "j", "american_english_name": "California Quail"},
            {"species_code": None, "american_english_name": "Nameless"},
        ],
        "tickets": [make_ticket(key) for key in [*range(60), -5, 2**62]],
        "ticket_changes": rng.sample(changes + changes[::5], 240),
        "app_events": (events := list(map(make_event, range(150)))),
        "posts": [
            {
                "post_id": choice(range(150)),
                "account_id": 1,
                "created_at": random_timestamp(0),
                "in_reply_to_id": choice([choice(range(160))] * 4 + [None]),
                "content": choice(
                    [
                        choice([" ", "", ", "]).join(
                            rng.choices(_WORDS, k=choice(range(7)))
                        )
                    ]
                    * 9
                    + [None]
                ),
            }
            for _ in range(400)
        ],
        "app_events_replica": [
            *events[9:],
            *events[20::30],
            *map(make_event, [*range(4, 150, 11), -1, -1000, 2**62]),
        ],
    }


def write_tables(data_dir, tables):
    """Write source tables from lists of dicts. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, table_path(data_dir, name))
    return str(data_dir)


def write_edge_case_tables(data_dir, seed=0):
    """Generate edge-case source tables and write them to `data_dir`."""
    return write_tables(data_dir, _generate_tables(seed))

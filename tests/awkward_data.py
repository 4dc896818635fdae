"""Small edge-case source tables. All names, addresses and numbers are synthetic.

Values have low cardinality so that nulls, duplicate keys, ties and orphans occur in combination.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyveil.masking.policies import LEVEL_1, LEVEL_2, MASK_ANONYMOUS, MASK_HASH

HEADER = "account_id,country,zip,prefecture,city,address,tel,fax"

EDGE_CASE_DATES = [
    None,
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 3, 12),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 12, 1),
]

# At and around the default cutoffs, and inside the America/Los_Angeles DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2022, 12, 31, 23),
    datetime(2023, 1, 1),
    datetime(2023, 11, 2),
    datetime(2023, 12, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 10, 2, 30),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    datetime(2024, 7, 1),
    datetime(2024, 12, 1),
    datetime(2025, 3, 31),
]

SPELLING_VARIANTS = ["Aru", "aru", "Aru ", "Caf\u00e9", "Cafe\u0301"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "***",
    *SPELLING_VARIANTS,
    "\U00020bb7\u91ce",
    "a\nb",
]
EDGE_CASE_AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.01",
    "10.05",
    "199.99",
    "-35.50",
    "1234.56",
    "9999999999.99",
]
EDGE_CASE_RATES = [None, "0", "0", "0.05", "0.10", "0.50", "1", "-0.05", "5"]

EDGE_CASE_CSV_LINES = [
    "",
    " ",
    HEADER,
    ",,,,,,,",
    '"","","","","","","",""',
    '"007","a,b","say ""hi""",back\\,"\\",0042, ,"""',
    '"007","a,b","say ""hi""",back\\,"\\",0042, ,""""',
    '1,"open,z,p,c,1,t,f',
    '1,a"b,z,p,c,1,t,f',
    '1,"a" ,z,p,c,1,t,f',
    "1,c,z,p,c,1,t",
    "1,c,z,p,c,1,t,f,",
    "-1,c,z,p,c,1,t,f",
    " 1,c,z,p,c,1,t,f",
    "\uff11,c,z,p,c,1,t,f",
    "999999999999999999,#c,\\N,null,\x00,1,t\rt,f\r",
    '2,a\nb,"c\nd",p,c,1,t,f\n',
    "9999999999999999999,c,z,p,c,1,t,f",
    "\ufeff1,c,z,p,c,1,t,f",
    '1,c,z,p,"' + 'long""' * 5_000 + '",1,t,f',
]


def write_edge_case_sources(output_dir: Path, schema_dir: Path, seed: int = 7) -> None:
    """Write every source table to ``output_dir``, using the table schemas in ``schema_dir``."""
    rng = random.Random(seed)
    tables = {
        **_generate_sales_tables(rng),
        **_generate_shared_sales_tables(rng),
        **_generate_address_tables(rng),
        **_generate_access_tables(rng),
        "model_columns": _generate_model_columns(rng),
        "erasure_requests": [
            (request_id, account_id, EDGE_CASE_TIMESTAMPS[0])
            for request_id, account_id in enumerate(
                [1, 1, None, 7, 12, 48, 999, *range(100, 150)]
            )
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(output_dir, schema_dir, table_name, rows)


def write_rows(
    output_dir: Path, schema_dir: Path, table_name: str, rows: list[tuple]
) -> None:
    schema = pq.read_schema(schema_dir / f"{table_name}.parquet").remove_metadata()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )


def _random_decimal(rng: random.Random, values: list[str | None]) -> Decimal | None:
    value = rng.choice(values)
    return value and Decimal(value)


def _key(rng: random.Random, limit: int) -> int | None:
    """Return a random key below ``limit``, skewed towards 1 and occasionally null or negative."""
    return rng.choice([None, -1, 1, 1, 1, *(rng.randrange(limit) for _ in range(15))])


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_customer() -> tuple:
        return (
            choice(EDGE_CASE_STRINGS[:5]),
            _key(rng, 7),
            _random_decimal(rng, EDGE_CASE_AMOUNTS),
            choice([None, "HOME", "home"]),
        )

    def make_order() -> tuple:
        status = choice([None, "F", "F", "O", "P", "f", "F "])
        return (
            _key(rng, 45),
            status,
            _random_decimal(rng, EDGE_CASE_AMOUNTS),
            choice(EDGE_CASE_DATES),
            choice([None, "1", "2"]),
        )

    def make_line_item() -> tuple:
        return (
            _key(rng, 160),
            choice([None, 1, 2, 3]),
            _random_decimal(rng, [None, "1", "2", "7.5", "-3"]),
            _random_decimal(rng, EDGE_CASE_AMOUNTS),
            _random_decimal(rng, EDGE_CASE_RATES),
            _random_decimal(rng, EDGE_CASE_RATES),
            choice([None, "R", "A", "N", "N", "r", ""]),
            choice(EDGE_CASE_DATES),
            choice([None, "", "none", "VAN", "RAIL"]),
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_TIMESTAMPS),
        )

    def make_changes(count: int, key_limit: int, make_state) -> list[tuple]:
        rows = []
        hot_key_states = [make_state() for _ in range(3)]
        for change_id in range(count):
            key = choice([1, rng.randrange(key_limit), rng.randrange(key_limit)])
            changed_at = choice(EDGE_CASE_TIMESTAMPS) + timedelta(
                hours=choice([0, 0, 1, 2, 5])
            )
            state = choice(hot_key_states) if key == 1 else make_state()
            rows.append(
                (
                    change_id,
                    choice("UUUUID"),
                    key,
                    *state,
                    changed_at,
                    choice(EDGE_CASE_TIMESTAMPS),
                )
            )
        return _with_duplicates(rng, rows)

    return {
        "src_region": [
            (0, "EAST"),
            (1, "WEST"),
            (1, "WEST"),
            (2, "east"),
            (3, None),
            (None, "NO"),
        ],
        "src_nation": [
            *[(0, "A", 0), (1, "B", 1), (2, "C", 2), (2, "D", 0)],
            *[(3, None, 3), (4, "E", 9), (5, "F", None), (None, "G", 0)],
        ],
        "src_customer": _with_duplicates(
            rng,
            [
                (_key(rng, 40), *make_customer(), choice(EDGE_CASE_TIMESTAMPS))
                for _ in range(45)
            ],
        ),
        "src_orders": _with_duplicates(
            rng,
            [
                (
                    _key(rng, 150),
                    *make_order(),
                    choice(EDGE_CASE_STRINGS),
                    choice(EDGE_CASE_TIMESTAMPS),
                )
                for _ in range(160)
            ],
        ),
        "src_lineitem": _with_duplicates(rng, [make_line_item() for _ in range(500)]),
        "customer_updates": make_changes(150, 50, make_customer),
        "order_updates": make_changes(90, 170, make_order),
    }


def _generate_shared_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    floats = [
        None,
        1.005,
        2.675,
        -0.125,
        0.1 + 0.2,
        17.0,
        1e10,
        1e300,
        float("nan"),
        float("inf"),
    ]
    timestamps = [None, *EDGE_CASE_TIMESTAMPS]

    def make_line_item() -> tuple:
        amounts = (choice(floats) for _ in range(3))
        return rng.randrange(45), 1, 1, 1, *amounts, 0.0, "N", "O", choice(timestamps)

    return {
        "region": [(0, "EAST"), (1, "WEST")],
        "nation": [(0, "A", 0), (1, "B", 1), (2, "C", 7)],
        "customer": [(key, "name", _key(rng, 4), 0.0, "HOME") for key in range(10)],
        "orders": [
            (key, _key(rng, 12), "F", 1.0, choice(timestamps), "1") for key in range(40)
        ],
        "lineitem": _with_duplicates(rng, [make_line_item() for _ in range(200)]),
    }


def _generate_address_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_phone() -> str | None:
        return choice([None, "", "***", "000-000", "1234", f"555-{rng.randrange(150)}"])

    def make_address() -> tuple:
        location = (
            choice(EDGE_CASE_STRINGS[:3]),
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_STRINGS),
            choice(["0042", None, ""]),
        )
        return (
            _key(rng, 45),
            *location,
            make_phone(),
            make_phone(),
            choice(EDGE_CASE_TIMESTAMPS[4:10]),
        )

    def make_csv_line() -> str:
        texts = [text or "" for text in EDGE_CASE_STRINGS[:-1]]
        fields = [
            str(rng.randrange(50)),
            "X",
            f"0{rng.randrange(99)}",
            choice(texts),
            choice(texts),
        ]
        fields += ["0042", choice(["-5", "12"]), ""]
        return ",".join(choice(['"{}"', "{}"]).format(field) for field in fields)

    account_ids = rng.sample(range(100, 200), 20)
    chained_addresses = [
        (
            account_id,
            "X",
            "1",
            "Aru",
            "Aru",
            "1",
            f"9-{i}",
            f"9-{i + 1}",
            EDGE_CASE_TIMESTAMPS[0],
        )
        for i, account_id in enumerate(account_ids)
    ]
    files = {
        1: [HEADER, *EDGE_CASE_CSV_LINES, *(make_csv_line() for _ in range(30))],
        2: [f"\ufeff{HEADER}", *(make_csv_line() for _ in range(30))],
        3: [HEADER],
        4: ["1,a,header,that,looks,1,like,data", make_csv_line()],
    }
    return {
        "src_address": _with_duplicates(
            rng, [make_address() for _ in range(120)] + chained_addresses
        ),
        "address_csv_lines": [
            (file_id, line_no, line)
            for file_id, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    }


def _generate_access_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    levels = ["SECURE_LEVEL_0", "SECURE_LEVEL_1", "secure_level_2"]
    # Unicode upper-casing maps the long s (U+017F) to S; role name normalization must not.
    lookalikes = ["\u017fecure_level_2", "SECURE_LEVEL_2 "]
    role_chain = [f"chain_{i}" for i in range(10)]
    roles = [
        *levels,
        *lookalikes,
        *(f"Team_{n}" for n in range(14)),
        "TEAM_1",
        role_chain[-1],
    ]
    users = [*(f"user_{n}" for n in range(12)), "USER_1", "team_2"]

    def make_validity_period() -> tuple:
        return choice(EDGE_CASE_TIMESTAMPS[:8]), choice(
            [None, None, choice(EDGE_CASE_TIMESTAMPS)]
        )

    grants = [
        *(
            (role, "ROLE", grantee, EDGE_CASE_TIMESTAMPS[0], None)
            for role, grantee in zip([levels[1], *role_chain], role_chain)
        ),
        *(
            (choice(roles), "ROLE", choice(roles[2:-1]), *make_validity_period())
            for _ in range(36)
        ),
        *(
            (choice(roles), "USER", choice(users), *make_validity_period())
            for _ in range(26)
        ),
        ("only_given_to_a_group", "GROUP", "team_3", EDGE_CASE_TIMESTAMPS[0], None),
    ]
    reads = [
        (
            choice([*users, "stranger"]),
            choice([*roles, None, "unknown"]),
            _key(rng, 50),
            choice(EDGE_CASE_TIMESTAMPS),
        )
        for _ in range(400)
    ]
    return {
        "role_grants": [
            (n, *grant) for n, grant in enumerate(_with_duplicates(rng, grants))
        ],
        "address_reads": [(n, *read) for n, read in enumerate(reads)],
    }


def _generate_model_columns(rng: random.Random) -> list[tuple]:
    choice = rng.choice

    def make_tag(name: str | None, value: str | None) -> tuple:
        return "tag", "masking_policy", name, value

    def make_setting() -> tuple | None:
        name = choice([LEVEL_1, LEVEL_1, LEVEL_2, None, LEVEL_1.upper()])
        value = choice([MASK_HASH, MASK_ANONYMOUS, None, "MASK_HASH"])
        other_settings = [
            None,
            ("idea", "masking_policy", name, value),
            ("tag", None, name, value),
        ]
        return choice([make_tag(name, value), make_tag(name, value), *other_settings])

    def make_upstream_ref() -> tuple | None:
        ref = (f"model_{rng.randrange(13)}", f"column_{rng.randrange(5)}")
        return choice(
            [ref, ref, ref, ref, None, (None, "column_0"), ("MODEL_1", "column_1")]
        )

    def make_nullable_list(make_item, lengths: list[int]) -> list | None:
        return choice(
            [None, *([make_item() for _ in range(length)] for length in lengths)]
        )

    generated_rows = [
        (
            f"model_{model}",
            f"column_{column}",
            choice([None, "string", "string", "String", "date"]),
            choice(EDGE_CASE_STRINGS),
            make_nullable_list(make_setting, [0, 0, 1, 3]),
            make_nullable_list(make_upstream_ref, [1, 1, 2]),
        )
        for model in range(12)
        for column in range(5)
    ]
    # These deliberately differ from the hard-coded tags, so tests pass only if the metadata is read.
    address_tags = {
        "country": [make_tag(LEVEL_2, MASK_HASH), None],
        "zip": None,
        "prefecture": [
            make_tag(LEVEL_1, MASK_ANONYMOUS),
            ("idea", "masking_policy", LEVEL_2, None),
        ],
        "city": [make_tag(LEVEL_1, MASK_HASH)],
        "tel": [("tag", "note", LEVEL_2, MASK_HASH)],
        "not_stored": [],
    }
    descriptions = [
        None,
        "",
        "it's `odd`\\",
        "${env:HOME}\n\U00020bb7",
        "plain",
        "dropped",
    ]
    return generated_rows + [
        ("mp_address", column, "string", description, tags, [])
        for (column, tags), description in zip(address_tags.items(), descriptions)
    ]

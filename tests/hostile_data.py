"""Generate a small adversarial dataset of edge cases. All data, including the malformed JSON, is synthetic.

Values are sampled from small pools, so nulls, duplicates, ties and key collisions are frequent.
"""

import json
import random
from datetime import date, datetime, timedelta
from hashlib import md5
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StructType,
)

from studymart.model.documents import DOCUMENT_SCHEMA
from studymart.model.tables import STAGING_TABLES, LOAD_TIMESTAMP, Link, Table
from studymart.sources.inputs import (
    HOLIDAYS,
    API_RESPONSES,
    SCHEMAS,
    SHARDS,
    staged_name,
)
from tests.support import write_parquet

_STRING_VALUES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a|b",
    "b",
    "é",
    "é",
    "病院",
    "😀",
    "￮",
    'say "x"\n',
    "INDUSTRY",
    "ALL",
]
_NCT_IDS = [f"NCT{number}" for number in range(14)]
_DATES = [
    "2020-01",
    "2020-01-31",
    "2020-03-01",
    "2020-03",
    "2020-12",
    "2021-06-15",
    "2023-02",
    "2019-11",
    "2024-02-29",
]
_BAD_DATES = [
    "",
    "2019",
    "2022-13",
    "2023-02-30",
    " 2020-01",
    "2020-01\n",
    "0000-01",
    "２０２０-０１",
    "2020-1",
]
_AGES = [
    "18 Years",
    "72 Months",
    "-1 month",
    "65",
    "+70 YEARS",
    " 900  days x",
    "5 Hours",
    "105 Week",
    "17 Decades",
]
_BAD_AGES = ["", "N/A", "1.5 Years", "18Years", "99999999999 Years", "Years 3"]
_STATUSES = [
    *["RECRUITING"] * 2,
    "COMPLETED",
    "TERMINATED",
    "WITHDRAWN",
    "ACTIVE_NOT_RECRUITING",
    "Recruiting",
    "",
]
_STUDY_TYPES = ["INTERVENTIONAL", "Other", ""]
_LATITUDES = [0.0, 0.05, -0.05, 0.1, 0.4, 89.99, 89.93, 91.0, -1.0]
_LONGITUDES = [0.0, 0.03, 179.98, -179.98, 180.0, -180.0, 181.0]
_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 8, 1, 5),
    datetime(2025, 8, 31, 23, 59, 59, 999999),
    datetime(2025, 9, 1),
    datetime(2025, 9, 1, 14, 0, 0, 1),
    datetime(2025, 10, 7),
]
_REQUIRED_COLUMNS = {
    "nct_id",
    "sponsor_name",
    "condition_name",
    "intervention_name",
    "is_lead",
    "is_collaborator",
}


def write_empty_dataset(folder: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", [], schema)
    return str(folder)


def write_adversarial_dataset(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = {
        API_RESPONSES: _generate_responses(rng),
        SHARDS: _add_duplicates(rng, _generate_shard_rows(rng)),
        HOLIDAYS: [
            {"holiday_date": day}
            for day in (date(1979, 12, 31), date(2011, 12, 30), date(2011, 12, 30))
        ],
        **{
            staged_name(table): _add_duplicates(rng, _generate_staging_rows(rng, table))
            for table in STAGING_TABLES
        },
    }
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def _get_value_pool(field_name: str, data_type: DataType) -> list:
    field_name = field_name.lower().replace("_", "")
    if isinstance(data_type, BooleanType):
        return [True, False]
    if isinstance(data_type, DoubleType):
        return _LATITUDES if field_name.startswith("lat") else _LONGITUDES
    if isinstance(data_type, IntegralType):
        return [-1, 0, 1, 17, 18, 64, 65, 99, 100, 999, 1000, 2_000_000_000]
    if field_name.endswith("date"):
        return _DATES * 3 + _BAD_DATES
    if field_name.endswith("mumage"):
        return _AGES + _BAD_AGES
    pools_by_field = {
        "nctid": [*_NCT_IDS, "", " ", "nct1"],
        "overallstatus": _STATUSES,
        "studytype": _STUDY_TYPES,
    }
    return pools_by_field.get(field_name, _STRING_VALUES)


def _generate_value(rng: random.Random, field_name: str, data_type: DataType):
    if field_name not in _REQUIRED_COLUMNS and rng.random() < 0.12:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _generate_value(rng, field.name, field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            _generate_value(rng, field_name, data_type.elementType)
            for _ in range(rng.randrange(5))
        ]
    return rng.choice(_get_value_pool(field_name, data_type))


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _key(rng: random.Random) -> str:
    return md5(rng.choice(_NCT_IDS).encode()).hexdigest()[:16]


def _generate_staging_rows(rng: random.Random, table: Table) -> list[dict]:
    """Generate staging rows. A key's values may differ between loads, and links may have orphaned foreign keys."""
    rows_by_key = {}
    for _ in range(220 if isinstance(table, Link) else 36):
        row = {
            field.name: (
                _key(rng)
                if field.name.endswith("_key")
                else _generate_value(rng, field.name, field.dataType)
            )
            for field in table.schema[:-1]
        }
        if isinstance(table, Link):
            row[table.key] = f"{rng.randrange(160):x}"
        row[LOAD_TIMESTAMP] = rng.choice(_TIMESTAMPS)
        rows_by_key[row[table.key], row[LOAD_TIMESTAMP]] = row
    return list(rows_by_key.values())


def _generate_shard_rows(rng: random.Random) -> list[dict]:
    documents = [_generate_value(rng, "document", DOCUMENT_SCHEMA) for _ in range(40)]
    return [
        {
            "ingest_date": date(2025, 10, day),
            "page_no": page_no,
            "row_in_page": row_in_page,
            "studies": (
                None
                if rng.random() < 0.05 or day == 3
                else {"protocolSection": rng.choice(documents)}
            ),
            "next_page_token": rng.choice([None, "t"]),
        }
        for day in (2, 3, 5, 6, 7)
        for page_no in (-1, 1, 2, 3, 10)
        for row_in_page in range(rng.randrange(1, 6))
    ]


def _generate_study_payload(rng: random.Random):
    section = _generate_value(rng, "document", DOCUMENT_SCHEMA)
    section_json = json.dumps(section)
    if rng.random() < 0.1:
        return rng.choice([None, {}, 7, [], json.dumps({"protocolSection": section})])
    if rng.random() < 0.35:
        encoded_variants = [
            section_json,
            section_json,
            section_json[:-1],
            section_json + "}",
            json.dumps(section_json),
        ]
        section = rng.choice(
            [*encoded_variants, "", " ", "null", "[1]", "7", 7, [], {}]
        )
    return {"protocolSection": section, "hasResults": rng.choice([True, 1.5, [[0]]])}


def _generate_responses(rng: random.Random) -> list[dict]:
    bodies = []
    for _ in range(24):
        studies = [_generate_study_payload(rng) for _ in range(rng.randrange(7))]
        page = {"studies": studies, "nextPageToken": rng.choice([None, "", "t"])}
        page_json = json.dumps(
            page, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        bodies.append(page_json.replace('"count": 100,', '"count": 100.0,'))
    malformed_bodies = [
        None,
        "",
        "[]",
        "null",
        '{"studies": null}',
        '{"studies": {}}',
        '{"studies": "[]"}',
        '{"Studies": []}',
    ]
    malformed_bodies += [
        bodies[0][:-1],
        bodies[1] + " x",
        f"[{bodies[2]}]",
        json.dumps(bodies[3]),
        f"{bodies[4]},{bodies[4]}",
    ]
    return [
        {
            "fetch_id": fetch_id,
            "ingest_date": date(2025, 10, rng.choice([7, 8])),
            "page_no": rng.choice([*range(1, 13), 70_000, 200_000]),
            "fetched_at": datetime(2025, 3, 9, 2)
            + timedelta(microseconds=rng.choice([0, 1, 59_999_999, 60_000_000])),
            "http_status": rng.choice([200, 200, 200, 200, 500]),
            "page_token": rng.choice([None, "", "t"]),
            "body": rng.choice(bodies * 2 + malformed_bodies),
        }
        for fetch_id in rng.sample(range(-5, 500), 80)
    ]

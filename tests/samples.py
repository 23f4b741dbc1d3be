"""Test input tables. All names, IDs and corrupted values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hirelake.entities import (
    COLLEGES,
    COMPANIES,
    ENTITIES,
    FACETS,
    OFFER_STATUSES,
    OFFERS,
    STUDENTS,
)

SCHEMAS = {
    **{entity.raw_table: to_arrow_schema(entity.raw_schema) for entity in ENTITIES},
    "landing_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "delivery_notes": pa.schema(
        {
            "note_id": pa.int64(),
            "file_name": pa.string(),
            "expected_rows": pa.int64(),
            "sent_at": pa.timestamp("us"),
        }
    ),
    "explorer_selections": pa.schema(
        {"selection_id": pa.int64(), **dict.fromkeys(FACETS, pa.list_(pa.string()))}
    ),
}

# One valid record per entity, in CSV field order. The offer references the other three.
_DEFAULT_UPDATED_AT = "2025-01-01 09:00:00"
_VALID_RECORDS = {
    STUDENTS: (
        "S1",
        "Arvo",
        "Quell",
        "F",
        "2003-04-05",
        "K1",
        "BEng",
        "Civil",
        2026,
        7.5,
        "Norby",
        "NB",
        "Velm",
        "VIP",
        _DEFAULT_UPDATED_AT,
    ),
    COLLEGES: (
        "K1",
        "Norby Tech",
        "Norby",
        "NB",
        "Velm",
        "Public",
        "Tier-1",
        "Engineering",
        "1961-08-01",
        "ACTIVE",
    ),
    COMPANIES: (
        "E1",
        "Brixa",
        "Software",
        "Velm",
        "Large",
        "Ostwick",
        "OW",
        "ACTIVE",
        "2019-02-03",
        _DEFAULT_UPDATED_AT,
    ),
    OFFERS: (
        "J1",
        1,
        "2025-01-10",
        "2025-07-01",
        "S1",
        "E1",
        "K1",
        "Analyst",
        "FTE",
        12.5,
        0.0,
        "Ostwick",
        "ON_CAMPUS",
        "OFFERED",
        0,
        _DEFAULT_UPDATED_AT,
    ),
}


def make_record(entity, **overrides):
    """Return a valid record for the entity with the given field overrides."""
    return {
        **dict(zip(entity.fields.names, _VALID_RECORDS[entity], strict=True)),
        **overrides,
    }


def loaded(entity, load_ts, *records):
    """Add lineage columns to the records as if they were loaded from one file at `load_ts`."""
    batch_id = f"batch_{load_ts:%Y%m%d%H%M%S}"
    lineage = {
        "load_ts": load_ts,
        "file_name": f"{entity.folder}/{batch_id}/made_up.csv",
    }
    return [
        {**record, **lineage, "row_number": n, "batch_id": batch_id}
        for n, record in enumerate(records, start=1)
    ]


def format_csv_line(record):
    fields = ("" if value is None else str(value) for value in record.values())
    return ",".join(
        '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
        for field in fields
    )


def write_landing_file(folder, entity, batch_id, *rows, name="made_up.csv"):
    """Write a CSV file with a header to the landing zone. Each row is a record or a raw CSV line."""
    path = folder / entity.folder / batch_id / name
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        ",".join(entity.fields.names),
        *(row if isinstance(row, str) else format_csv_line(row) for row in rows),
    ]
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def make_tables(**rows_by_table):
    """Build all input tables, leaving a table empty if no rows are given for it."""
    return {
        name: pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        for name, schema in SCHEMAS.items()
    }


def read_tables(folder):
    return {
        name: pq.read_table(folder / f"{name}.parquet", columns=schema.names).cast(
            schema
        )
        for name, schema in SCHEMAS.items()
    }


def write_tables(folder, tables):
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


# Loads every two weeks, plus a second load on one day, loads exactly at a cutoff and one in a daylight saving gap.
_LOAD_TIMESTAMPS = sorted(
    [
        *(
            datetime(2024, 7, 3, 4, 5, 6, 120000) + timedelta(weeks=2 * step)
            for step in range(50)
        ),
        datetime(2024, 9, 11, 18),
        datetime(2025, 1, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 10, 1),
    ]
)
_EDGE_CASE_DATES = (
    None,
    "",
    "soon",
    "2025-02-30",
    "2025-7-1",
    " 2025-03-09 ",
    "2019-12-31",
    "2030-01-01",
    "9999-12-31",
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "never",
    "2025-03-09 02:30:00",
    "2025-01-01 25:00:00",
    "2025-01-01T10:00:00",
    _DEFAULT_UPDATED_AT,
)
_EDGE_CASE_FLOATS = (
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.004,
    0.005,
    6.999,
    9.285,
    10.004,
    10.005,
    9999.995,
    1e12,
)
_EDGE_CASE_INTEGERS = (None, -1, 2, 26, 2**40)

# Low cardinality forces duplicate keys, ties and reverted changes. Company E1 gets dozens of versions.
_TYPICAL_VALUES = {
    "student_id": [f"S{n}" for n in range(1, 40)],
    "college_id": ["K1", "K2", "K3", "K4"],
    "company_id": ["E1"] * 12 + [f"E{n}" for n in range(2, 12)],
    "offer_id": ["J1"] * 30 + [f"J{n}" for n in range(2, 150)],
    "offer_line_id": [1, 1, 2],
    "first_name": ["Arvo", "Žofie", 'Bo "Bee", jr'],
    "program": ["BEng", "MSc"],
    "branch": ["Civil", "Data"],
    "cgpa": [5.2, 7.0, 7.4, 8.0, 9.5, 10.0],
    "college_name": ["Norby Tech", "Ostwick School"],
    "tier": ["Tier-1", "Tier-2"],
    "company_name": ["Brixa", "Kolm, Sons & Daughters", "Ærø Works"],
    "industry": ["Software", "Banking", "Retail"],
    "status": ["ACTIVE", "ACTIVE", "INACTIVE"],
    "offer_level": ["FTE", "INTERN"],
    "ctc_lpa": [3.01, 3.02, 12.5, 12.55, 47.0],
    "monthly_stipend": [0.0, 25000.0, 33333.33],
    "job_city": ["Ostwick", "Norby", "Émberg", "Zell", "Aal", "Brook", "Crest", "Dune"],
    "offer_status": list(OFFER_STATUSES),
    "is_joined": [0, 0, 1],
}


def _pick_edge_case_value(rng, column, valid_value):
    if column == "updated_at":
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    if column.endswith(("date", "dob", "since")):
        return rng.choice(_EDGE_CASE_DATES)
    if isinstance(valid_value, str):
        return rng.choice(
            [
                None,
                "",
                "  ",
                f"  {valid_value} ",
                valid_value.lower(),
                f"{valid_value}\t",
                f"\u00a0{valid_value}",
            ]
        )
    return rng.choice(
        _EDGE_CASE_FLOATS if isinstance(valid_value, float) else _EDGE_CASE_INTEGERS
    )


def _make_edge_case_record(rng, entity, base_ts):
    record = make_record(
        entity,
        **{
            name: rng.choice(_TYPICAL_VALUES[name])
            for name in entity.fields.names
            if name in _TYPICAL_VALUES
        },
    )
    if "updated_at" in record:
        record["updated_at"] = (
            f"{base_ts - timedelta(days=rng.choice([0, 0, 1, 14, 90])):%Y-%m-%d} 08:00:00"
        )
    if entity is OFFERS:
        base_date = date(2024, 6, 1) + timedelta(days=rng.randrange(760))
        record["offer_date"] = str(
            rng.choice([base_date, rng.choice(_LOAD_TIMESTAMPS).date()])
        )
        record["expected_join_date"] = str(
            base_date + timedelta(days=rng.randrange(-10, 200))
        )
    if entity is COMPANIES and record["company_id"] == "E1":
        return record
    return record | {
        name: _pick_edge_case_value(rng, name, value)
        for name, value in record.items()
        if rng.random() < 0.06
    }


def _make_edge_case_files(rng):
    invalid_lines = [
        '"never closed,1',
        '"closed" early,1',
        "",
        "   ",
        "only,three,fields",
        ",,,",
        ' "a ""b"" " ,NULL,"null"',
    ]
    files = {
        "offers/batch_9/header only.csv": ["offer_id"],
        "notes/batch_9/readme.csv": ["not", "loaded"],
    }
    for entity in ENTITIES:
        lines = [
            format_csv_line(_make_edge_case_record(rng, entity, datetime(2026, 7, 20)))
            for _ in range(25)
        ]
        lines += [*invalid_lines, lines[0], lines[1] + ",one,more"]
        rng.shuffle(lines)
        files[f"{entity.folder}/bätch 50%+1/_part=1.csv"] = [
            "  ",
            ",".join(entity.fields.names),
            *lines,
        ]
    return files


def _make_edge_case_tables():
    """Build small tables with many nulls, padded strings, ties, duplicates, late-arriving dimensions and invalid values."""
    rng, rows_by_table = random.Random(7), {}
    for entity, rows_per_load in (
        (STUDENTS, 3),
        (COLLEGES, 1),
        (COMPANIES, 3),
        (OFFERS, 14),
    ):
        raw_rows = [
            row
            for load_ts in _LOAD_TIMESTAMPS
            for row in loaded(
                entity,
                load_ts,
                *(
                    _make_edge_case_record(rng, entity, load_ts)
                    for _ in range(rows_per_load)
                ),
            )
        ]
        rows_by_table[entity.raw_table] = rng.sample(
            raw_rows, len(raw_rows) - 5
        ) + rng.sample(raw_rows, len(raw_rows) // 10)

    files = _make_edge_case_files(rng)
    rows_by_table["landing_lines"] = [
        {"file_name": name, "line_no": 3 * index + 1, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ][::-1]
    expected_files = [
        *((name, 0) for name in files),
        ("students/batch_9/lost.csv", 4),
        ("offers/batch_9/vague.csv", None),
    ]
    rows_by_table["delivery_notes"] = [
        {"note_id": -index, "file_name": name, "expected_rows": expected_rows}
        for index, (name, expected_rows) in enumerate(expected_files, start=1)
    ]
    rows_by_table["explorer_selections"] = [
        {"selection_id": -1},
        {"selection_id": -2, "industry": [None], "program": []},
        {
            "selection_id": -3,
            "job_city": ["Zell", "Zell", None, ""],
            "offer_status": ["JOINED", "offered"],
        },
        {"selection_id": -4, "company_name": ["Brixa"], "college_tier": ["Tier-9"]},
    ]
    return make_tables(**rows_by_table)


def with_edge_case_rows(tables):
    edge_case_tables = _make_edge_case_tables()
    return {
        name: pa.concat_tables([table, edge_case_tables[name]])
        for name, table in tables.items()
    }

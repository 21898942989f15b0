"""Builders for small test inputs. All records, names and corrupted values are synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from spokewatch.schema import EXPORT_COLUMNS, RECORD_TYPES, REPORTING_NAMES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_RECORD_ARROW_TYPES = {
    name: _ARROW_TYPES[dtype] for name, dtype in RECORD_TYPES.items()
}
_RECORD_ARROW_TYPES["bike_cost"] = pa.decimal128(12, 2)
_TEXT_FILTERS = ("divisions", "bike_types", "statuses", "seasons", "times_of_day")

SCHEMAS = {
    "thefts": {
        REPORTING_NAMES.get(col, col): dtype
        for col, dtype in _RECORD_ARROW_TYPES.items()
    },
    "staged_thefts": {"run_id": _LONG, "line_no": _LONG} | _RECORD_ARROW_TYPES,
    "export_rows": dict.fromkeys(EXPORT_COLUMNS, _TEXT),
    "export_files": {"file_id": _LONG, "csv_text": _TEXT},
    "topic_messages": {
        "partition_id": _LONG,
        "msg_offset": _LONG,
        "sent_at": _TIME,
        "payload": _TEXT,
    },
    "group_commits": {
        "commit_id": _LONG,
        "group_name": _TEXT,
        "partition_id": _LONG,
        "next_offset": _LONG,
    },
    "dashboard_requests": {"request_id": _LONG, "occ_years": pa.list_(pa.int32())}
    | dict.fromkeys(_TEXT_FILTERS, pa.list_(_TEXT)),
    "make_aliases": {"rule_id": _LONG, "spelling": _TEXT, "maps_to": _TEXT},
}

# The night daylight saving time starts in the test session's time zone.
BASE_SENT_AT = datetime(2025, 3, 9, 1, 50)


def table(name, records):
    """Build an Arrow table from dicts, using the schema of input table ``name``."""
    return pa.Table.from_pylist(list(records), pa.schema(SCHEMAS[name]))


def create_input_df(spark, name, records):
    """Create a DataFrame from dicts, using the schema of input table ``name``."""
    data = table(name, records)
    return spark.createDataFrame(
        data, from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
    )


def thefts(spark, records):
    """Create a DataFrame from dicts, using the reporting table schema."""
    return create_input_df(spark, "thefts", records)


def write_data_dir(data_dir, tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_theft(**values):
    """Build a reporting table row, overriding the defaults with ``values``."""
    cost = values.get("bike_cost")
    defaults = {
        "occ_date": datetime(2020, 7, 1),
        "division": "DV01",
        "status": "STOLEN",
        "latitude": 41.3,
        "longitude": -52.3,
    }
    return (
        defaults | values | {"bike_cost": None if cost is None else Decimal(str(cost))}
    )


def staged(run_id, line_no, **values):
    """Build a :func:`make_theft` row in the staging table schema."""
    column_map = {reporting: cleaned for cleaned, reporting in REPORTING_NAMES.items()}
    record = {
        column_map.get(name, name): value
        for name, value in make_theft(**values).items()
    }
    return {"run_id": run_id, "line_no": line_no} | record


def raw(**values):
    """Build a raw record, overriding the valid defaults with ``values``."""
    defaults = {
        "_id": "1",
        "occ_date": "2020-07-01",
        "lat_wgs84": "41.3",
        "long_wgs84": "-52.3",
    }
    return defaults | values


def make_message(offset, payload, seconds=0, partition=0):
    """Build a topic row sent ``seconds`` after ``BASE_SENT_AT``, JSON-encoding dict payloads."""
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "sent_at": BASE_SENT_AT + timedelta(seconds=seconds),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_edge_case_tables(seed=7):
    """Build small versions of all inputs with nulls, duplicates, ties, edge values and hot keys."""
    rng = random.Random(seed)
    existing = [_make_edge_case_theft(rng) for _ in range(900)]
    existing += [
        make_theft(
            _id=3, bike_type="ROAD", bike_cost=500, premises="", occ_month="SEPT"
        )
    ] * 450
    updates = [
        rng.choice([_make_edge_case_theft(rng), rng.choice(existing)])
        for _ in range(200)
    ]
    records = [_make_edge_case_raw_record(rng) for _ in range(300)]
    records += [raw(_id="3")] * 150
    bike_makes = [
        "GI",
        "trek ",
        "ALPHA",
        "ALPHAS",
        "BETA",
        "LOOP",
        "",
        None,
        *map(str, range(4)),
    ]
    return {
        "thefts": existing,
        "staged_thefts": [
            *(
                staged(rng.choice([1, 2, 2, 7]), n, **row)
                for n, row in enumerate(updates)
            ),
            staged(5, 0, _id=None),
        ],
        "export_rows": records,
        "export_files": _make_edge_case_files(rng, records),
        "topic_messages": _make_edge_case_messages(rng, records),
        "group_commits": [
            dict(zip(SCHEMAS["group_commits"], commit))
            for commit in [
                (1, "cleaner-main", 0, 900),
                (2, "cleaner-main", 0, 300),
                (3, "cleaner-main", 1, 10**9),
                (4, "Cleaner-Main", 2, 500),
                (5, "cleaner-main", 9, 5),
            ]
        ],
        "dashboard_requests": [_make_edge_case_request(rng, n) for n in range(60)],
        "make_aliases": [
            {
                "rule_id": n,
                "spelling": rng.choice(bike_makes),
                "maps_to": rng.choice(bike_makes),
            }
            for n in range(25)
        ],
    }


def _make_edge_case_theft(rng):
    pick = rng.choice
    occ_date = datetime(
        pick([2013, 2014, 2021, 2023, 2024, 2024, 2025]), pick([1, 3, 3, 12]), 1
    )
    occ_date += timedelta(days=rng.randrange(31), hours=pick([0, 0, 2, 23]))
    grid_point = (41.3 + rng.randrange(9) * 0.0011, -52.3 - rng.randrange(9) * 0.0013)
    outliers = [
        (0.0, 0.0),
        (0.0, 5.0),
        (413.0, -52.0),
        (-52.3, 41.3),
        (90.0, 180.0),
        (-0.001, -180.0),
    ]
    latitude, longitude = pick([(41.3, -52.3), grid_point, grid_point, pick(outliers)])
    return make_theft(
        _id=pick([None, 3, rng.randrange(200), rng.randrange(200)]),
        event_unique_id=pick([None, "", "EV-1", *[f"EV-{rng.randrange(400)}"] * 3]),
        primary_offence=pick([None, "", "BREAK-IN"]),
        occ_date=occ_date,
        occ_year=pick([None, 1999, *[occ_date.year] * 4]),
        occ_month=pick(
            [None, "", "SEPT", " july ", "October", occ_date.strftime("%B").upper()]
        ),
        occ_dow=pick([None, "", "NAN", " Monday", occ_date.strftime("%A").upper()]),
        occ_day=pick([None, 32, occ_date.day]),
        occ_doy=pick([None, 0, occ_date.timetuple().tm_yday]),
        occ_hour=pick([None, -1, 24, 99, 0, 5, 6, 11, 12, 16, 17, 18, 20, 21, 22]),
        report_date=pick(
            [None, occ_date + timedelta(hours=pick([-30, -1, 0, 1, 25, 200, 9000]))]
        ),
        report_year=pick([None, occ_date.year]),
        report_month=pick([None, "", "march"]),
        report_dow=pick([None, "", "FRIDAY"]),
        report_hour=pick([None, 0, 23, 24]),
        division=pick([None, "", "DV01", "DV01", "dv01", "DV03", "Öst"]),
        location_type=pick([None, "", "LANE", "LANE", "LANE"]),
        premises=pick([None, "", "HOUSE", "house", f"P{rng.randrange(25)}"]),
        bike_make=pick(
            [
                None,
                "",
                " ",
                "?",
                "OT",
                "UK",
                "UNKNOWN",
                "gi",
                " Trek Bicycle",
                "ALPHA",
                "ALPHA",
            ]
            + [
                "ALPHAS",
                "ALPHÉ",
                "ALHPA",
                "ALPH",
                "AL🚲HAS",
                "BETA",
                "LOOP",
                "1",
                "2:3",
            ]
        ),
        bike_model=pick([None, "", "X", "X", "X", ' 29", "fast"\\\r\nné\r🚲\n', "\\N"]),
        bike_type=pick([None, "", "ROAD", "ROAD", "HYBRID", "BMX"]),
        bike_speed=pick([None, 1, 21]),
        bike_colour=pick([None, "", "RED", "RED", "RED", f"C{rng.randrange(20)}"]),
        bike_cost=pick(
            [None, 0, -5, 0.01, 250, 250.01, 1000, 1000.01, 2000, 9999999999.99]
            + [rng.randrange(90000) / 100] * 6
        ),
        status=pick([None, "", "recovered", "RECOVERED", "STOLEN", "STOLEN", "STOLEN"]),
        latitude=latitude,
        longitude=longitude,
    )


def _make_edge_case_raw_record(rng):
    pick = rng.choice
    dates = ["2024-03-10T02:30:00", "2020-02-29", "13/2/2020", "1/2/2020 12:05:09 am"]
    dates += ["2021/12/31 23:59:59", "02/03/2020", "12/31/2019 12:00:00 PM"]
    bad_dates = [
        None,
        "",
        " ",
        "2017",
        "Feb 2015",
        "2019-02-30",
        "13/2/2020 1:00:00 PM",
    ]
    numbers = ["7", "+7", "7.0", "7.", ".7e1", "7.5", "1e3", "1250.125", "3e10", "-1"]
    bad_numbers = [None, "", "5d", "nan", "inf", "1e999", "0x1A", "1,200", "$4", "."]
    geometries = [
        '{"type": "Point", "coordinates": [-52.3, 41.3]}',
        '{"coordinates": [[41.3, -52.3, 8], [0, 0]], "type": "MultiPoint"}',
        '{"type": "Point", "coordinates": [-5.2e1, 41]}',
        '{"type": "Point", "coordinates": ["1", "2"]}',
        '{"type": "Point", "coordinates": "[1,2]"}',
        '{"type": "Point", "coordinates": [[1, 2]]}',
        '{"type": "Point", "coordinates": [1, 2]} x',
        '{"type": "LineString", "coordinates": [[1, 2]]}',
        '{"type": "Point", "coordinates": [1, 2]',
        "",
        None,
    ]

    def pad(value):
        return value and pick(["", "", " ", "\t", "\xa0"]) + value + pick(
            ["", "", "\n", "\x85"]
        )

    values = {
        "_id": pick([None, "x", "3", "3", "3.0", *[str(rng.randrange(120))] * 5]),
        "occ_date": pick(dates * 4 + bad_dates),
        "occ_year": pick(["2020", "2021.0", ""]),
        "occ_month": pick([None, "", "July", "december", "Sept"]),
        "occ_day": pick(["1", "1", "32"]),
        "occ_doy": pick(["183", "182", "336", ""]),
        "occ_hour": pick(numbers + bad_numbers),
        "report_date": pick(dates + bad_dates),
        "division": pick([None, "", "dv01", "DV03"]),
        "bike_model": pick([None, "", "straße", 'a, "b"\r\n\n\\', '29"']),
        "bike_cost": pick(numbers + bad_numbers),
        "status": pick([None, "", "stolen", "STOLEN", "Recovered"]),
        "lat_wgs84": pick(["41.3"] * 8 + ["0", pick(bad_numbers)]),
        "long_wgs84": pick(["-52.3"] * 8 + ["0", pick(bad_numbers)]),
    }
    return {name: pad(value) for name, value in values.items()} | {
        "geometry": pick(geometries)
    }


def _randomize_header_format(rng, name):
    return rng.choice(
        [name, name.upper(), " " + name[0] + name[1:].replace("_", " ").title()]
    )


def _make_edge_case_files(rng, records):
    texts = [
        "",
        "\n\r\n",
        "_id,occ_date",
        '\n_ID,x,_id,x, _Id\n1,2,3,4,5,6\n""\n \n,\n7',
    ]
    for num_rows in (1, 30, 40, 600):
        columns = rng.sample(EXPORT_COLUMNS, 30 - (num_rows == 30) * 4) + ["Ward Code"]
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if num_rows == 40 else csv.QUOTE_MINIMAL
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow([_randomize_header_format(rng, name) for name in columns])
        for record in rng.choices(records, k=num_rows):
            fields = [record.get(name) or "" for name in columns] + ["surplus"]
            writer.writerow(
                fields[: len(columns) + rng.choice([0, 0, 0, 1, -3, -len(columns)])]
            )
        texts.append(buffer.getvalue())
    texts += [texts[-2], texts[-2].rstrip("\r\n"), ""]
    return [
        {"file_id": 50 - index, "csv_text": text} for index, text in enumerate(texts)
    ]


def _make_edge_case_messages(rng, records):
    valid = json.dumps(raw(_id="5", status="stolen"))
    payloads = [
        json.dumps(
            {
                _randomize_header_format(rng, name): value
                for name, value in record.items()
            }
        )
        for record in records
    ]
    payloads += rng.choices(payloads, k=100) + [valid] * 60
    payloads += [
        None,
        "",
        "ping",
        "null",
        "[]",
        "{}",
        '"text"',
        f"[{valid}]",
        valid[:-1],
    ]
    payloads += [
        f"{valid} x",
        f"{valid},{valid}",
        valid.replace('"', "'"),
        f" {valid}\n",
    ]
    payloads += [
        valid[:-1] + ', "STATUS": "recovered", "status": null, "Status ": "found"}',
        valid[:-1]
        + ', "bike_cost": 1500.5, "bike_make": true, "bike_model": [1,{"a":"b"}]}',
    ]
    rng.shuffle(payloads)
    messages, elapsed = [], 0
    for index, payload in enumerate(payloads):
        elapsed += rng.choice([0, 0, 0, 1, 15, 30, 30, 30.000001, 200])
        lag = rng.choice([0] * 9 + [30, 86400])
        messages.append(
            make_message(2 * index, payload, elapsed - lag, rng.choice([0, 0, 1, 2]))
        )
    return messages


def _make_edge_case_request(rng, request_id):
    options = {
        "occ_years": [2024, 2023, 2014, 1800],
        "divisions": ["DV01", "dv01", "", "DV99"],
        "bike_types": ["ROAD", "BMX", ""],
        "statuses": ["STOLEN", "RECOVERED"],
        "seasons": ["Unknown", "Summer", "Fall", "fall"],
        "times_of_day": ["Night", "Evening"],
    }
    filters = {
        name: rng.choice(
            [None, [], rng.choices([*values, None], k=rng.randrange(1, 5))]
        )
        for name, values in options.items()
    }
    return {"request_id": request_id} | filters

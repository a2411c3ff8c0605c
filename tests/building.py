"""Builders for small test input tables. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislecast.schemas import CALENDAR_FIELDS, CONVERSION_FIELDS, ZONE_FIELDS
from aislecast.sources.tables import TABLE_SCHEMAS, table_path

ZONES = [
    *["TV"] * 6,
    *[None, "Audio", "Exit Gate 2"] * 2,
    *[
        "",
        "None",
        "tv",
        " TV",
        'Aisle "7", left',
        "Café",
        "Cafe\u0301",
        "\uff5e",
        "\U0001f4fa",
    ],
]
GROUPS = ["G1", "G1", "G2", "007", "7", "", None]
STATUSES = [
    "Sold",
    "Sold",
    "Sold",
    "Active",
    "Active",
    "Returned",
    "sold",
    "Sold ",
    "",
    None,
]
HEADER = "serial,time,c2,c3,status,zone,c6,group,c8,c9,c10,brand,c12,department"


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from dicts, or from tuples in schema order."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_calendar_features(day: date) -> dict:
    """Return the calendar features of a date."""
    values = (day.year, day.month, (day.day + 6) // 7, day.day, day.weekday())
    return dict(zip(CALENDAR_FIELDS, values))


def read(
    read_id, serial, ts, status="Active", zone="TV", item_group="G1", received_at=None
):
    """Build a typed tag read row from ISO timestamps. ``received_at`` defaults to ``ts``."""
    timestamps = [datetime.fromisoformat(text) for text in (ts, received_at or ts)]
    return (
        read_id,
        serial,
        timestamps[0],
        status,
        zone,
        item_group,
        "B1",
        "D1",
        timestamps[1],
    )


def make_log_line(serial, time, status="Active", zone="TV", item_group="G1") -> str:
    """Format one record of a CSV log."""
    return f"{serial},{time},,,{status},{zone},,{item_group},,,,B1,,D1"


# The first log has a duplicate header, and both timestamp formats are covered.
SAMPLE_LOGS = {
    "first": [
        HEADER,
        make_log_line("A", "01/04/16 09:00"),
        make_log_line("B", "01/04/16 10:00:30"),
        HEADER,
        make_log_line("C", "01/05/16 11:00", "Sold", "Audio", "G2"),
        make_log_line("D", "01/04/16 12:00", zone="Audio"),
    ],
    "second": [
        HEADER,
        make_log_line("A", "01/06/16 18:00", "Sold", "Exit"),
        make_log_line("B", "01/07/16 08:15"),
        make_log_line("D", "01/05/16 12:00", item_group="G2"),
    ],
}


def write_logs(log_dir: Path, **logs: list[str]) -> list[str]:
    """Write each list of lines to a CSV file and return the paths."""
    log_dir.mkdir(exist_ok=True)
    for name, lines in logs.items():
        (log_dir / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return [str(log_dir / f"{name}.csv") for name in logs]


def make_snapshot(
    snapshot_id, serial, time, status, zone="TV", item_group="G1", group_id=3
) -> dict:
    """Build a nested snapshot record. A null zone, item group or status becomes a null struct."""
    payload = {
        "groupId": group_id,
        "serialNumber": serial,
        "zone": None if zone is None else {"value": {"name": zone}},
        "sGroup": None if item_group is None else {"value": item_group},
        "status": None if status is None else {"value": status},
    }
    utc_time = datetime.fromisoformat(time).replace(tzinfo=timezone.utc)
    return {"snapshot_id": snapshot_id, "time": utc_time, "value": payload}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all tables with ties, nulls, dirty strings, duplicates and a hot key (1/3 of rows)."""
    rng = random.Random(seed)
    return {
        "tag_reads": _make_reads(rng),
        "read_log_lines": _make_log_lines(rng),
        "tag_snapshots": _make_snapshots(rng),
        "snapshot_docs": _make_documents(),
        "conversion_history": _make_history(rng, 400, lambda: rng.randint(1, 8) / 8),
        "zone_history": _make_history(
            rng, 500, lambda: float(int(rng.expovariate(0.1)))
        ),
        "prediction_log": _make_predictions(rng),
        "encoded_points": _make_points(rng),
        "forecast_requests": _requests(),
        **_make_models(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    # Cover midnight, the last microsecond of a day and a time in the daylight saving gap.
    day = rng.choice(
        [date(2016, 3, 13), date(2016, 1, 1), date(2016, 1, 2), date(2016, 4, 1)]
    )
    if rng.random() < 0.7:
        day = date(2015, 12, 20) + timedelta(days=rng.randrange(110))
    time_of_day = rng.choice(["00:00", "02:30", "12:00", "12:00", "23:59:59.999999"])
    return datetime.fromisoformat(f"{day} {time_of_day}")


def _random_serial(rng: random.Random) -> str:
    return "busy" if rng.random() < 1 / 3 else rng.choice(["", *map(str, range(90))])


def _make_reads(rng: random.Random) -> list[dict]:
    reads = []
    for read_id in rng.sample(range(-50, 5000), 500):
        ts = _random_timestamp(rng)
        delay = timedelta(hours=rng.choice([0, 0, 0, 0, 0, 1, 2, 3, 900, -30]))
        reads.append(
            {
                "read_id": read_id,
                "serial": _random_serial(rng),
                "ts": datetime(2015, 1, 1) if rng.random() < 0.01 else ts,
                "status": rng.choice(STATUSES),
                "zone": rng.choice(ZONES),
                "item_group": rng.choice(GROUPS),
                "brand": rng.choice(["B1", "B2", None]),
                "department": rng.choice(["D1", "", None]),
                "received_at": ts + delay,
            }
        )
    reads += rng.choices(reads, k=40) + [reads[0]] * 150
    rng.shuffle(reads)
    return reads


def _make_log_lines(rng: random.Random) -> list[dict]:
    bad_times = [
        "02/30/16 10:00",
        "13/01/16 10:00",
        "1/4/16 24:00",
        "1/4/16 9:00:60",
        "1/4/16",
    ]
    bad_times += [
        "1/4/2016 9:00",
        " 1/4/16 9:00",
        "1/4/16 9:00 ",
        "1/4/16 9:\u0660\u0660",
        "",
    ]
    lines = [
        "",
        HEADER,
        "end of file",
        "a,1/4/16 9:00",
        *[make_log_line("x", t) for t in bad_times],
    ]
    for _ in range(300):
        ts = _random_timestamp(rng)
        unpadded_time = f"{ts.month}/{ts.day}/{ts:%y} {ts.hour}:{ts.minute}"
        time = rng.choice([unpadded_time, f"{ts:%m/%d/%y %H:%M:%S}"])
        values = [rng.choice(choices) or "" for choices in (STATUSES, ZONES, GROUPS)]
        lines.append(
            make_log_line(_random_serial(rng), time, *values)
            + rng.choice(["", ",", ",a,remark"])
        )
    rows = []
    for file_id, header in enumerate(
        [HEADER, "\ufeffTag,Seen", lines[-1], ""], start=-1
    ):
        file_lines = [
            header,
            *rng.sample(lines[:14] + rng.choices(lines, k=130) + [header] * 2, 146),
        ]
        rows += [
            {"file_id": file_id, "line_no": 3 * index + file_id + 2, "line": line}
            for index, line in enumerate(file_lines)
        ]
    rows.append({"file_id": 9, "line_no": 1, "line": HEADER})
    rng.shuffle(rows)
    return rows


def _make_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for snapshot_id in rng.sample(range(9000), 1500):
        serial = rng.choice(
            [_random_serial(rng), None, *[str(rng.randrange(600)) for _ in range(4)]]
        )
        values = [
            rng.choice(choices)
            for choices in (STATUSES, ZONES, GROUPS, [3] * 8 + [1, None])
        ]
        row = make_snapshot(snapshot_id, serial, str(_random_timestamp(rng)), *values)
        if rng.random() < 0.1:
            row["value"]["zone"] = rng.choice(
                [{"value": None}, {"value": {"name": None}}]
            )
        if rng.random() < 0.05:
            row[rng.choice(["time", "value"])] = None
        rows.append(row)
    return rows


def _make_documents() -> list[dict]:
    payload = make_snapshot(0, "A", "2016-01-01", "Sold", 'a "b"\n\\ é\U0001f4fa')[
        "value"
    ]
    valid = {"time": "2016-01-05T10:00:00.250Z", "value": payload}
    times = [
        "2016-03-13T02:30:00Z",
        "2016-01-01T00:30:00.123456+02:00",
        "2016-02-30T10:00:00Z",
    ]
    times += [
        "2016-01-05T10:00:00",
        "2016-01-05 10:00:00Z",
        "2016-01-05T24:00:00Z",
        1451988000,
    ]
    times += ["2016-01-05T10:00:00.1234567Z", "2016-01-05T10:00:00Z\n", None, ["x"]]
    overrides = [
        {"groupId": group_id} for group_id in ("3", 3.0, 2**31, -(2**31), True, None)
    ]
    overrides += [
        {"zone": zone} for zone in ("TV", {"value": "TV"}, {"value": {"name": 7}}, [])
    ]
    overrides += [
        {"serialNumber": 12},
        {"sGroup": {"Value": "G1"}},
        {"status": {"value": {}}},
    ]
    objects = [
        valid,
        valid,
        {},
        {"Time": valid["time"], "value": payload},
        {"time": valid["time"]},
    ]
    objects += [{**valid, "time": time} for time in times]
    objects += [
        {**valid, "value": bad_payload} for bad_payload in ({}, [], "text", None)
    ]
    objects += [
        {"value": {**payload, **override}, "time": valid["time"]}
        for override in overrides
    ]
    objects.append(
        {**valid, "a.b": 1, "a": {"b": 2.5, "": {"deep": [{"hidden": 1}]}}, "é": False}
    )
    text = json.dumps(valid)
    docs = [*map(json.dumps, objects), json.dumps(valid, indent=2), f" {text}\n"]
    docs += [
        None,
        "",
        "[]",
        "3",
        "null",
        text[:-1],
        text + "x",
        text + text,
        f"{text},{text}",
    ]
    docs += [f"{text}]", f"[{text}]", text.replace('"time"', "'time'")]
    return [{"doc_id": doc_id, "doc": doc} for doc_id, doc in enumerate(docs)]


def _make_history(rng: random.Random, n_rows: int, sample_label) -> list[dict]:
    return [
        {
            "feature_id": feature_id,
            "store_id": rng.choice([1, 1, 1, 2, 3]),
            **make_calendar_features(
                date(2014, 11, 20) + timedelta(days=rng.randrange(90))
            ),
            "zone": (
                rng.choice(ZONES) if rng.random() < 0.97 else f"Pop-up {feature_id}"
            ),
            "item_group": rng.choice(GROUPS),
            "label": (
                sample_label()
                if feature_id % 25
                else rng.choice([None, math.nan, math.inf])
            ),
        }
        for feature_id in rng.sample(range(5000), n_rows)
    ]


def _make_predictions(rng: random.Random) -> list[dict]:
    def sample_value() -> float | None:
        edge_cases = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -1.0,
            -2.5,
            4.0,
            4.0,
            12.0,
        ]
        return rng.choice(edge_cases) if rng.random() < 0.4 else rng.uniform(0, 30)

    return [
        {
            "prediction_id": prediction_id,
            "store_id": 1,
            **make_calendar_features(
                date(rng.choice([2012, 2013]), 2, 20)
                + timedelta(days=rng.randrange(15))
            ),
            "zone": rng.choice(ZONES),
            "actual": sample_value(),
            "predicted": sample_value(),
        }
        for prediction_id in rng.sample(range(5000), 400)
    ]


def _make_points(rng: random.Random) -> list[dict]:
    choices = [*range(70), None, -1, 999]
    position_lists = [
        None,
        [],
        [None],
        *[rng.choices(choices, k=rng.randrange(12)) for _ in range(60)],
    ]
    labels = [None, math.nan, math.inf, 0.0, 1.5, -1.0]
    return [
        {"point_id": point_id, "label": rng.choice(labels), "positions": positions}
        for point_id, positions in enumerate(position_lists)
    ]


def _requests() -> list[dict]:
    day_args = ["2016,2,x,29,,TV,G1", "2016,03,1,013,6,all,all,more", "2016,1,1,1,1,,"]
    day_args += [
        "2015,2,1,29,1,TV,G1",
        "2016,1,1,1,1,TV",
        "2016, 1,1,1,1,TV,G1",
        "0,1,1,1,1,TV,G1",
    ]
    day_args += [
        "02016,1,1,1,1,TV,G1",
        "2016,1,1,1,1,ALL, G1",
        "16,1,1,1,1,TV,7",
        "",
        None,
    ]
    range_args = [
        ["28/02/16", "1/3/16", "all", "G1"],
        ["28/02/16", "1/3/16", "all", "G1"],
        ["30/12/16", "02/01/17", "TV", "all", None],
        ["01/03/16", "20/03/16", "all", "all"],
        ["02/03/16", "01/03/16", "TV", "G1"],
        ["01/01/69", "01/01/69", "Nowhere", "007"],
        ["03/25/16", "03/26/16", "TV", "G1"],
        ["1/3/2016", "2/3/16", "TV", "G1"],
        ["1/3/16\n", "2/3/16", "TV", "G1"],
        ["1/3/16", "2/3/16", None, "G1"],
        ["1/3/16", "2/3/16", "TV"],
        [day_args[0], "extra"],
    ]
    arg_lists = [None, [], *[[day_arg] for day_arg in day_args], *range_args]
    return [
        {"request_id": request_id, "args": args}
        for request_id, args in enumerate(arg_lists)
    ]


def _make_models(rng: random.Random) -> dict[str, list[dict]]:
    values_by_field = {
        "year": [2014, 2015, 2016],
        "month": range(1, 13),
        "week_of_month": range(1, 6),
        "day_of_month": range(1, 32),
        "day_of_week": range(7),
        "zone": [
            None,
            "TV",
            "\U0001f4fa",
            "\uff5e",
            "",
            "Audio",
            "Café",
            "Closed",
            "all",
        ],
        "item_group": ["G2", "G1", None, "007", ""],
    }
    specs = [
        ("conversion", "plain", 0.125, 0.0, 1.0, CONVERSION_FIELDS),
        ("zone_z", "zscore", -0.25, 13.5, 4.0, ZONE_FIELDS),
        ("zone_log10", "log10", 1.0, 0.0, 1.0, ZONE_FIELDS),
    ]
    weights = []
    for model, *_, fields in specs:
        features = [
            (field, value) for field in fields for value in values_by_field[field]
        ]
        for position, (field, value) in enumerate(features):
            value_str = None if value is None else str(value)
            entry = {
                "model": model,
                "field": field,
                "value": value_str,
                "position": position,
            }
            weights.append({**entry, "weight": rng.randint(-64, 64) / 512})
    columns = ("model", "label_scale", "intercept", "label_mean", "label_std")
    return {
        "saved_models": [dict(zip(columns, spec)) for spec in specs],
        "saved_weights": weights,
    }

"""Small edge-case test tables: nulls, duplicates, ties, special characters and malformed documents.

All rows are synthetic, and the malformed ones are intentional.
"""

import base64
import json
import math
import random
from datetime import datetime, timedelta, timezone

from millrace.plans.consumption.schema import (
    CONSUMPTION_COLUMNS,
)

SECONDS_PER_DAY = 86_400
HEADER = ";".join(CONSUMPTION_COLUMNS)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a;b",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "it's",
    "\\",
    "\\\\",
    '\\"',
    "a;\\",
    "two\nlines",
    "cr\ronly",
    "cr\r\nlf",
    "#comment",
    "null",
    "é",
    "e\u0301",
    "\0nul\0",
    "\ufeffmark",
    "\t\u00a0\u0085\u2028",
    "\U0001f600" * 100,
    "x" * 101,
    "${env:HOME}",
]


def at(hours):
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def record(**overrides):
    """Build a consumption record as a list, defaulting unspecified columns to ``v``."""
    return [overrides.get(name, "v") for name in CONSUMPTION_COLUMNS]


def line(**overrides):
    """Build a consumption record as a raw semicolon-delimited line."""
    return ";".join(record(**overrides))


def build_message_body(*elements):
    """Build a message body containing the elements as a base64-encoded JSON array."""
    return encode_base64(json.dumps(elements).encode())


def encode_base64(data):
    return base64.b64encode(data).decode()


def export(*records):
    """Build a JSON export from (record id, timestamp, fields) tuples."""
    keys = ("datasetid", "recordid", "record_timestamp", "fields")
    return json.dumps([dict(zip(keys, ("set", *values))) for values in records])


def _build_consumption_rows():
    codes = [
        None,
        "",
        " ",
        "01",
        "1",
        "01 ",
        "0 1",
        "\u00a001",
        "02a",
        "02A",
        "03",
        "99",
    ]
    amounts = [
        "1,5",
        " 2 ",
        "-0.000001",
        "9" * 15,
        "9" * 16,
        "1.1234567",
        "secret",
        "1\n",
        "1e3",
    ]
    return [
        *(record(code_naf=code, conso="1", annee="2020", pdl="007") for code in codes),
        *(
            record(code_naf="01", operateur=t, libelle_region=t, filiere=t)
            for t in EDGE_CASE_STRINGS
        ),
        *(record(code_naf="03", conso=amount, annee=None) for amount in amounts),
        *[[None] * 15] * 2,
    ]


def _build_activity_rows():
    return [
        ("1", "01", "Farming"),
        ("1", "01", "Farming"),
        (None, "01", 'Crops; "arable"'),
        ("2", "02A", None),
        ("3", "03", ""),
        ("4", " 03", " padded "),
        ("5", "", "Empty code"),
        ("6", None, "No code"),
        ("7", "07", "Unused"),
    ]


def _build_consumption_line_rows():
    files = {
        "plain.csv": [
            HEADER,
            *[line(code_naf="01")] * 2,
            line(code_naf=""),
            line(code_naf="03") + ";surplus",
            line(code_naf="03", pdl="x" * 101),
            line(code_naf="03", pdl="\U0001f600" * 100, indqual=" "),
            line(code_naf="03", operateur=r'"a;b \"c\" \\"'),
            "",
            "   ",
            "a;b",
            ";;;;;;;01",
            ";" * 14,
            HEADER,
        ],
        "annee=2021/deep/reordered.csv": [
            "code_naf;operateur;note;Note;note;",
            "01;op;1;2;3;4",
        ],
        "own title.csv": ['"code_naf";"ligne";"a;b"', '"01";"";"x"', '"03";"mine"'],
        "header+only 100%.csv": [HEADER],
        "_hidden/.also:odd%2E.csv.gz": ["code_naf", "02A"],
    }
    return [
        (path, 10 * i - 5, text)
        for path, lines in files.items()
        for i, text in reversed(list(enumerate(lines)))
    ]


def _build_export_rows():
    contents = [
        export(
            (
                "r1",
                "2024-01-01T12:00:00+02:00",
                {"code_naf": "01", "conso": 1.5, "a.b": None},
            ),
            (
                "r1",
                "2024-01-01T10:00:00Z",
                {"code_naf": "03", "nested": {"k": [1, "x"]}},
            ),
            ("r2", "yesterday", {"Mixed": True, "É": "upper", "é": "lower", "": ""}),
            (7, None, {}),
        ),
        export(
            (
                "r2",
                None,
                {"mixed": "m", "file_id": "clash", "load_id": "l", "b`t": "${x}"},
            )
        ),
        export(("r1", "2023-12-31T23:59:59.5Z", None), ("r3", None, ["list"])),
        export(("r4", None, {"key": 1}), ("r5", None, {"KEY": 2, "code_naf": ""})),
        ' [{"recordid": "r6"}]\n',
        "[]",
        "",
        '[{"fields": {"cut": "of',
        '[{"fields": {}}] trailing',
        '{"fields": {"a": 1}}',
        '[{"fields": {"stray": 1}}, null]',
    ]
    uploads = [
        (n, "bucket", f"{n}.json", at(-n // 2), text) for n, text in enumerate(contents)
    ]
    return [
        *uploads,
        (20, "bucket", "2.json", at(5), "["),
        (21, "b", "0.json", at(0), contents[0]),
    ]


_READINGS = [
    '{"code_naf": "01", "conso": 2.5, "pdl": 3, "flag": true}',
    ' {"code_naf": "01", "conso": "2.5", "PDL": 4, "flag": null}\r',
    '{"code_naf": 1, "operateur": {"n": [1]}, "nothing": null}',
    '{"code_naf": "03"}',
    "{}",
    "",
    " \t\r",
    "{'single': 1}",
    '{"cut": ',
    '{"a": 1} {"a": 2}',
    "[1]",
    "null",
]


def _build_relay_file_rows():
    contents = [
        "\n".join(_READINGS),
        _READINGS[0] + "\n",
        "",
        "\n",
        '\U0001f600\\"\u2028',
    ]
    return [
        (file_id, "bucket", "same.txt", at(0), text)
        for file_id, text in enumerate(contents)
    ]


def _build_delivery_rows():
    bodies = [
        build_message_body(*_READINGS),
        build_message_body(
            {"code_naf": "02A", "conso": -1}, 7, None, ["x"], _READINGS[0]
        ),
        build_message_body(),
        None,
        "",
        "not base64!",
        "W10",
        encode_base64(b'["\xff"]'),
        encode_base64(b'["cut'),
        encode_base64(b"{}"),
    ]
    deliveries = [(i, at(i / 4), body) for i, body in enumerate(bodies)]
    return deliveries + deliveries[:4] * 3


def _build_planet_rows():
    measurements = [
        (math.nan, math.inf),
        (0.001, -1.5),
        (9999999.0, 0.1 + 0.2),
        (None, 0.0),
    ]
    return [
        *((text, 1.0, 2.0, text) for text in EDGE_CASE_STRINGS),
        *(("Vok", *pair, "Cinder") for pair in measurements),
    ]


def _build_flight_rows():
    rng = random.Random(0)
    rows = []
    for _ in range(600):
        delay = float(round(rng.expovariate(1 / 15)) - 5)
        carrier = rng.choice(["AA", "AA", "aa", " AA", "", "07", "É", "Z"])
        route = (rng.choice([-3, 0, 2**40]), rng.randrange(40))
        days = (rng.randrange(1, 32), rng.randrange(1, 8))
        rows.append((*days, carrier, *route, delay, delay + round(rng.gauss(0, 8))))
    for edge_value in (None, math.nan, math.inf, -math.inf, -0.0, 15.0):
        rows += [
            (1, 1, "AA", 0, 1, edge_value, 20.0),
            (1, 1, "AA", 0, 1, 20.0, edge_value),
        ]
    rows += [(1, 1, f"rare {n}", 0, 1, 0.0, 0.0) for n in range(8)]
    rows += [(1, 8 + n, "AA", 0, 1, 0.0, 0.0) for n in range(8)]
    rows += [(None,) * 7, (1, 1, None, 0, 1, 30.0, 30.0)]
    return [(2**33 - i**4, *row) for i, row in enumerate(rows)]


def _build_tick_rows():
    days_per_series = {"wave": 90, "Wave": 32, "": 31, "a,b": 30, "one": 1}
    rows = [
        (
            series,
            (day + day // 20 * 3) * SECONDS_PER_DAY + second,
            50 + 10 * math.sin(day / 7) + second / SECONDS_PER_DAY,
        )
        for series, days in days_per_series.items()
        for day in range(days)
        for second in (0, 0, SECONDS_PER_DAY - 1)
    ]
    rows += [
        ("flat", day * SECONDS_PER_DAY + tick, 0.1)
        for day in range(40)
        for tick in range(day % 7 + 1)
    ]
    rows += [
        (s, 21 * SECONDS_PER_DAY, p)
        for s in ("wave", "void")
        for p in (None, math.nan, math.inf)
    ]
    rows += [(None, 0, 1.0), ("timeless", None, 1.0)]
    return [(*row, at(-i)) for i, row in enumerate(rows)]


def _build_model_rows():
    rng = random.Random(0)

    def generate_unit_weights():
        return [tuple(rng.uniform(-2, 2) for _ in range(7)) for _ in range(4)]

    bounds = {
        "wave": (45, 55),
        "": (0, 1),
        "flat": (0.1, 0.1),
        "one": (1, 2),
        "idle": (1, 2),
    }
    return [
        (series, *map(float, pair), generate_unit_weights(), 0.25)
        for series, pair in bounds.items()
    ]


def _build_forecast_request_rows():
    bodies = [
        '{"instances": [45, 50.5, 55, -1e9, 1E+300], "extra": null}',
        '{"instances": []}',
        '{"instances": [1, "2"]}',
        '{"instances": [1, null]}',
        '{"instances": [[1]]}',
        '{"instances": [true]}',
        '{"instances": "[1]"}',
        '{"Instances": [1]}',
        '{"instances": [1]',
        "[1]",
        None,
    ]
    requests = [("wave", body) for body in bodies]
    requests += [(series, bodies[0]) for series in ("wave", "WAVE", "", "flat", None)]
    return [
        (request_id, at(0), *request) for request_id, request in enumerate(requests)
    ]

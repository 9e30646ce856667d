"""Small edge-case tables. All rows, including the corrupted text, are synthetic test data."""

from datetime import datetime
from math import inf, nan

from tests.helpers import report

MOVING_VEHICLE_COLLISION = "Contact with moving vehicle"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

EDGE_CASE_NAMES = [
    "Depot",
    "depot",
    " Depot ",
    "   ",
    "Unknown",
    'Yard "7", east',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#1",
    "Location",
    "S\N{LATIN SMALL LETTER U WITH DIAERESIS}d",
    "Su\N{COMBINING DIAERESIS}d",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{BUS}",
]

INVALID_DATES = [
    None,
    "",
    "N/A",
    "2023/02/29",
    "2024/13/01",
    "2024/00/10",
    "0000/01/01",
    "2024-01-05",
    "24/01/05",
    "12024/01/05",
    "2024/001/05",
    " 2024/01/05",
    "2024/01/05 ",
    "2024/01/05\n",
    "2024/01/05 10:00",
    "2024/01/0\N{ARABIC-INDIC DIGIT FIVE}",
]

_INCIDENT_ROWS = [
    *(report(date, "Depot") for date in INVALID_DATES * 2),
    *(report("2024/03/01", location) for location in (None, "", "NULL", "nan")),
    *(
        report(
            f"{year}/{1 + (index * 5 + report_index) % 12}/{1 + report_index}",
            name,
            "Cut",
            "No",
            MOVING_VEHICLE_COLLISION,
            vehicle=report_index,
        )
        for index, name in enumerate(EDGE_CASE_NAMES)
        for year in (2019, 2020, 2022, 2023, 2024)
        for report_index in range(
            (index * year + index // 2) % 7 * (index % 3 != year % 3)
        )
    ),
    *[report("2024/1/5", "Hub", None, "Yes", f"Rear, {MOVING_VEHICLE_COLLISION}")]
    * 150,
    report("2024/01/05", "Hub", "N/A", "Yes", f"Rear, {MOVING_VEHICLE_COLLISION}"),
    report(
        "2024/01/05",
        "Hub",
        "Unknown",
        "Yes",
        f"Rear, {MOVING_VEHICLE_COLLISION}",
        vehicle=0,
    ),
    report(
        "2020/02/29",
        "Hub",
        "Not injured",
        "no",
        MOVING_VEHICLE_COLLISION.lower(),
        "23:59",
        -1,
        "x" * 30_000,
    ),
    report(
        "2020/02/29",
        "Hub",
        "Not injured",
        "no",
        MOVING_VEHICLE_COLLISION.lower(),
        "23:59",
        -1,
        "x" * 30_000 + "y",
    ),
    report("2024/12/30", "Hub"),
    report("2023/01/01", "Hub"),
    report("1582/10/10", "Old yard"),
    report("0001/1/1", "Old yard"),
    *(report(f"2024/6/{day}", "Newcomer") for day in range(1, 26)),
]

_FEED_REPORTS = [
    *_INCIDENT_ROWS[::9],
    *[report("2025/1/2", "Hub", "Cut")] * 3,
    report("2025/01/02", "Hub", "Cut", "n/a"),
    report("2021/7/7", "Never seen"),
    report("2030/1/1", None),
    *(
        report(f"2024/8/{day}", name)
        for day in range(1, 5)
        for name in ("Hub", "Depot", "Quiet")
    ),
]
_FEED_ROWS = [
    (index, datetime(2025, 1, 1 + index % 5, 23, 59), *row)
    for index, row in enumerate(_FEED_REPORTS)
]

_FORECAST_VALUES = [
    *(
        (name, 2024, index * 17)
        for index, name in enumerate([*EDGE_CASE_NAMES, "", "NA", '""'])
    ),
    *((name, 2023, 5) for name in EDGE_CASE_NAMES),
    *(
        (f"Edge {count}", 2022, count)
        for count in (0, 19, 20, 49, 50, 99, 100, 199, 200)
    ),
    *(("Hub", 2024, count) for count in (9, 3, 4, None, -1)),
    (None, 2024, 7),
    ("Quiet", 2024, 0),
    ("Hub", 2021, 3_000_000_000),
    ("Hub", 2020, None),
    *((f"Half {index}", 2019, int(index == 0)) for index in range(4)),
]
_ISSUED_FORECAST_ROWS = [
    (index, datetime(2023 + index % 2, 12, 31 - index % 3, 23), *row)
    for index, row in enumerate(_FORECAST_VALUES)
]

_HOLDOUT_PAIRS = [
    *(
        (
            "last_year",
            f"L{index % 40}",
            2024,
            float(index * 7 % 230),
            float(index * 11 % 200),
        )
        for index in range(60)
    ),
    *(
        (
            "forest",
            f"L{index % 50}",
            2024,
            float(index * 7 % 230),
            index * 6.5 % 230 - 3,
        )
        for index in range(61)
    ),
    *(("Forest", "L1", 2023, 0.1, predicted) for predicted in (0.1, 0.3, 0.1)),
    *[("zeros", "L0", 2024, 0.0, -0.0)] * 3,
    ("single", "L2", 2024, 4.0, 5.0),
    *(
        ("unusable", "L3", 2024, *pair)
        for pair in ((None, 1.0), (1.0, nan), (inf, 1.0), (1.0, -inf))
    ),
    ("forest", "L1", 2024, nan, 1.0),
]

_EDGE_CASE_NUMBERS = [1.5, None, nan, inf, -inf, -2.0, 0.0]

_UPLOAD_TEXTS = [
    "",
    f"{BYTE_ORDER_MARK}\r\n\n",
    "g_date,location_name",
    "g_date,G Date,location_name\n2024/1/1,2024/1/1,A\n",
    "g_date,site\n2024/1/1,A\n2024/1/1\n2024/1/1,A,B\n",
    "\n\ng_date,location_name\n\n2024/1/1,A\n2024/1/2\n2024/1/3,A,\n \n2024/1/4, A \n,\n2024/1/5,NA",
    f'{BYTE_ORDER_MARK}"Location Name"," G DATE "\r\nA,2024/01/01\r\n\r\n"B, ""the"" yard",2024/1/1\r\n""\r\n',
    'g_date,location_name,description\n2024/1/1,A,"one\r\n\r\ntwo,\n"\n2024/1/1,A,"ends\\"\n2024/1/1,A,5" nail\n',
    "Report No,g_date,location_name\n1,2024/1/1,A\n2,2024/1/1,A\n2,2024/01/01,A\nN/A,2024/1/1,A\nUnknown,2024/1/1,A\n",
    "g_date,location_name,Year,,a.b,report no\n2024/1/1,A,,,,1\n2024/1/1,A,1999,x,y\n",
    f'g_date,location_name,Vehicle Damage  Name,description\n2024/2/1,C,Yes,"{'ab""c,' * 20_000}"\n',
    "g_date,location_name,vehicle_id\n"
    + "".join(f"2023/5/{1 + row % 28},Big,{row % 900}\n" for row in range(1700)),
]

EDGE_CASE_TABLES = {
    "incidents": _INCIDENT_ROWS,
    "incident_feed": [
        *_FEED_ROWS,
        *_FEED_ROWS[::4],
        (999, datetime(2026, 1, 1), *report("soon", "Hub")),
    ],
    "incident_files": [
        (index, "export.csv", datetime(2025, 1, 1), text)
        for index, text in enumerate([*_UPLOAD_TEXTS, _UPLOAD_TEXTS[8]])
    ],
    "issued_forecasts": [*_ISSUED_FORECAST_ROWS, *_ISSUED_FORECAST_ROWS[::5]],
    "holdout_scores": [(index, *row) for index, row in enumerate(_HOLDOUT_PAIRS)],
    "site_features": [
        (
            index,
            EDGE_CASE_NAMES[index % 11],
            2020 + index % 6,
            None if index % 6 == 0 or index % 13 == 0 else index % 40 - 1,
            None,
            None if index % 4 == 0 else index,
            *(_EDGE_CASE_NUMBERS[(index + offset) % 7] for offset in range(3)),
            nan,
            [None, 0.0][index % 2],
            index,
            [inf, 2.0][index % 2],
            3,
        )
        for index in range(90)
    ],
    "orders": [
        (
            index,
            None if index % 9 == 0 else index % 5,
            None if index % 11 == 0 else datetime(year, 12, 31, 23),
        )
        for index, year in enumerate([1995] * 3 + [1996] * 40 + [1999] * 4)
    ],
}

"""A small outbreak dataset covering every input data quality issue. All names, values and bad bytes are synthetic."""

import json
import math
import os
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epizone.columns import (
    METRICS,
    MOBILITY_STEMS,
    POPULATION_COLUMNS,
    RESPONSE_INDICATORS,
)
from epizone.functions.cells import BOM
from epizone.sources.tables import SCHEMAS

ZONES = [
    "Zandoru",
    "Aba",
    "aba",
    "Aba Nord",
    "Île d'Ébo",
    'Kita, "Rive" Sud',
    "Zone de Santé Lomé",
    "Lome",
    "Two\nLines",
    "Back\\slash%_",
    "#1 Camp",
    "北区",
]
DENSE_METRICS = [
    metric
    for metric in METRICS
    if metric.startswith(("cumulative_s", "cumulative_conf", "new_s"))
]
DENSE_METRICS += ["new_confirmed_cases"]
BAD_NUMBERS = [None, "", "ND", "NaN", "inf", "1e999", "2d", "1,5", "6-", "0x10", "٣"]
BAD_DATES = [
    None,
    "",
    "2026-02-30",
    "2026-5-14",
    "14/5/2026",
    "2026-05-14T00:00",
    "0000-05-14",
    "13/13/2026",
]


def day(day_no: int) -> date:
    """Return the date for a day number, where day 1 is 1 May 2026."""
    return date(2026, 4, 30) + timedelta(days=day_no)


def moment(day_no: int, hour: int = 12) -> datetime:
    """Return the UTC timestamp for a day number and hour."""
    return datetime(2026, 4, 30, hour, tzinfo=timezone.utc) + timedelta(days=day_no)


def line(zone, day_no, metric, value, received_on=None):
    """Build a ``sitrep_lines`` row. ``received_on`` defaults to the report day."""
    return (
        zone,
        str(day(day_no)),
        str(value),
        f"sitrep__{metric}.csv",
        moment(received_on or day_no),
    )


def _make_dirty_zone(rng, zone):
    return rng.choice([zone] * 8 + [f" {zone}\t", f"{BOM}{zone}\r\n"])


def _make_dirty_date(rng, dt):
    return rng.choice([str(dt), f"{dt:%d/%m/%Y}", f"['{dt}']", f' "{dt:%d / %m / %Y}"'])


def _make_sitrep_rows(rng):
    rows = []
    for zone in ZONES:
        for metric in [
            *DENSE_METRICS,
            "hospitalised",
            "total_poe_screened",
            "unheard_of",
        ]:
            total = 0
            for day_no in range(8, 85):
                delta = rng.choice([0] * 6 + [1, 2, 7, -1])
                total += delta
                if rng.random() > (0.9 if metric in DENSE_METRICS else 0.15):
                    continue
                value = total if metric.startswith("cumulative") else abs(delta)
                file_name = rng.choice(
                    [
                        f"sitrep__{metric}.csv",
                        f"in.box/a__b/sitrep__{metric}__daily.csv",
                    ]
                )
                versions = [(rng.choice([f"{value}", f" {value}.5", f"{value}e0"]), 0)]
                if rng.random() < 0.15:
                    versions.append(
                        (
                            rng.choice([*BAD_NUMBERS, *"0123456789"]),
                            rng.choice([0, 1, 40]),
                        )
                    )
                for raw_value, delay in versions * rng.choice([1, 1, 1, 2]):
                    raw_key = _make_dirty_zone(rng, zone), _make_dirty_date(
                        rng, day(day_no)
                    )
                    rows.append(
                        (*raw_key, raw_value, file_name, moment(day_no + delay, 0))
                    )
    for zone in [None, "", " NA ", "Aba", f"{BOM}NOM", "Province"]:
        for raw_date in [*BAD_DATES, "2026-05-20"]:
            rows.append(
                (zone, raw_date, "4", "sitrep__new_suspected_cases.csv", moment(30))
            )
    rows += [
        ("Lone", "2026-09-01", "ND", file_name, moment(99))
        for file_name in ["sitrep.csv", "sitrep__.csv", "a.b__c"]
    ]
    rows += [
        line("Vast", 30 + n, "cumulative_confirmed_cases", v)
        for n, v in enumerate([-9e18, 9e18, 1e19] * 4)
    ]
    return rows + [line("PAYS", 20, "national_cumulative_confirmed_cases", 900)]


def _make_response_rows(rng):
    places = [*ZONES[:4], "Old Aba", "North", "Nord", "PAYS", "NA", None, "zone_sante"]
    values = [
        None,
        "",
        " ",
        "ND",
        "oui",
        "Oui",
        " é ",
        "\U0001f691",
        "￮",
        "long " * 900,
    ]
    dates = ["14/05/2026", "2026-05-14", "15/05/2026", None, "soon"]
    stems = [*RESPONSE_INDICATORS, "response__other"]
    return [
        (
            rng.choice(places),
            rng.choice(dates),
            rng.choice(values),
            f"{rng.choice(stems)}.csv",
        )
        for _ in range(600)
    ]


def _make_static_rows(rng):
    rows = []
    for zone in [*ZONES[:-1], None, "NA", "nom"]:
        for stem in [*MOBILITY_STEMS, *POPULATION_COLUMNS]:
            value = f"{rng.uniform(1, 500):.2f}"
            rows += [
                (zone and _make_dirty_zone(rng, zone), value, f"{stem}.csv"),
                (zone, "ND", f"{stem}.csv"),
            ]
            if stem in MOBILITY_STEMS[:3]:
                rows.append(
                    (
                        zone,
                        rng.choice([value, value + "00001", "1", "?"]),
                        f"{stem}__static.csv",
                    )
                )
    rows = [
        row
        for row in rows
        if not (
            row[0] and row[0].strip(BOM + " \t\r\n") == "Lome" and "count" in row[2]
        )
    ]
    return rows + [
        ("Lome", "0", "population__pop_count.csv"),
        ("Stray", "3", f"{MOBILITY_STEMS[0]}__static.matrix.csv"),
        ("Stray", "3", f"{MOBILITY_STEMS[5]}__static.csv"),
        ("nom", "x", f"{MOBILITY_STEMS[6]}__static.csv"),
        ("Aba", "2", "mobility (odd) `name`.csv"),
        ("Aba", "5", "mobility (ODD) `name`.csv"),
        ("Aba", "2", "mobility_short_trips__newer.csv"),
        ("Aba", "2", "mobility_short_trips__OUTFLOW_20260524.csv"),
    ]


def _make_travel_matrix_rows(rng):
    def make_cells(row, width):
        return [
            (
                0.0
                if n == row
                else rng.choice([None, math.nan, math.inf, *range(5, 400, 17)])
            )
            for n in range(width)
        ]

    def make_matrix(matrix_id, zones):
        return [
            (matrix_id, 200 * row - 500, zone, make_cells(row, len(zones)))
            for row, zone in enumerate(zones)
        ]

    return [
        *make_matrix(1, [*ZONES[:-2], None, "NA"]),
        *make_matrix(2, [" Zandoru", "Old Aba", "Aba", "Older Aba", "Quiet"]),
        (3, 1, "#1 Camp", [0.0, 1.0]),
        (3, 2, "Aba", [1.0, 0.1]),
        (4, 1, "#1 Camp", [0.0, 1.0]),
        (4, 2, "Aba", None),
        (5, 7, "Aba", []),
        (6, 1, "Island", [-0.0]),
    ]


def _make_zone_status_rows(rng):
    scores = [
        0.0,
        0.2,
        0.6,
        0.6,
        0.8,
        1.0,
        0.0705,
        0.5,
        100 / 199,
        0.9995,
        1.01,
        -0.1,
        None,
        math.nan,
        math.inf,
    ]
    zones = [*ZONES, "", "a", "ABA"]
    return [
        (
            zone,
            rng.choice(["Nord", "Nord", "Sud", None, ""]),
            rng.choice([True] * 4 + [False, None]),
            score,
            probability,
        )
        + (
            7,
            rng.choice([0, 3, 3, None]),
            5,
            rng.choice([12.5, math.nan]),
            80.0,
            day(55 + rng.randrange(5)),
        )
        for zone, score, probability in zip(
            zones, scores, scores[3:] + scores[:3], strict=True
        )
    ]


def _make_case_sheet_rows(rng):
    zones = [
        "ZONE DE SANTÉ  nord-équateur",
        "aba (zone de sante)",
        "Zone de Santé Lomé",
        "",
        None,
        "北区",
    ]
    counts = [*BAD_NUMBERS, "3", " 4.", "-.5"]
    return [
        (
            n,
            rng.choice(zones),
            rng.choice(["haut-uélé", "l'est 2b", None]),
            rng.choice([*BAD_DATES, "01/06/2026"]),
        )
        + tuple(rng.choices(counts, k=5))
        + (
            rng.choice(["DÉCÉDÉ ", "en attente", "", None]),
            rng.choice(["x", "ND"]),
            rng.choice(["non vu", "ND"]),
        )
        for n in range(60)
    ]


BULLETINS = [
    (
        "NOTE10.txt",
        "In week 5, 1,200 Confirmed Cases and 300\r\ndeaths. Cross-border trade at ABA NORD goes on.",
    ),
    ("NOTE9.txt", None),
    ("NOTE9-b.txt", ""),
    (
        "NOTE2.txt",
        "Sadly, deaths rose; 12confirmed cases, then 16 confirmed  cases, then 16 confirmed cases, 1 deaths",
    ),
    (
        "NOTE3.txt",
        "9223372036854775808 confirmed cases, 0 deaths; a public health\nemergency, PHEIC",
    ),
    (
        "NOTE4.txt",
        "1 confirmed cases and 9,223,372,036,854,775,807 deaths "
        + "x" * 900
        + " ".join(ZONES),
    ),
    ("NOTE%s.txt", "40 confirmed cases and 0 deaths"),
    ("ZZZ.md", "5 deaths"),
]

LANDING_FILES = [
    (
        "d1/sitrep__new_suspected_cases.csv",
        f'{BOM}Nom,date,v\r\nAba,14/05/2026,3\r\n \r\n"Kita, ""R""",x,4\r\nAba\n',
    ),
    (
        "d 2+%20/sitrep__new_suspected_cases__daily.csv",
        "Aba,2026-05-14,5,extra\nNA,2026-05-14,ND\nnom,date,v",
    ),
    ("d1/sitrep_annex.csv", "nom,date, hospitalised \nAba,2026-05-14,1\n"),
    ("d2/sitrep_annex.csv", "Aba,2026-05-14,1\n"),
    ("d3/sitrep_annex.csv", "nom,date\nAba,2026-05-15,2\n"),
    ("d4/sitrep_annex.csv", "nom,date,Date\nAba,2026-05-15,2\n"),
    ("d5/sitrep_annex.csv", "nom,date,\nAba,2026-05-15,2\n"),
    ("d6/sitrep_annex.csv", "nom,date,Hospitalised\nAba,2026-05-14,9\n"),
    ("d1/sitrep__wide.csv", "nom,date,a,b\nAba,2026-05-14,1,2\n"),
    ("d1/sitrep__narrow.csv", '"Aba,2026-05-14",1\n'),
    ("d1/sitrep__empty.csv", ""),
    ("d1/sitrep__absent.csv", None),
    (
        "d1/response__laboratory.csv",
        'zone_de_sante,jour,valeur\nAba,03/02/2026," a, ""b"" "\nAba,,\nAba,,\n,x\n',
    ),
    ("d2/response__laboratory.csv", "Aba,oui\n"),
    (
        "d1/mobility__inflow.csv",
        f"{BOM}nom,inflow\nAba,1.5\nAba,1.5\naba,ND\nNowhere\n,7,8\n",
    ),
    ("d1/mobility__outflow.csv", "Aba\n"),
    ("d2/mobility__outflow.csv", ""),
    ("d1/mobility__inflow.matrix.csv", 'nom,Aba,"Kita, Sud"\nAba,0,x\nLome,2\n'),
    ("d2/mobility__inflow.matrix.csv", ",Aba\nAba,1,2\n"),
    ("d3/mobility__inflow.matrix.csv", "\n"),
    ("d1/population__pop_count.csv", f"{BOM}Aba,1000\nLome,0\n"),
    (
        "d1/population__pop_density.csv",
        "province,density\n['Aba'],['3.5']\nLome,ND\n[],4\n",
    ),
    (
        "d2/population__pop_density.csv",
        "Aba,2026-05-01,3.5\nAba,2026-05-02,4\nLome,9\n",
    ),
    (
        "d1/road__travel_time.csv",
        ",nom,X1,X2,X3\n9,Aba,0,10,\n3,Zandoru,12,0.0,5,6\n1,NA,1,2,0\n",
    ),
    ("d2/road__travel_time.csv", ",nom,X1,X2\n1,Aba,0,10\n2,Lome,12,1\n"),
    (
        "d1/fiches.csv",
        f'{BOM} Nom_Zone,"Décès",deces,,Taux (%),jour,DATE,%\nzone de santé aba,1,2,,3,01/06/2026\n',
    ),
    ("d2/fiches.csv", ""),
    (
        "d1/FIELD1.txt",
        BOM.encode() * 2
        + b"100%1 caf\xc3 \xff\xef\xbf\xbd ok\xed\xa0\x80\r\n\xf0\x9f\x9a\x91\xe2\x82",
    ),
    ("d2/FIELD1.txt", ""),
    ("_late/deep/.v1.2.txt", "hidden"),
    ("d1/annex.pdf", b"\x00\x01"),
]

# Incremental file drops, as (path, day received, content).
LANDING_UPDATES = [
    (
        "u2/sitrep__new_suspected_cases.csv",
        20,
        "Aba,2026-05-14,2\nAba,2026-05-14,1\nLome,2026-05-15,ND\n",
    ),
    (
        "u1/sitrep__new_suspected_cases.csv",
        19,
        "Aba,2026-05-14,8\nLome,2026-05-15,6\n,2026-05-15,4\n",
    ),
    ("d1/sitrep_annex.csv", 21, "nom,date,beds.free\nAba,2026-05-14,7\n"),
    ("u1/sitrep__samples_tested.csv", 19, "Aba,soon,3\n"),
    ("_u3/sitrep__hospitalised.csv", 22, "Aba,2026-05-14,0\n"),
    ("u1/sitrep__blank.csv", 19, ""),
    ("u1/sitrep__announced.csv", 19, None),
    (
        "u1/response__laboratory.csv",
        19,
        "Aba,03/02/2026,\nLome,03/02/2026,oui\nLome,03/02/2026,Oui\n",
    ),
    ("u2/response__vaccination.csv", 20, "Aba,03/02/2026,en cours\n"),
    (
        "d1/fiches.csv",
        20,
        "Zone santé,Nom province,Date rapport,CAS-SUSPECTS,Guéris,État du cas,N° équipe\n"
        "LOMÉ,nord-est,02/06/2026,4,ND, décédé,007,en trop\nAba,,,1,2,à vérifier,N/D\n",
    ),
]


def _make_feature(zone, geometry, **properties):
    return {
        "type": "Feature",
        "properties": {"zone": zone, "zone_code": "Z1", **properties},
        "geometry": geometry,
    }


_TRIANGLE = {
    "type": "Polygon",
    "coordinates": [[[0.1234567890123456, 1e-7], [2, 0], [-1.5, 3], [0, 0]]],
}
_FEATURES = [
    _make_feature(
        "Île d'Ébo",
        _TRIANGLE,
        province="Nord",
        warning_score=0.01,
        area={"km2": 12.5, "tags": ["a", None]},
    ),
    _make_feature("Île d'Ébo", _TRIANGLE),
    {
        **_make_feature(
            "Nowhere", None, warning_score=0.25, on_border=True, new_cases_last7=2
        ),
        "id": 7,
        "bbox": [0, 1],
    },
    _make_feature("ABA", _TRIANGLE, warning_score=0.25),
    {"type": "Feature", "properties": None, "geometry": _TRIANGLE},
]
_FEATURE_COLLECTION_JSON = json.dumps(
    {"type": "FeatureCollection", "features": _FEATURES}, indent=1
)
GEOJSON_FILES = [
    ("good.geojson", _FEATURE_COLLECTION_JSON),
    ("cut.geojson", _FEATURE_COLLECTION_JSON[:-2]),
    ("trailing.geojson", _FEATURE_COLLECTION_JSON + " oops"),
    ("closed.geojson", _FEATURE_COLLECTION_JSON + "} junk"),
    ("member.geojson", _FEATURE_COLLECTION_JSON + ',"x":1'),
    ("second.geojson", _FEATURE_COLLECTION_JSON + ',"x":null'),
    ("nan.geojson", _FEATURE_COLLECTION_JSON.replace("-1.5", "NaN")),
    ("quotes.geojson", "{'features': [{}]}"),
    ("null.geojson", None),
    ("blank.geojson", ""),
    ("bare.geojson", "{}"),
    ("none.geojson", '{"features": []}'),
]


def get_landing_rows():
    """Return the landing files as (path, content) rows, with text encoded as bytes."""
    return [
        (path, content.encode() if isinstance(content, str) else content)
        for path, content in LANDING_FILES
    ]


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    lookup_names = [*ZONES, "ABA", "île d'ébo", " Aba", "Ab_", "", None, "x" * 500]
    routes = [
        (f"['{zone}']", rng.choice(["Zandoru", '"Zandoru" ']), rng.uniform(0, 900))
        for zone in ZONES[:8] * 2
    ]
    return {
        "sitrep_lines": _make_sitrep_rows(rng),
        "response_lines": _make_response_rows(rng),
        "static_lines": _make_static_rows(rng),
        "travel_matrix": _make_travel_matrix_rows(rng),
        "route_times": [
            *routes,
            ("#1 Camp", "Zandoru", math.nan),
            ("[]", "Zandoru", 1.0),
            (None, "Zandoru", 1.0),
            ("Aba", "zandoru", 0.5),
            ("Aba", None, 0.5),
        ],
        "zone_aliases": [
            (1, "Old Aba", "Lome"),
            (2, "Old Aba", "Aba"),
            (3, "Old Aba", None),
            (4, "Older Aba", "Old Aba"),
            (5, None, "Aba"),
            (6, "North", "Nord"),
            (7, "aba", "Aba"),
        ],
        "case_sheets": _make_case_sheet_rows(rng),
        "zone_status": _make_zone_status_rows(rng),
        "lookup_requests": [
            (n, moment(70), name) for n, name in enumerate(lookup_names)
        ]
        * 2,
        "map_files": GEOJSON_FILES,
        "bulletins": BULLETINS,
        "landing_files": get_landing_rows(),
        "landing_updates": [
            (path, moment(n), text and text.encode())
            for path, n, text in LANDING_UPDATES
        ],
    }


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, rows_by_table: dict) -> str:
    """Write input tables to ``data_dir`` and return its path."""
    for table_name, rows in rows_by_table.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def write_files(
    data_dir: Path, files, subdir: str = "landing", received_on: int = 0
) -> str:
    """Write raw files under ``<data_dir>/<subdir>`` with their mtime on the given day, and return ``data_dir``."""
    for file_path, content in files:
        if content is not None:
            path = data_dir / subdir / file_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
            os.utime(path, (moment(received_on).timestamp(),) * 2)
    return str(data_dir)


def write_updates(data_dir: Path, updates) -> None:
    """Write incremental file drops to disk, setting each file's mtime to the day it was received."""
    for file_path, received_on, text in updates:
        write_files(data_dir, [(file_path, text)], "landing_updates", received_on)

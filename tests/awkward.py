"""Generate small tables full of edge cases. All names, figures and data errors are synthetic.

The figures are tiny, so that zeros, ties and exact halves are common.
"""

import csv
import io
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from highseason.sources.layouts import EXPORT_TABLES, HEADERS
from tests.support import month_keys

REGIONS = [
    (1, "Norte", "Norte (total)", False, 1, 2),
    (2, "Norte", 'Isla, "la Alta"', True, 1, 3),
    (3, "Norte", "Ávila\\", False, 1, 1),
    (4, "Norte", " alta ", False, 1, 1),
    (5, "Norte", "Alta", True, 1, 99),
    (6, "Norte", "Alta", False, 1, None),
    (7, "Norte", "Sin datos", False, 1, 2),
    (10, "sur", "", False, 10, 10),
    (11, "sur", "Dos\r\nlíneas", True, 10, 2),
    (12, "sur", "🏝 Cayo", True, 10, 7),
    (13, "sur", "～ Costa", False, 10, 11),
    (20, "Él Este", "Sin total", False, 98, 21),
    (21, "Él Este", "Total retirado", True, 99, None),
    (30, "Oeste", "Solo llegadas", False, 30, None),
]
# 99 is a retired region: it has figures and a label, but is not configured.
REGION_KEYS_WITH_DATA = [1, 2, 3, 4, 5, 6, 10, 11, 12, 13, 20, 21, 99]
LABELS = [
    ("Norte", "Total Nacional", 1),
    ("Norte", "Total", 1),
    ("Norte", 'Isla; "la Alta"', 2),
    ("Norte", "Ávila", 3),
    ("Norte", "Alta", 5),
    ("Norte", "5 Alta", 6),
    ("Norte", "Vieja", 99),
    ("sur", "Total Nacional", 10),
    ("sur", "Alta", 11),
    ("sur", "Altá", 12),
]

_CELL_VALUES = {
    "region_label": [
        *(
            None,
            "Total",
            "Total Nacional",
            '02 Isla; "la Alta"',
            "Ávila",
            "03\xa0\tÁvila ",
            "05 Alta",
            "Vieja",
        )
        * 2,
        *(
            "5 Alta",
            "005 Alta",
            "05Alta",
            "ALTA",
            "avila",
            "Total  Nacional",
            "05 05 Alta",
            "05 ",
            " ",
        ),
    ],
    "province_label": [*[None] * 8, "01 Uno", " 01 Uno", "Dos", " "],
    "residence": [
        None,
        "Total",
        *("Residentes en España", "\tResidentes en el Extranjero") * 2,
        " ",
        "Otros",
    ],
    "data_type": [*["Dato base"] * 6, " Dato base\xa0", "dato base", "Tasa", None],
    "periodo": [
        *(
            "2025M07",
            "2025M01",
            "2019M07",
            "2026M08",
            " 2025M08\xa0",
            "2025T3",
            "2025",
            "2026M11",
        )
        * 2,
        *(
            "0001T1",
            "9999M12",
            "0000",
            "2025M13",
            "2025M00",
            "2025M7",
            "2025m07",
            "2025T5",
            "2025T03",
            " ",
            None,
        ),
    ],
    "total": [
        *(
            "1.234",
            "1.234,56",
            "7",
            "-3,5",
            "+2,75",
            ",5",
            "5,",
            "1.5",
            " 12\xa0",
            "0",
            "0,000000005",
        )
        * 2,
        *(
            "-0,000000015",
            "1.000.000.000.000",
            "999999999999,999999995",
            "..",
            ".",
            " ",
            "nan",
            None,
        ),
        *(
            "1,2,3",
            "12 345",
            "1d",
            "1e3",
            "-",
            ",",
            "5 .",
            "NaN",
            "Infinity",
            'nota; "provisional"',
        ),
    ],
}
_METRICS = {
    "hotels": [
        *("Viajero", "Pernoctaciones") * 4,
        " Pernoctaciones\t",
        "viajero",
        "Gasto total",
        None,
    ],
    "spending": [
        *(
            "Gasto total",
            "Gasto total ",
            "Gasto medio por persona",
            "Gasto medio diario por persona",
        ),
        *("Duración media de los viajes", "Viajero", None),
    ],
}
_START = datetime(2026, 3, 31, 23, tzinfo=UTC)


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    exports = {
        table: [
            (_random_territory(rng), *_random_cells(rng, survey))
            for _ in range(1500 if survey != "arrivals" else 150)
        ]
        for survey, table in EXPORT_TABLES.items()
    }
    return {
        **exports,
        "regions": REGIONS,
        "region_labels": LABELS,
        "export_files": [_random_download(rng, file_id) for file_id in range(60)],
        "stored_hotel": _random_hotel_rows(rng),
        "stored_international": _random_international_rows(rng),
        "hotel_releases": _random_releases(rng),
    }


def _random_territory(rng: Random) -> str:
    return rng.choice(["Norte"] * 6 + ["sur"] * 2 + ["Oeste"])


def _random_cells(rng: Random, survey: str) -> list:
    return [
        rng.choice(_METRICS[survey] if name == "metric" else _CELL_VALUES[name])
        for name in HEADERS[survey]
    ]


def _random_download(rng: Random, file_id: int) -> tuple:
    survey = rng.choice(list(HEADERS))
    header = [
        rng.choice([name, f" {name}\t", name.replace(" ", " \xa0")])
        for name in HEADERS[survey].values()
    ]
    if rng.random() < 0.12:
        header[rng.randrange(len(header))] = rng.choice(["value", "TOTAL", ""])
    lines = [[*header, rng.choice(["Ámbito; zona", "Total", ""])]]
    lines += [
        [*_random_cells(rng, survey), "9"] for _ in range(rng.choice([0, 30, 60]))
    ]
    column_order = rng.sample(range(len(lines[0])), len(lines[0]))
    lines = [[line[i] for i in column_order] for line in lines]
    lines[1:] = [
        rng.choice([line] * 12 + [line[:-1], line[:2], [*line, ""], [], [" "]])
        for line in lines[1:]
    ]

    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=";", lineterminator=rng.choice(["\n", "\r\n"])
    ).writerows(lines)
    csv_text = buffer.getvalue()
    body = rng.choice(
        [csv_text] * 8
        + [f"\n\r\n{csv_text}", csv_text.rstrip("\r\n"), "", "\n", "<html>Error</html>"]
    )
    content = body.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))
    landed_at = _START + timedelta(hours=rng.randrange(3))
    return (
        file_id,
        f"file{rng.randrange(35)}.csv",
        _random_territory(rng),
        survey,
        landed_at,
        content,
    )


def _random_months(rng: Random, gaps: float) -> list[int]:
    """Return a range of month keys, some missing and some appearing up to three times. Always excludes 2016-04."""
    first = rng.choice([201411] * 5 + [201907, 202305])
    last = rng.choice([202608] * 5 + [202506, 202402])
    date_keys = [key for key in month_keys(first, 150) if key <= last and key != 201604]
    return [
        key
        for key in date_keys
        if rng.random() >= gaps
        for _ in range(rng.choice([1] * 30 + [2, 3]))
    ]


def _random_hotel_rows(rng: Random) -> list[tuple]:
    rows = [(199901, 7, 2, 1, 1), (202505, 7, 3, None, None), (202603, 98, 1, 2, 2)]
    for region_key in REGION_KEYS_WITH_DATA:
        for market_key in (1, 2, 3):
            is_clean = rng.random() < 0.6
            values = [1, 2, 3, 4, 5, 8, 10, 40] + ([] if is_clean else [0, None, -1])
            scale = rng.choice([1, 1, 25_000])
            for date_key in _random_months(
                rng, gaps=0 if is_clean else rng.choice([0.05, 0.8])
            ):
                guests, nights = (
                    None if value is None else value * scale
                    for value in rng.choices(values, k=2)
                )
                rows.append((date_key, region_key, market_key, guests, nights))
    return rows


def _random_international_rows(rng: Random) -> list[tuple]:
    rows = [(202610, 30, 1, None, None, None, None)]
    for region_key in [*rng.sample(REGION_KEYS_WITH_DATA, 11), 30]:
        tourist_counts = rng.choice(
            [[0, None, 5000, 25_000, 40_000]] * 5 + [[0], [None], [-5000, 1]]
        )
        spend_amounts = [
            None,
            *map(
                Decimal,
                rng.choice(
                    [["0", "0.125", "12.5", "250", "0.005"]] * 5 + [["0"], ["-1"]]
                ),
            ),
        ]
        for date_key in _random_months(rng, gaps=rng.choice([0, 0, 0.1, 0.8])):
            averages = rng.choices([None, 0.0, 812.5, 1000.0], k=3)
            rows.append(
                (
                    date_key,
                    region_key,
                    rng.choice(tourist_counts),
                    rng.choice(spend_amounts),
                    *averages,
                )
            )
    return rows


def _random_releases(rng: Random) -> list[tuple]:
    rows = []
    for release_id in rng.sample(range(1000), 400):
        date_key = rng.choice([202512, 202601, 202607, 202610, 202701])
        cell_key = date_key, rng.choice(REGION_KEYS_WITH_DATA), rng.randint(1, 3)
        published_at = _START + timedelta(hours=rng.randrange(4))
        delay = timedelta(
            seconds=rng.choice([-0.5, 1.75, 86_400, 86_400.000001, 2_000_000])
        )
        measures = rng.choices([None, 0, 1, 2, 3, 5], k=2)
        rows += [
            (release_id, *cell_key, *measures, published_at, published_at + delay)
        ] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))

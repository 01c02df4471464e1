"""Explicit schemas and keys for the input tables and the star schema. No schema is inferred from data."""

ALL_GUESTS, DOMESTIC, INTERNATIONAL = 1, 2, 3
MARKETS = {
    ALL_GUESTS: "All guests",
    DOMESTIC: "Domestic",
    INTERNATIONAL: "International",
}
MARKET_COLUMNS = {
    "all_guests": ALL_GUESTS,
    "domestic": DOMESTIC,
    "international": INTERNATIONAL,
}

# Market values are rounded independently, so their sum may differ from the all-guests total by this much.
ROUNDING_TOLERANCE = 1

REGION_COLUMNS = ("region_key", "territory", "region")
SERIES_KEYS = ("region_key", "market_key")
REGION_MONTH_KEYS = ("date_key", "region_key")
CELL_KEYS = ("date_key", "region_key", "market_key")

HOTEL_MEASURES = ("travellers", "overnight_stays")
PUBLISHED_AVERAGES = ("spend_per_tourist_eur", "spend_per_day_eur", "avg_stay_days")
INTERNATIONAL_MEASURES = ("tourists", "spend_meur", *PUBLISHED_AVERAGES)

_HOTEL_SCHEMA = "date_key int, region_key long, market_key int, travellers long, overnight_stays long"
_INTERNATIONAL_SCHEMA = (
    "date_key int, region_key long, tourists long, spend_meur decimal(20,8), "
    "spend_per_tourist_eur double, spend_per_day_eur double, avg_stay_days double"
)
_REGIONS_SCHEMA = "region_key long, territory string, region string, is_island boolean, total_key long, compare_key long"

INPUT_SCHEMAS = {
    "hotel_export": (
        "territory string, region_label string, province_label string, metric string, residence string, "
        "periodo string, total string"
    ),
    "arrivals_export": "territory string, region_label string, data_type string, periodo string, total string",
    "spending_export": (
        "territory string, region_label string, data_type string, metric string, periodo string, total string"
    ),
    "export_files": (
        "file_id long, file_name string, territory string, survey string, landed_at timestamp, content binary"
    ),
    "regions": _REGIONS_SCHEMA,
    "region_labels": "territory string, raw_label string, region_key long",
    "stored_hotel": _HOTEL_SCHEMA,
    "stored_international": _INTERNATIONAL_SCHEMA,
    "hotel_releases": f"release_id long, {_HOTEL_SCHEMA}, published_at timestamp, received_at timestamp",
}

# Surrogate keys change whenever a region is added, so the stable region_key is stored alongside them.
STAR_SCHEMAS = {
    "dim_date": (
        "date_key int, date date, year int, month int, quarter int, month_name string, season string, "
        "is_covid_period boolean"
    ),
    "dim_region": f"surrogate_key long, {_REGIONS_SCHEMA}, total_surrogate_key long",
    "dim_market": "market_key int, market string",
    "fact_hotel": f"{_HOTEL_SCHEMA}, region_surrogate_key long",
    "fact_international": f"{_INTERNATIONAL_SCHEMA}, region_surrogate_key long",
}

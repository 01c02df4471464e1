"""Column names and category labels used in the statistics offices' exports."""

from highseason.sources.schemas import ALL_GUESTS, DOMESTIC, INTERNATIONAL

HOTELS = "hotels"
ARRIVALS = "arrivals"
SPENDING = "spending"

EXPORT_TABLES = {
    HOTELS: "hotel_export",
    ARRIVALS: "arrivals_export",
    SPENDING: "spending_export",
}

# Per-survey mapping from export table columns to header names in the downloaded files.
HEADERS = {
    HOTELS: {
        "region_label": "Comunidades y Ciudades Autónomas",
        "province_label": "Provincias",
        "metric": "Viajeros y pernoctaciones",
        "residence": "Residencia: Nivel 2",
        "periodo": "Periodo",
        "total": "Total",
    },
    ARRIVALS: {
        "region_label": "Comunidades autónomas",
        "data_type": "Tipo de dato",
        "periodo": "Periodo",
        "total": "Total",
    },
    SPENDING: {
        "region_label": "Comunidades autónomas",
        "data_type": "Tipo de dato",
        "metric": "Gastos y duración media de los viajes",
        "periodo": "Periodo",
        "total": "Total",
    },
}

# The two headers shared by all surveys, mapped to their names in reports.
COMMON_HEADERS = {"Periodo": "period", "Total": "value"}

# The `data_type` label for base values, as opposed to rates and cumulative totals.
BASE_DATA = "Dato base"

# Default labels for hotel rows with no region or no residence.
TERRITORY_TOTAL_LABEL = "Total Nacional"
RESIDENCE_TOTAL_LABEL = "Total"

# Residence labels mapped to market keys.
RESIDENCES = {
    "Total": ALL_GUESTS,
    "Residentes en España": DOMESTIC,
    "Residentes en el Extranjero": INTERNATIONAL,
}

# Metric labels mapped to fact table columns.
METRICS = {
    HOTELS: {
        "Viajero": "travellers",
        "Pernoctaciones": "overnight_stays",
    },
    SPENDING: {
        "Gasto total": "spend_meur",
        "Gasto medio por persona": "spend_per_tourist_eur",
        "Gasto medio diario por persona": "spend_per_day_eur",
        "Duración media de los viajes": "avg_stay_days",
    },
}

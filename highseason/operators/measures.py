"""The fourteen reporting measures, for any grouping and any filters.

Every measure is a formula over sums, and some sums override part of the selection: growth needs the
base year even when the year is filtered, and a share of the year needs all its months. The facts are
therefore prefiltered only as far as the required sums allow. A single conditional aggregation computes
every sum, and window functions over the result roll up the sums that ignore a grouping column.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, explode, expr, lit

from highseason.functions import months
from highseason.functions.columns import recode, sum_where
from highseason.functions.months import DATE_ATTRIBUTES
from highseason.functions.ratios import growth, per_tourist, ratio
from highseason.operators.skew import salted_join, join_related_region
from highseason.settings import DEFAULTS, Settings
from highseason.sources.schemas import MARKETS

REGION_ATTRIBUTES = ("region_key", "territory", "region", "is_island")
MARKET_ATTRIBUTES = ("market_key", "market")

Filters = Mapping[str, object]

# Maximum number of selected regions to push down to the scan. Larger selections are filtered by the region join.
_MAX_INLINE_REGION_KEYS = 1000


@dataclass(frozen=True)
class FilteredSum:
    """The sum of a fact column under a modified filter context.

    Attributes:
        ignores: The date attributes whose filters and grouping do not apply.
        only: A predicate applied instead of the ignored filters.
        years_back: The number of years to shift the selected months back by.
    """

    column: str
    ignores: tuple[str, ...] = ()
    only: Callable[[Settings], Column] | None = None
    years_back: int = 0


SUMS = {
    "hotel_nights": FilteredSum("nights"),
    "hotel_guests": FilteredSum("guests"),
    "foreign_nights": FilteredSum("nights_intl"),
    "tourists": FilteredSum("tourists"),
    "spend_meur": FilteredSum("spend_meur"),
    "nights_base": FilteredSum(
        "nights", ("year",), lambda settings: months.in_years(settings.base_year)
    ),
    "nights_prior_year": FilteredSum("nights", years_back=1),
    "peak_nights": FilteredSum(
        "nights", ("season",), lambda settings: months.in_season(settings.peak)
    ),
    "year_nights": FilteredSum("nights", ("season", "month", "month_name")),
}

# The territory's published total nights, which are looked up rather than summed.
_TOTAL_NIGHTS = "total_nights"

# Maps each measure to its function and input sums. Shares and growth are fractions.
MEASURES = {
    "hotel_nights": (col, "hotel_nights"),
    "hotel_guests": (col, "hotel_guests"),
    "avg_nights_per_guest": (ratio, "hotel_nights", "hotel_guests"),
    "international_share": (ratio, "foreign_nights", "hotel_nights"),
    "nights_base": (col, "nights_base"),
    "growth_vs_base": (growth, "hotel_nights", "nights_base"),
    "nights_prior_year": (col, "nights_prior_year"),
    "yoy": (growth, "hotel_nights", "nights_prior_year"),
    "peak_season_share": (ratio, "peak_nights", "year_nights"),
    "share_of_year": (ratio, "hotel_nights", "year_nights"),
    "tourists": (col, "tourists"),
    "spend_meur": (col, "spend_meur"),
    "spend_per_tourist_eur": (per_tourist, "spend_meur", "tourists"),
    "share_of_total": (ratio, "hotel_nights", _TOTAL_NIGHTS),
}

# The underlying sums can also be requested as measures.
_FORMULAS = MEASURES | {name: (col, name) for name in (*SUMS, _TOTAL_NIGHTS)}


def formula(measure: str) -> Column:
    """Return a measure as an expression over columns named after its input sums."""
    function, *sums = _FORMULAS[measure]
    return function(*sums).alias(measure)


def evaluate(
    facts: DataFrame,
    measures: Sequence[str],
    group_by: Sequence[str],
    filters: Filters | None = None,
    regions: DataFrame | None = None,
    calendar: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute `measures` for each combination of `group_by` that has a selected row in `facts`.

    Args:
        facts: One of the star schema's `figures` views.
        group_by: Date, region and market attributes. Each measure defines its own market, so
            grouping by market repeats the same values for every market.
        filters: Maps attributes to the value or collection of values to keep.
        regions: The regions to include. If omitted, `group_by` must contain `region_key`, and neither
            the other region attributes nor `share_of_total` can be used. A selection that names no
            region defaults to the published totals, or to the non-total regions if it uses
            `is_island`, to avoid double counting a total and its regions.
        calendar: If given, prior-year values are limited to the months in its `date_key`, so that a
            partial year is compared with the same months.
    """
    selection = _Selection(
        list(group_by),
        {name: _as_list(values) for name, values in (filters or {}).items()},
    )
    _validate_names(measures, _FORMULAS, "measure")
    _validate_names(
        selection.attributes,
        DATE_ATTRIBUTES + REGION_ATTRIBUTES + MARKET_ATTRIBUTES,
        "attribute",
    )
    required_sums = {name for measure in measures for name in _FORMULAS[measure][1:]}
    if regions is None and (_TOTAL_NIGHTS in required_sums or selection.needs_regions):
        raise ValueError("this selection needs the regions")
    if _TOTAL_NIGHTS in required_sums:
        required_sums.add("hotel_nights")
    sums = {
        name: definition for name, definition in SUMS.items() if name in required_sums
    }

    facts = facts.filter(
        _build_region_filter(selection, regions, _TOTAL_NIGHTS in required_sums)
    )
    per_region = _sum_per_region(facts, sums, selection, calendar, settings)
    build_cells = (
        _build_region_cells if "region_key" in group_by else _build_region_group_cells
    )
    cells = build_cells(
        per_region, sums, selection, regions, with_total=_TOTAL_NIGHTS in required_sums
    )
    return _expand_by_market(cells, selection).select(
        *group_by, *map(formula, measures)
    )


@dataclass(frozen=True)
class _Selection:
    by: list[str]
    filters: dict[str, list]

    @property
    def attributes(self) -> set[str]:
        return {*self.by, *self.filters}

    @property
    def needs_regions(self) -> bool:
        return "region_key" not in self.by or bool(
            self.attributes & {"territory", "region", "is_island"}
        )

    def grouped(self, attributes: Collection[str]) -> list[str]:
        return [name for name in self.by if name in attributes]

    def condition(self, attributes: Collection[str]) -> Column:
        predicates = (
            col(name).isin(values)
            for name, values in self.filters.items()
            if name in attributes
        )
        return reduce(and_, predicates, lit(True))

    def date_keys(self, lags: Sequence[int], extra_years: Sequence[int]) -> Column:
        """Translate the date filters into a pushdown predicate on `date_key`, covering each lag in years."""
        predicates = []
        if "year" in self.filters:
            years = (int(year) - lag for year in self.filters["year"] for lag in lags)
            predicates.append(months.in_years(*years, *extra_years))
        for name, to_date_key in {
            "date_key": lambda key: key.cast("int"),
            "date": months.key_of_date,
        }.items():
            if name in self.filters:
                keys = [
                    to_date_key(lit(value)) - 100 * lag
                    for value in self.filters[name]
                    for lag in lags
                ]
                predicates.append(col("date_key").isin(keys))
        return reduce(and_, predicates, lit(True))

    def regions(self, regions: DataFrame) -> DataFrame:
        selected = regions.filter(self.condition(REGION_ATTRIBUTES))
        if self.attributes & {"region_key", "region"}:
            return selected
        return selected.filter(
            "total_key <> region_key"
            if "is_island" in self.attributes
            else "total_key = region_key"
        )


def _build_region_filter(
    selection: _Selection, regions: DataFrame | None, with_total: bool
) -> Column:
    """Build a prefilter on `region_key` that keeps the selected regions and, if needed, their totals."""
    if regions is not None and set(selection.filters) & set(REGION_ATTRIBUTES):
        selected = (
            selection.regions(regions)
            .select("region_key", "total_key")
            .take(_MAX_INLINE_REGION_KEYS + 1)
        )
        if len(selected) <= _MAX_INLINE_REGION_KEYS:
            return col("region_key").isin(
                {key for row in selected for key in row[: 1 + with_total]} - {None}
            )
    return lit(True) if with_total else selection.condition(["region_key"])


def _sum_per_region(
    facts: DataFrame,
    sums: dict[str, FilteredSum],
    selection: _Selection,
    calendar: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Compute the sums per region and date grouping in one scan. `_selected` flags groups with a selected row."""
    lags = sorted({0, *(definition.years_back for definition in sums.values())})
    base_years = [settings.base_year] if "nights_base" in sums else []
    facts = facts.filter(selection.date_keys(lags, base_years))

    # Each row contributes to its own month and, shifted forward, to a later month's prior-year value.
    rows = facts.withColumn("_years_back", explode(lit(lags)) if any(lags) else lit(0))
    if any(lags):
        rows = rows.withColumn("date_key", expr("date_key + 100 * _years_back"))
        if calendar is not None:
            rows = filter_to_calendar(
                rows, calendar.filter(selection.date_keys([0], base_years))
            )
    date_columns = [name for name in DATE_ATTRIBUTES if name in selection.attributes]
    rows = rows.withColumns(
        {name: months.date_attribute(name, settings) for name in date_columns}
    )

    def build_predicate(definition: FilteredSum) -> Column:
        predicate = selection.condition(set(DATE_ATTRIBUTES) - set(definition.ignores))
        predicate &= expr(f"_years_back = {definition.years_back}")
        return predicate & definition.only(settings) if definition.only else predicate

    return rows.groupBy("region_key", *selection.grouped(DATE_ATTRIBUTES)).agg(
        bool_or(build_predicate(SUMS["hotel_nights"])).alias("_selected"),
        *(
            sum_where(build_predicate(definition), definition.column).alias(name)
            for name, definition in sums.items()
        ),
    )


def filter_to_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the rows whose `date_key` is in the calendar. Keys are yyyyMM, so fewer than 120,000 are broadcast."""
    return df.join(
        broadcast(calendar.select("date_key").distinct()), "date_key", "left_semi"
    )


def _build_region_cells(
    per_region: DataFrame,
    sums: dict[str, FilteredSum],
    selection: _Selection,
    regions: DataFrame | None,
    with_total: bool,
) -> DataFrame:
    """Build the selected cells when the grouping includes `region_key`."""
    cells = _sum_over_ignored_dates(per_region, ["region_key"], sums, selection)
    if regions is None:
        return cells.filter(selection.condition(["region_key"]))
    if not with_total:
        return cells.join(selection.regions(regions), "region_key")
    date_columns = selection.grouped(DATE_ATTRIBUTES)
    return join_related_region(
        cells,
        selection.regions(regions),
        "total_key",
        date_columns,
        total_nights="hotel_nights",
    )


def _build_region_group_cells(
    per_region: DataFrame,
    sums: dict[str, FilteredSum],
    selection: _Selection,
    regions: DataFrame,
    with_total: bool,
) -> DataFrame:
    """Build the selected cells by aggregating across regions, counting each parent total once per cell."""
    region_columns = selection.grouped(REGION_ATTRIBUTES)
    selected_regions = selection.regions(regions)
    bridge = selected_regions.selectExpr(
        *region_columns, "region_key", "true AS _is_own"
    )
    if with_total:
        bridge = bridge.union(
            selected_regions.selectExpr(
                *region_columns, "total_key", "false"
            ).distinct()
        )
    is_member = col("_is_own")
    totals = (
        [sum_where(~is_member, "hotel_nights").alias(_TOTAL_NIGHTS)]
        if with_total
        else []
    )
    cells = (
        salted_join(bridge, per_region, "region_key")
        .groupBy(*region_columns, *selection.grouped(DATE_ATTRIBUTES))
        .agg(
            bool_or(is_member & col("_selected")).alias("_selected"),
            *(sum_where(is_member, name).alias(name) for name in sums),
            *totals,
        )
    )
    return _sum_over_ignored_dates(cells, region_columns, sums, selection)


def _sum_over_ignored_dates(
    cells: DataFrame,
    region_columns: list[str],
    sums: dict[str, FilteredSum],
    selection: _Selection,
) -> DataFrame:
    """Roll up each sum over the date columns it ignores, then keep the selected cells.

    The calendar bounds the number of cells per region group, and all windows share one shuffle.
    """
    date_columns = selection.grouped(DATE_ATTRIBUTES)
    windows = {
        name: Window.partitionBy(
            *region_columns,
            *(column for column in date_columns if column not in definition.ignores),
        )
        for name, definition in sums.items()
        if selection.grouped(definition.ignores)
    }
    if windows and region_columns:
        cells = cells.repartition(*region_columns)
    return cells.withColumns(
        {name: F.sum(name).over(window) for name, window in windows.items()}
    ).filter("_selected")


def _expand_by_market(cells: DataFrame, selection: _Selection) -> DataFrame:
    if not selection.grouped(MARKET_ATTRIBUTES):
        return cells
    exploded = cells.withColumn("market_key", explode(lit(list(MARKETS))))
    return exploded.withColumn("market", recode("market_key", MARKETS)).filter(
        selection.condition(MARKET_ATTRIBUTES)
    )


def _as_list(value: object) -> list:
    return (
        list(value)
        if isinstance(value, Collection) and not isinstance(value, str)
        else [value]
    )


def _validate_names(
    names: Collection[str], valid_names: Collection[str], kind: str
) -> None:
    if unknown := sorted(set(names) - set(valid_names)):
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(valid_names)}"
        )

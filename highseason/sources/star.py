"""Star schema used by the analyses: two monthly fact tables and the region dimension."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from highseason.functions import months
from highseason.sources.schemas import (
    ALL_GUESTS,
    CELL_KEYS,
    INTERNATIONAL,
    REGION_MONTH_KEYS,
)
from highseason.sources.tables import Source, Tables


class Star:
    """Lazily loaded fact tables and region dimension.

    Totals are stored as rows: territory totals alongside their regions, and all-guest totals alongside the
    two markets. The `figures` views split measures into per-market columns, which can be summed safely.
    """

    def __init__(self, table: Callable[[str], DataFrame]):
        self._table = table

    @classmethod
    def open(cls, spark: SparkSession, source: "StarSource") -> "Star":
        return source if isinstance(source, Star) else cls(Tables(spark, source).read)

    def only(self, region_key: int | None) -> "Star":
        """Filter all tables to one region, or return self if `region_key` is None."""
        if region_key is None:
            return self
        return Star(
            lambda name: self._table(name).filter(col("region_key") == region_key)
        )

    def around(self, region_key: int | None) -> "Star":
        """Filter all tables to the territory containing a region, or return self if `region_key` is None."""
        if region_key is None:
            return self
        region = self.only(region_key).regions.first()
        if region is None:
            raise ValueError(f"there is no region with the key {region_key}")
        peers = self.regions.filter(col("territory") == region.territory)
        keys = peers.select(
            explode(array("region_key", "total_key")).alias("region_key")
        ).distinct()
        return Star(
            lambda name: (
                peers
                if name == "regions"
                else self._table(name).join(keys, "region_key", "semi")
            )
        )

    @cached_property
    def hotel(self) -> DataFrame:
        return self._table("stored_hotel")

    @cached_property
    def international(self) -> DataFrame:
        return self._table("stored_international")

    @cached_property
    def regions(self) -> DataFrame:
        return self._table("regions")

    @cached_property
    def members(self) -> DataFrame:
        """The region dimension, excluding territory totals."""
        return self.regions.filter("total_key <> region_key")

    @cached_property
    def calendar(self) -> DataFrame:
        """Distinct monthly `date_key` values present in either fact table."""
        return (
            self.hotel.select("date_key")
            .union(self.international.select("date_key"))
            .distinct()
        )

    @cached_property
    def hotel_figures(self) -> DataFrame:
        """All hotel fact rows, with `nights` and `guests` for all guests and `nights_intl` for international guests."""
        measures_df = self.hotel.selectExpr(
            *CELL_KEYS,
            f"if(market_key = {ALL_GUESTS}, overnight_stays, NULL) AS nights",
            f"if(market_key = {ALL_GUESTS}, travellers, NULL) AS guests",
            f"if(market_key = {INTERNATIONAL}, overnight_stays, NULL) AS nights_intl",
        )
        return _with_year_and_month(measures_df)

    @cached_property
    def all_guest_figures(self) -> DataFrame:
        return self.hotel_figures.filter(f"market_key = {ALL_GUESTS}")

    @cached_property
    def international_figures(self) -> DataFrame:
        """All international fact rows with their additive measures, excluding the published averages."""
        return _with_year_and_month(
            self.international.select(*REGION_MONTH_KEYS, "tourists", "spend_meur")
        )

    @cached_property
    def figures(self) -> DataFrame:
        """Union of both fact tables, with a null `market_key` on international rows.

        A union lets a single aggregation cover both tables and avoids join fan-out.
        """
        return self.hotel_figures.unionByName(
            self.international_figures, allowMissingColumns=True
        )

    def with_region(self, df: DataFrame) -> DataFrame:
        """Join region attributes, dropping rows whose region is not configured.

        The region dimension grows with the data, so let Spark decide whether it is small enough to broadcast.
        """
        return df.join(self.regions, "region_key")


StarSource = Source | Star


def _with_year_and_month(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumns({"year": months.year_of(), "month": months.month_of()})

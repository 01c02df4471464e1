"""Year and season configuration for the analyses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Season:
    """A set of calendar months, with a short name and a display label for reports."""

    name: str
    label: str
    months: tuple[int, ...]


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs. Months use the yyyyMM format.

    Attributes:
        base_year: The last normal year, used as the baseline for growth and recovery.
        report_year: The last complete year. The following year is the year in progress.
        history_from_year: The first year included in dashboards and trends.
        international_from_year: The first complete year of arrivals and spending data.
        forecast_from: The first month of forecast training data.
        pandemic: The first and last month in which the pandemic disrupted demand.
        peak, shoulder, low: The seasons, which together must cover each month exactly once.
    """

    base_year: int = 2019
    report_year: int = 2025
    history_from_year: int = 2015
    international_from_year: int = 2016
    forecast_from: int = 202204
    pandemic: tuple[int, int] = (202003, 202112)
    peak: Season = Season("Peak", "Peak (Jun-Sep)", (6, 7, 8, 9))
    shoulder: Season = Season("Shoulder", "Shoulder (Apr-May, Oct)", (4, 5, 10))
    low: Season = Season("Low", "Low (Nov-Mar)", (1, 2, 3, 11, 12))

    def __post_init__(self) -> None:
        if self.base_year >= self.report_year:
            raise ValueError("the base year must come before the report year")
        if sorted(month for season in self.seasons for month in season.months) != [
            *range(1, 13)
        ]:
            raise ValueError(
                "the seasons must hold each month from 1 to 12 exactly once"
            )

    @property
    def seasons(self) -> tuple[Season, Season, Season]:
        return self.peak, self.shoulder, self.low

    @property
    def pandemic_years(self) -> range:
        start_month, end_month = self.pandemic
        return range(start_month // 100, end_month // 100 + 1)

    @property
    def recovery_years(self) -> range:
        """The years from the base year through the report year, inclusive."""
        return range(self.base_year, self.report_year + 1)

    @property
    def recent_years(self) -> range:
        """The last three years through the report year, limited to those after the base year."""
        return self.recovery_years[1:][-3:]


DEFAULTS = Settings()

"""Seasonal tourism statistics on Spark: from raw downloads to a star schema, analytics and forecasts."""

from highseason.settings import Season, Settings
from highseason.sources.outputs import Output
from highseason.sources.star import Star

__all__ = ["Output", "Season", "Settings", "Star"]

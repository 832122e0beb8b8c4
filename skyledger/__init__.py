"""Load daily station readings from a web service into a validated star schema with Spark."""

from skyledger.feed import WEATHER, Feed
from skyledger.plans.workspace import Workspace

__all__ = ["WEATHER", "Feed", "Workspace"]

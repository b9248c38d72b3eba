"""The district configuration and how listings are matched to it.

The configuration has one row per district. Statistics are aggregated per area
first, so only one row per area meets it. Where single listings are filtered by
it, Spark chooses the join by the table's size and splits a hot area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_profile(districts: DataFrame, profile: str | None) -> DataFrame:
    return districts if profile is None else districts.where(F.col("profile") == profile)


def keep_configured(listings: DataFrame, districts: DataFrame, profile: str | None = "card") -> DataFrame:
    """Listings whose ``area`` equals a configured area exactly."""
    areas = of_profile(districts, profile).select("area").distinct()
    return listings.join(areas, "area", "left_semi").select(*listings.columns)

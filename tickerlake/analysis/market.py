"""Equal-weight index and breadth of each listing exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.enrich import attach_listings
from ..schema import return_column
from .returns import usable_returns

BASE_LEVEL = 100.0


def exchange_index(indicators: DataFrame, listings: DataFrame) -> DataFrame:
    """Per exchange and date: tickers with a return, how many rose and fell, their mean return and the index level.

    A ticker counts once on every exchange that lists it, however many
    listings it has there; tickers without a listing form the group NULL. The
    level is BASE_LEVEL compounded by the mean returns up to that date.

    The only window runs over the finished daily rows, one per exchange and date.
    """
    daily_return = F.col(return_column())
    memberships = listings.select("symbol", "listing_exchange").distinct()
    members = attach_listings(usable_returns(indicators).select("symbol", "date", return_column()), memberships)
    daily = members.groupBy("listing_exchange", "date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(daily_return > 0).alias("advancers"),
        F.count_if(daily_return < 0).alias("decliners"),
        F.avg(daily_return).alias("avg_return"),
    )
    so_far = Window.partitionBy("listing_exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_level", BASE_LEVEL * F.exp(F.sum(F.log1p("avg_return")).over(so_far)))

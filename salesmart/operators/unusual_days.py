"""Days whose revenue is unusual for their season and weekday.

The daily series is split into a level, a weekday part and a rest.  All three,
and the limit for the rest, are medians, which the unusual days themselves
hardly shift.  From the daily sums on there is one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import line_revenue, utc_date
from ..schemas import MONEY_SUM

HALF_WIDTH = 17  # days of the level on either side
LIMIT = 5  # times the median absolute rest
_EXACT = "decimal(38,6)"


def exact_median(values: Column) -> Column:
    """The median of an array of decimals; of an even number of values, the exact mean of the middle two."""
    ordered = F.sort_array(values)
    lower, upper = (F.get(ordered, F.floor((F.size(values) - less) / 2).cast("int")) for less in (1, 0))
    return ((lower + upper) * F.lit(0.5).cast("decimal(2,1)")).cast(_EXACT)


def daily_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue of every date from the first to the last with joined lines; 0 on dates without."""
    per_order = lines.groupBy(F.col("orders_code").alias("code")).agg(F.sum(line_revenue()).alias("_revenue"))
    found = orders.join(per_order, "code").groupBy(utc_date("order_date").alias("day")).agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"))
    span = found.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(found, "day", "left").select("day", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def revenue_unusual_days(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``day``, ``revenue``, ``expected_revenue`` and ``kind``, 'peak' or 'gap', of each unusual day."""
    around = Window.orderBy("day").rowsBetween(-HALF_WIDTH, HALF_WIDTH)
    series = daily_revenue(orders, lines).withColumn("_exact", F.col("revenue").cast(_EXACT))
    series = series.withColumn("_level", exact_median(F.collect_list("_exact").over(around)))
    series = series.withColumn("_off", F.col("_exact") - F.col("_level")).withColumn("_weekday", F.dayofweek("day"))
    weekdays = series.groupBy("_weekday").agg(exact_median(F.collect_list("_off")).alias("_part"))
    series = series.join(F.broadcast(weekdays), "_weekday").withColumn("_rest", F.col("_off") - F.col("_part"))  # seven rows
    usual = series.agg(exact_median(F.collect_list(F.abs("_rest"))).alias("_usual"))
    unusual = series.join(F.broadcast(usual), F.abs("_rest") > LIMIT * F.col("_usual"))  # one row
    return unusual.select("day", "revenue", (F.col("_level") + F.col("_part")).cast("decimal(38,4)").alias("expected_revenue"),
                          F.when(F.col("_rest") > 0, "peak").otherwise("gap").alias("kind"))

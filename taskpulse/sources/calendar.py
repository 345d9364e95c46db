"""Calendar dimension generated with Spark.

One row per day with ISO week, Monday-based day of week, year and quarter to
date flags and the age of the day relative to an ``as_of`` date.  The table
is tiny (hundreds of rows per year), so the facts join it by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def dim_dates(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    as_of: dt.date | str,
) -> DataFrame:
    """Calendar from ``start`` to ``end`` inclusive.

    ``is_ytd`` and ``is_qtd`` hold from the first day of the year or quarter
    of ``as_of`` through ``as_of``; ``age_days`` is positive in the past.
    ``billing_month`` equals ``year_month``: no separate billing rule exists.
    """
    start_c = F.lit(str(start)).cast("date")
    end_c = F.lit(str(end)).cast("date")
    asof_c = F.lit(str(as_of)).cast("date")
    days = spark.range(1).select(F.explode(F.sequence(start_c, end_c)).alias("date"))
    d = F.col("date")
    year_start = F.trunc(asof_c, "year")
    quarter_start = F.trunc(asof_c, "quarter")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("billing_month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        ((d >= year_start) & (d <= asof_c)).alias("is_ytd"),
        ((d >= quarter_start) & (d <= asof_c)).alias("is_qtd"),
        F.datediff(asof_c, d).alias("age_days"),
    )

"""Station views: one station is one tax id (``cnpj``, neither null nor empty).

One tax id may hold a large share of all rows, so every operator here aggregates
with map-side combining first; per-station windows only run over rows already
reduced to one per (station, brand) or (station, fuel, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aferir.functions import is_station
from aferir.operators.joins import broadcast_if_small

ATTRIBUTES = ("revenda", "regiao", "uf", "cidade", "bairro", "cep", "bandeira")


def latest_attributes(clean: DataFrame) -> DataFrame:
    """Per station: first and last survey dates, rows, and each descriptive attribute
    as of the last date (the greatest non-null value among that date's rows).

    Dates and counts come first, from an aggregate that holds a few numbers per station.
    Only rows of a station's last date then take part in the search for its greatest values.
    """
    surveyed = clean.where(is_station("cnpj"))
    seen = surveyed.groupBy("cnpj").agg(
        F.min("data_coleta").alias("first_seen"),
        F.max("data_coleta").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    seen = broadcast_if_small(seen)
    latest = surveyed.join(seen, "cnpj").where(F.col("data_coleta").eqNullSafe(F.col("last_seen")))
    return latest.groupBy("cnpj", "first_seen", "last_seen", "rows").agg(*[F.max(a).alias(a) for a in ATTRIBUTES])


def brand_history(clean: DataFrame) -> DataFrame:
    """For stations seen under two or more brands: each brand's date range and rows,
    the station's brand count, and the brand's order of first appearance."""
    per_brand = (
        clean.where(is_station("cnpj") & F.col("bandeira").isNotNull())
        .groupBy("cnpj", "bandeira")
        .agg(
            F.min("data_coleta").alias("first_seen"),
            F.max("data_coleta").alias("last_seen"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    station = Window.partitionBy("cnpj")
    return (
        per_brand.withColumn("brands", F.count(F.lit(1)).over(station))
        .where(F.col("brands") >= 2)
        .withColumn("brand_order", F.rank().over(station.orderBy("first_seen")))
    )


def survey_frequency(clean: DataFrame) -> DataFrame:
    """Per station: rows, distinct dates, fuels and source periods, date range, and
    its share of all clean rows that have a station.

    The share's denominator is a scalar subquery planned with the query.
    """
    stations = clean.where(is_station("cnpj"))
    total = stations.select(F.count(F.lit(1))).scalar()
    period = F.when(
        F.col("ano_ref").isNotNull() & F.col("semestre_ref").isNotNull(),
        F.struct("ano_ref", "semestre_ref"),
    )
    return (
        stations.groupBy("cnpj")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("data_coleta").alias("survey_dates"),
            F.count_distinct("produto").alias("products"),
            F.count_distinct(period).alias("periods"),
            F.min("data_coleta").alias("first_seen"),
            F.max("data_coleta").alias("last_seen"),
        )
        .withColumn("share", F.col("rows") / total)
    )


def price_changes(clean: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Per (station, fuel): distinct survey dates, price changes between successive
    dates (rises and falls), and first and last day prices with their dates.

    The day price is the mean of the date's rows. Rows are first reduced to one per
    (station, fuel, date), so the ordered window sees at most one row per day.
    """
    key = ["cnpj", "produto"]
    day = (
        clean.where(is_station("cnpj"))
        .groupBy(*key, "data_coleta")
        .agg(F.avg("valor_venda").alias("__p"))
    )
    series = Window.partitionBy(*key).orderBy("data_coleta")
    step = F.col("__p") - F.lag("__p").over(series)
    stepped = day.withColumn("__d", step)
    return stepped.groupBy(*key).agg(
        F.count(F.lit(1)).alias("dates"),
        F.count_if(F.abs("__d") > tolerance).alias("changes"),
        F.count_if(F.col("__d") > tolerance).alias("rises"),
        F.count_if(F.col("__d") < -tolerance).alias("falls"),
        F.min_by("__p", "data_coleta").alias("first_price"),
        F.max_by("__p", "data_coleta").alias("last_price"),
        F.min("data_coleta").alias("first_date"),
        F.max("data_coleta").alias("last_date"),
    )


def brand_switches(clean: DataFrame) -> DataFrame:
    """Dated brand changes per station: one row per survey date on which the
    station's brand differs from its brand on its previous survey date.

    A day's brand is the greatest non-null brand (by code point) reported for the
    station that day. Rows are first reduced to one per (station, date), so the
    ordered window holds at most one row per survey day of a station.
    """
    days = (
        clean.where(is_station("cnpj") & F.col("bandeira").isNotNull())
        .groupBy("cnpj", "data_coleta")
        .agg(F.max("bandeira").alias("to_brand"))
    )
    series = Window.partitionBy("cnpj").orderBy("data_coleta")
    stepped = days.select(
        "cnpj",
        F.col("data_coleta").alias("switch_date"),
        F.lag("data_coleta").over(series).alias("previous_date"),
        F.lag("to_brand").over(series).alias("from_brand"),
        "to_brand",
    )
    return stepped.where(
        F.col("from_brand").isNotNull() & (F.col("from_brand") != F.col("to_brand"))
    )


def survey_regularity(clean: DataFrame) -> DataFrame:
    """Per (station, fuel): survey dates, the gaps in days between successive dates
    (median, linearly interpolated, and longest), and the date range; null gaps for
    a single date. Rows are reduced to one per (station, fuel, date) before the
    ordered window, and each group's gaps are at most its number of dates."""
    key = ["cnpj", "produto"]
    days = clean.where(is_station("cnpj")).select(*key, "data_coleta").distinct()
    series = Window.partitionBy(*key).orderBy("data_coleta")
    gaps = days.withColumn("__gap", F.datediff("data_coleta", F.lag("data_coleta").over(series)))
    return gaps.groupBy(*key).agg(
        F.count(F.lit(1)).alias("dates"),
        F.percentile("__gap", 0.5).alias("median_gap_days"),
        F.max("__gap").alias("longest_gap_days"),
        F.min("data_coleta").alias("first_date"),
        F.max("data_coleta").alias("last_date"),
    )

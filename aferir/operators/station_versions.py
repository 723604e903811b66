"""A station's attributes over time, and prices with the attributes valid on their date.

A station is one tax id (``cnpj``, neither null nor empty). One of them may hold a large share
of all rows, so rows are first reduced to one per station and date; only then are they ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aferir.functions import fold, is_station

ATTRIBUTES = ("revenda", "uf", "cidade", "bairro", "cep", "bandeira")


def station_versions(clean: DataFrame) -> DataFrame:
    """One row per station and period in which its ``ATTRIBUTES`` stayed the same.

    Text is compared in folded form, and empty text is no value. A date's value is the
    greatest one among that date's rows; a date without one takes that of the nearest earlier
    date, else of the nearest later one. ``version`` counts from 1; ``valid_to`` is the day
    before the next version, null for the last; ``survey_dates`` are the dates behind it.
    """
    values = {a: F.nullif(fold(a), F.lit("")) for a in ATTRIBUTES}
    reports = clean.where(is_station("cnpj")).select("cnpj", "data_coleta", *ATTRIBUTES).distinct()
    days = reports.withColumns(values).groupBy("cnpj", "data_coleta").agg(*[F.max(a).alias(a) for a in ATTRIBUTES])

    dates = Window.partitionBy("cnpj").orderBy("data_coleta")
    before = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Without an earlier value, the station's first one is the nearest later one. A frame from
    # each row to the end would be read anew for every row.
    whole = dates.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = days.withColumns(
        {a: F.coalesce(F.last(a, True).over(before), F.first(a, True).over(whole)) for a in ATTRIBUTES}
    ).withColumn("state", F.struct(*ATTRIBUTES))
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(dates))
    runs = known.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(before).cast("int"))
    found = runs.groupBy("cnpj", "version").agg(
        F.min("data_coleta").alias("valid_from"), F.count("*").alias("survey_dates"), F.first("state").alias("state")
    )
    following = F.lead("valid_from").over(Window.partitionBy("cnpj").orderBy("version"))
    return found.select(
        "cnpj", "version", "valid_from", F.date_sub(following, 1).alias("valid_to"), "survey_dates", "state.*"
    )


def with_station_version(prices: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to each price the ``version`` of its station that is valid on ``data_coleta``, and
    that version's attributes as ``station_<name>``; every price stays one row.

    A price before its station's first version gets the first one, a price without a known
    station nulls. The version is looked up once per station and date, by passing versions and
    dates in order, and then joined by equality, so no price is compared with several versions.
    """
    attributes = F.struct("version", *[F.col(a).alias(f"station_{a}") for a in ATTRIBUTES]).alias("found")
    starts = versions.select("cnpj", F.col("valid_from").alias("data_coleta"), attributes)
    dates = prices.select("cnpj", "data_coleta").where("cnpj is not null and data_coleta is not null").distinct()
    # Dates and the starts of versions in one order; rows of one day see each other.
    days = Window.partitionBy("cnpj").orderBy("data_coleta")
    upto = days.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = days.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lookup = (
        starts.unionByName(dates.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .withColumn("found", F.coalesce(F.last("found", True).over(upto), F.first("found", True).over(whole)))
        .where("asked and found is not null")
        .select("cnpj", "data_coleta", "found")
    )
    return prices.join(lookup, ["cnpj", "data_coleta"], "left").select(
        *[prices[name] for name in prices.columns], "found.*"
    )

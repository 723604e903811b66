"""How prices move: from week to week within a city, with purchase costs, and from here on.

Every operator takes clean rows (see ``clean.clean_prices``) and first reduces them to one row
per station and week, or per state or fuel and month, before anything is ordered.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aferir.functions import fold, is_station, month_start
from aferir.operators.prices import correlation, exact_mean

MARKET = ["uf", "cidade", "produto"]
TOLERANCE = 1e-7  # smaller differences between prices are rounding
MONTHS_FITTED = 24


def weekly_moves(clean: DataFrame) -> DataFrame:
    """Each station's price move in each week for which it also has a price in the week before:
    ``uf``, ``cidade``, ``produto``, ``cnpj``, ``week`` (its Monday) and ``move`` (1 for a
    rise, -1 for a fall, else 0). A station's price is the mean of its rows in the week."""
    week = F.date_trunc("week", F.col("data_coleta")).cast("date")
    prices = (
        clean.where(is_station("cnpj"))
        .groupBy(*MARKET, "cnpj", week.alias("week"))
        .agg(exact_mean().alias("price"))
    )
    visits = Window.partitionBy(*MARKET, "cnpj").orderBy("week")
    step = F.col("price") - F.lag("price").over(visits)
    move = F.when(step > TOLERANCE, 1).when(step < -TOLERANCE, -1).otherwise(0)
    steps = prices.withColumns({"move": move, "since": F.datediff("week", F.lag("week").over(visits))})
    return steps.where("since = 7").select(*MARKET, "cnpj", "week", "move")


def change_synchrony(clean: DataFrame) -> DataFrame:
    """Per city, fuel and week: the ``stations`` with a price in this and the week before, how
    many of them went up or down, and the shares that changed and that moved the same way."""
    found = weekly_moves(clean).groupBy(*MARKET, "week").agg(
        F.count("*").alias("stations"), F.count_if(F.col("move") == 1).alias("rises"), F.count_if(F.col("move") == -1).alias("falls")
    )
    return found.withColumns(
        {
            "changed_share": (F.col("rises") + F.col("falls")) / F.col("stations"),
            "same_direction_share": F.greatest("rises", "falls") / F.col("stations"),
        }
    )


def price_leaders(clean: DataFrame, weeks: int = 8) -> DataFrame:
    """Per station, city and fuel: its price ``changes``, how many changes of other stations in
    the same direction ``followed`` them within ``weeks`` weeks, how many it was ``following``,
    and the share of the former (``lead_share``, null without any).

    Changes are not paired: those of all stations are counted per week, and a station's own are
    taken off, so a city with very many stations costs no more than their changes.
    """
    # Days since a Monday, so that ranges of weeks are ranges of whole numbers.
    number = F.datediff("week", F.lit(datetime.date(1970, 1, 5))) / 7
    changes = weekly_moves(clean).where("move != 0").withColumn("number", number.cast("int"))
    side = [*MARKET, "move"]

    def around(series, count: str) -> dict:
        ordered = series.orderBy("number")
        return {
            f"{count}_later": F.coalesce(F.sum(count).over(ordered.rangeBetween(1, weeks)), F.lit(0)),
            f"{count}_earlier": F.coalesce(F.sum(count).over(ordered.rangeBetween(-weeks, -1)), F.lit(0)),
        }

    totals = changes.groupBy(*side, "number").agg(F.count("*").alias("everyone"))
    totals = totals.withColumns(around(Window.partitionBy(*side), "everyone"))
    own = changes.withColumn("own", F.lit(1)).withColumns(around(Window.partitionBy(*side, "cnpj"), "own"))
    same = [own[name].eqNullSafe(totals[name]) for name in (*side, "number")]
    found = own.join(totals, same).groupBy(*[own[name] for name in MARKET], "cnpj").agg(
        F.count("*").alias("changes"),
        F.sum(F.col("everyone_later") - F.col("own_later")).alias("followed"),
        F.sum(F.col("everyone_earlier") - F.col("own_earlier")).alias("following"),
    )
    return found.withColumn("lead_share", F.try_divide("followed", F.col("followed") + F.col("following")))


def purchase_pass_through(clean_with_purchase: DataFrame, lags: int = 3) -> DataFrame:
    """Per state, fuel and lag in months: how changes of the mean sale price follow changes of
    the mean purchase price (``valor_compra``) that many months earlier.

    ``pass_through`` is the least-squares slope over the ``pairs`` of changes (three at least),
    ``correlation`` Pearson's; ``strongest`` marks the lag with the greatest correlation.
    Changes are between neighbouring calendar months. What does not vary has no slope, and what
    does not vary on either side no correlation.
    """
    market = ["uf", "produto"]
    number = F.year("data_coleta") * 12 + F.month("data_coleta")
    months = clean_with_purchase.groupBy(*market, number.alias("number")).agg(
        exact_mean().alias("sale"), exact_mean("valor_compra").alias("purchase")
    )
    series = Window.partitionBy(*market).orderBy("number")

    def earlier(name: str, by: int):
        return F.max(name).over(series.rangeBetween(-by, -by))

    changes = months.select(
        *market, "number", *[(F.col(name) - earlier(name, 1)).alias(name) for name in ("sale", "purchase")]
    )
    changes = changes.select(*market, "sale", *[earlier("purchase", lag).alias(f"cost_{lag}") for lag in range(lags + 1)])
    cases = [F.struct(F.lit(lag).alias("lag"), F.col(f"cost_{lag}").alias("cost")) for lag in range(lags + 1)]
    pairs = changes.select(*market, "sale", F.inline(F.array(*cases))).where("sale is not null and cost is not null")
    varies = {name: F.max(name) - F.min(name) > TOLERANCE for name in ("sale", "cost")}
    fitted = pairs.groupBy(*market, "lag").agg(
        F.count("*").alias("pairs"),
        F.when(varies["cost"], F.regr_slope("sale", "cost")).alias("pass_through"),
        F.when(varies["cost"] & varies["sale"], correlation("sale", "cost")).alias("correlation"),
    )
    best = F.max("correlation").over(Window.partitionBy(*market))
    return fitted.where("pairs >= 3").withColumn("strongest", F.coalesce(F.col("correlation") == best, F.lit(False)))


def monthly_forecast(clean: DataFrame, cutoff: datetime.date, months: int = 6) -> DataFrame:
    """Each fuel's mean sale price in the ``months`` months from ``cutoff`` (the first day of a
    month) on, with the actual means where known.

    The model is a straight line through the fuel's monthly means, each weighted by its rows,
    over the last ``MONTHS_FITTED`` months up to its latest one before the cutoff; a fuel
    surveyed in a single month keeps its mean. Only rows dated before the cutoff are used.
    """
    reduced = clean.groupBy("produto", month_start("data_coleta").alias("month")).agg(
        F.count("*").alias("n"), F.sum("valor_venda").alias("total")
    )
    means = reduced.groupBy(fold("produto").alias("produto"), "month").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("price")
    )
    start = F.lit(cutoff)
    ahead = F.months_between("month", start).cast("int")  # 0 is the first month to forecast
    past = means.where(F.col("month") < start).withColumn("x", ahead)
    latest = F.max("x").over(Window.partitionBy("produto"))
    past = past.withColumn("latest", latest).where(F.col("x") > F.col("latest") - MONTHS_FITTED)
    n, x, y = F.col("n"), F.col("x"), F.col("price")
    sums = past.groupBy("produto").agg(
        (F.sum(n * x) / F.sum(n)).alias("mean_x"),
        (F.sum(n * y) / F.sum(n)).alias("mean_y"),
        (F.sum(n * x * x) / F.sum(n)).alias("mean_xx"),
        (F.sum(n * x * y) / F.sum(n)).alias("mean_xy"),
        F.count("*").alias("points"),
    )
    spread = F.col("mean_xx") - F.col("mean_x") ** 2
    slope = F.when(F.col("points") > 1, (F.col("mean_xy") - F.col("mean_x") * F.col("mean_y")) / spread).otherwise(0.0)
    steps = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("step")
    future = sums.select("produto", "mean_x", "mean_y", slope.alias("slope"), steps).select(
        "produto",
        F.add_months(start, F.col("step")).alias("month"),
        (F.col("mean_y") + F.col("slope") * (F.col("step") - F.col("mean_x"))).alias("forecast_price"),
    )
    actual = means.where(F.col("month") >= start).select("produto", "month", F.col("price").alias("actual_price"))
    return future.join(actual, ["produto", "month"], "left")

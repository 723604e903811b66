"""Price analytics over clean survey rows.

Every operator here takes clean rows (see ``clean.clean_prices``) and counts each
row, duplicates included; text compares exactly. Aggregations pre-aggregate on
the map side, and windows run only over already-aggregated rows, whose number is
bounded by the groups (states, cities, fuels, months, stations), not by the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aferir.columns import ETHANOL, GASOLINE, UNBRANDED
from aferir.functions import half_of, is_station, month_start, period_index
from aferir.operators.joins import broadcast_if_small
from aferir.operators.quantiles import exact_quantiles


# Exact type for prices: the parsed doubles come from decimal text, and a cast
# to decimal recovers that text's value, so sums and means are exact and equal
# means compare equal when ranking.
EXACT_PRICE = "decimal(28,9)"


LARGEST_PRICE = 1e18


def comparable_price(name: str = "valor_venda") -> Column:
    """The price as a decimal, for comparison with fences computed from most prices; one beyond
    the type's range compares like the largest price. Means use ``exact_mean``."""
    inside = F.greatest(F.lit(-LARGEST_PRICE), F.least(F.col(name), F.lit(LARGEST_PRICE)))
    return F.when(F.col(name).isNotNull(), inside).cast(EXACT_PRICE)


def exact_mean(name: str = "valor_venda", minus: str | None = None) -> Column:
    """Mean price (less another price, if ``minus`` names one), rounded to a double only at the
    end, so that equal means are equal whatever the order of the rows. A group holding a price
    beyond the exact type is averaged in doubles."""
    exact, plain = F.col(name).try_cast(EXACT_PRICE), F.col(name)
    if minus:
        exact, plain = exact - F.col(minus).try_cast(EXACT_PRICE), plain - F.col(minus)
    beyond = F.count_if(plain.isNotNull() & exact.isNull())
    return F.coalesce(F.when(beyond == 0, F.try_avg(exact)).cast("double"), F.avg(plain))


def correlation(one: str, other: str) -> Column:
    """Pearson's correlation, null where one side does not vary (``F.corr`` fails there)."""
    return F.try_divide(F.covar_pop(one, other), F.stddev_pop(one) * F.stddev_pop(other))


def with_half_year(clean: DataFrame) -> DataFrame:
    """Add ``ano`` and ``semestre``: the half-year of the survey date."""
    return clean.withColumns(
        {"ano": F.year("data_coleta"), "semestre": half_of("data_coleta")}
    )


def _stations() -> Column:
    return F.count_distinct(F.when(is_station("cnpj"), F.col("cnpj")))


def summary_by_state_period(clean: DataFrame) -> DataFrame:
    """Rows, stations, mean, min, max and sample standard deviation of the price
    per (uf, produto, ano, semestre)."""
    return (
        with_half_year(clean)
        .groupBy("uf", "produto", "ano", "semestre")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _stations().alias("stations"),
            F.avg("valor_venda").alias("avg_price"),
            F.min("valor_venda").alias("min_price"),
            F.max("valor_venda").alias("max_price"),
            F.stddev_samp("valor_venda").alias("stddev_price"),
        )
    )


def summary_by_city_month(clean: DataFrame) -> DataFrame:
    """Rows, stations, mean, min, max and spread of the price per
    (uf, cidade, produto, month)."""
    return (
        clean.withColumn("month", month_start("data_coleta"))
        .groupBy("uf", "cidade", "produto", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _stations().alias("stations"),
            F.avg("valor_venda").alias("avg_price"),
            F.min("valor_venda").alias("min_price"),
            F.max("valor_venda").alias("max_price"),
        )
        .withColumn("spread", F.col("max_price") - F.col("min_price"))
    )


def dispersion_by_city_month(clean: DataFrame) -> DataFrame:
    """Per (uf, cidade, produto, month): rows, mean price, sample standard
    deviation and coefficient of variation (deviation over mean; null for a single
    row or a zero mean), to find markets with unusual price spread."""
    return (
        clean.withColumn("month", month_start("data_coleta"))
        .groupBy("uf", "cidade", "produto", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("valor_venda").alias("avg_price"),
            F.stddev_samp("valor_venda").alias("stddev_price"),
        )
        .withColumn(
            "cv",
            F.when(F.col("avg_price") != 0, F.col("stddev_price") / F.col("avg_price")),
        )
    )


def approx_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per (produto, ano, semestre).

    Each value is a price of the group with rank error about ``1 / accuracy``;
    memory per group is bounded by ``accuracy``, not by the group's size.
    """
    q = F.percentile_approx("valor_venda", [0.1, 0.5, 0.9], accuracy)
    return (
        with_half_year(clean)
        .groupBy("produto", "ano", "semestre")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select(
            "produto",
            "ano",
            "semestre",
            "rows",
            F.col("__q")[0].alias("p10"),
            F.col("__q")[1].alias("p50"),
            F.col("__q")[2].alias("p90"),
        )
    )


def approx_stations(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++, relative standard deviation ``rsd``) of
    distinct stations per (uf, ano, semestre)."""
    return (
        with_half_year(clean)
        .groupBy("uf", "ano", "semestre")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(F.when(is_station("cnpj"), F.col("cnpj")), rsd).alias(
                "stations"
            ),
        )
    )


def ethanol_gasoline_ratio(clean: DataFrame) -> DataFrame:
    """Per (uf, month) with both fuels: mean ethanol and gasoline prices and their ratio."""
    is_e, is_g = F.col("produto") == ETHANOL, F.col("produto") == GASOLINE
    return (
        clean.where(F.col("produto").isin(ETHANOL, GASOLINE))
        .withColumn("month", month_start("data_coleta"))
        .groupBy("uf", "month")
        .agg(
            F.count_if(is_e).alias("ethanol_rows"),
            F.count_if(is_g).alias("gasoline_rows"),
            F.avg(F.when(is_e, F.col("valor_venda"))).alias("ethanol_avg"),
            F.avg(F.when(is_g, F.col("valor_venda"))).alias("gasoline_avg"),
        )
        .where((F.col("ethanol_rows") > 0) & (F.col("gasoline_rows") > 0))
        .withColumn("ratio", F.try_divide("ethanol_avg", "gasoline_avg"))
    )


def ethanol_gasoline_correlation(clean: DataFrame) -> DataFrame:
    """Per (uf, month): stations that sold both ethanol and gasoline that month, and
    the Pearson correlation across those stations between their mean ethanol and
    mean gasoline prices (null for fewer than two stations or no variation).

    Rows are first reduced to one per (station, month) with both means, so the
    correlation aggregates one row per station."""
    is_e, is_g = F.col("produto") == ETHANOL, F.col("produto") == GASOLINE
    per_station = (
        clean.where(is_station("cnpj") & F.col("produto").isin(ETHANOL, GASOLINE))
        .withColumn("month", month_start("data_coleta"))
        .groupBy("uf", "month", "cnpj")
        .agg(
            F.avg(F.when(is_e, F.col("valor_venda"))).alias("__e"),
            F.avg(F.when(is_g, F.col("valor_venda"))).alias("__g"),
        )
        .where(F.col("__e").isNotNull() & F.col("__g").isNotNull())
    )
    return per_station.groupBy("uf", "month").agg(
        F.count(F.lit(1)).alias("stations"),
        correlation("__e", "__g").alias("correlation"),
    )


def brand_comparison(clean: DataFrame) -> DataFrame:
    """Each brand's mean price against the mean of all rows, per fuel and half-year,
    with the brand's rank (1 cheapest, ties share a rank)."""
    group = ["produto", "ano", "semestre"]
    exact = F.col("valor_venda").try_cast(EXACT_PRICE)
    per_brand = (
        with_half_year(clean)
        .groupBy(*group, "bandeira")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            # Null if a price or the sum is beyond the exact type.
            F.when(F.count_if(exact.isNull()) == 0, F.try_sum(exact)).try_cast(EXACT_PRICE).alias("__sum"),
            F.sum("valor_venda").alias("__plain"),
        )
    )
    whole = Window.partitionBy(*group)
    rows = F.sum("rows").over(whole)
    all_exact = F.when(F.count_if(F.col("__sum").isNull()).over(whole) == 0, F.try_sum("__sum").over(whole))
    with_all = per_brand.withColumn(
        "__all",
        F.coalesce((all_exact.try_cast(EXACT_PRICE) / rows).cast("double"), F.sum("__plain").over(whole) / rows),
    )
    brands = with_all.where(F.col("bandeira").isNotNull()).withColumn(
        "__mean", F.coalesce((F.col("__sum") / F.col("rows")).cast("double"), F.col("__plain") / F.col("rows"))
    )
    return brands.select(
        *group,
        "bandeira",
        "rows",
        F.col("__mean").alias("avg_price"),
        F.col("__all").alias("all_avg"),
        (F.col("__mean") - F.col("__all")).alias("diff"),
        F.rank().over(whole.orderBy("__mean")).alias("brand_rank"),
    )


def half_year_change(clean: DataFrame) -> DataFrame:
    """Per (uf, produto, half-year): mean price and its change from the immediately
    preceding half-year (null when that half-year has no rows)."""
    per_half = (
        with_half_year(clean)
        .groupBy("uf", "produto", "ano", "semestre")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("valor_venda").alias("avg_price"))
        .withColumn("__idx", period_index("ano", "semestre"))
    )
    series = Window.partitionBy("uf", "produto").orderBy("__idx")
    prev = F.when(
        F.lag("__idx").over(series) == F.col("__idx") - 1, F.lag("avg_price").over(series)
    )
    return per_half.withColumn("prev_avg_price", prev).select(
        "uf",
        "produto",
        "ano",
        "semestre",
        "rows",
        "avg_price",
        "prev_avg_price",
        F.try_divide(100 * (F.col("avg_price") - F.col("prev_avg_price")), F.col("prev_avg_price")).alias(
            "change_pct"
        ),
    )


def monthly_index(clean: DataFrame) -> DataFrame:
    """Per (produto, month): mean price and an index, 100 at the fuel's first month."""
    per_month = (
        clean.withColumn("month", month_start("data_coleta"))
        .groupBy("produto", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("valor_venda").alias("avg_price"))
    )
    fuel = Window.partitionBy("produto")
    return per_month.select(
        "produto",
        "month",
        "rows",
        "avg_price",
        F.min("month").over(fuel).alias("base_month"),
        F.try_divide(100 * F.col("avg_price"), F.min_by("avg_price", "month").over(fuel)).alias(
            "price_index"
        ),
    )


def cheapest_stations(clean: DataFrame, k: int = 5, month=None) -> DataFrame:
    """For one month (default: the latest month of the clean rows), the stations
    ranked ``k`` or better by mean price within each (uf, cidade, produto), ties at
    rank ``k`` included.

    The default month is a scalar subquery, so it is planned with the query and
    never comes back to the driver. The rank filter lets Spark keep only the best
    ``k`` ranks per city before the window's shuffle completes.
    """
    if month is None:
        target = clean.select(F.max(month_start("data_coleta"))).scalar()
    else:
        target = F.lit(month).cast("date")
    station_means = (
        clean.where(is_station("cnpj") & F.col("cidade").isNotNull())
        .withColumn("month", month_start("data_coleta"))
        .where(F.col("month") == target)
        .groupBy("uf", "cidade", "produto", "month", "cnpj")
        .agg(F.count(F.lit(1)).alias("rows"), exact_mean().alias("__mean"))
    )
    city = Window.partitionBy("uf", "cidade", "produto").orderBy("__mean")
    ranked = station_means.withColumn("price_rank", F.rank().over(city))
    return ranked.where(F.col("price_rank") <= k).select(
        "uf", "cidade", "produto", "month", "cnpj", "rows",
        F.col("__mean").alias("avg_price"), "price_rank",
    )


def station_rank(clean: DataFrame) -> DataFrame:
    """Every station ranked by mean price within its (uf, cidade, produto, half-year),
    with its relative position from 0 (cheapest) to 1."""
    group = ["uf", "cidade", "produto", "ano", "semestre"]
    means = (
        with_half_year(clean.where(is_station("cnpj") & F.col("cidade").isNotNull()))
        .groupBy(*group, "cnpj")
        .agg(F.count(F.lit(1)).alias("rows"), exact_mean().alias("__mean"))
    )
    whole = Window.partitionBy(*group)
    ranked = means.select(
        *group,
        "cnpj",
        "rows",
        F.col("__mean").alias("avg_price"),
        F.rank().over(whole.orderBy("__mean")).alias("price_rank"),
        F.count(F.lit(1)).over(whole).alias("stations"),
    )
    return ranked.withColumn(
        "percentile",
        F.when(F.col("stations") == 1, F.lit(0.0)).otherwise(
            (F.col("price_rank") - 1) / (F.col("stations") - 1)
        ),
    )


def outliers(clean: DataFrame, f: float = 3.0) -> DataFrame:
    """Rows whose price lies outside ``[q1 - f*IQR, q3 + f*IQR]`` of their fuel and
    half-year, with the exact quartiles and the side. Quartiles and fences are
    computed in decimal arithmetic, so a price exactly on a fence is not flagged.

    The quartiles table has one row per (fuel, half-year); it is broadcast after a
    size check, so the rows are never shuffled by a key with a few huge groups.
    """
    group = ["produto", "ano", "semestre"]
    rows = with_half_year(clean).withColumn("__price", comparable_price())
    quartiles = broadcast_if_small(
        exact_quantiles(rows, group, "__price", {"__q1": 0.25, "__q3": 0.75})
    )
    factor = F.lit(f).cast("decimal(12,6)")
    iqr = F.col("__q3") - F.col("__q1")
    side = F.when(F.col("__price") < F.col("__q1") - factor * iqr, F.lit("low")).when(
        F.col("__price") > F.col("__q3") + factor * iqr, F.lit("high")
    )
    return (
        rows.join(quartiles, group)
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select(
            "cnpj",
            "uf",
            "cidade",
            "produto",
            "data_coleta",
            "valor_venda",
            "ano",
            "semestre",
            F.col("__q1").cast("double").alias("q1"),
            F.col("__q3").cast("double").alias("q3"),
            "side",
        )
    )


def brand_station_share(clean: DataFrame) -> DataFrame:
    """Distinct stations per (uf, bandeira, half-year) and their share of the state's
    stations under any brand that half-year.

    One grouping-sets aggregation yields the distinct (station, brand) pairs and the
    distinct stations per state together (one scan, one shuffle); counting them is a
    second, small aggregation, and a window over that small table attaches each
    state's count to its brands.
    """
    keys = ["uf", "ano", "semestre", "cnpj", "bandeira"]
    distinct = (
        with_half_year(clean.where(is_station("cnpj") & F.col("bandeira").isNotNull()))
        .groupingSets([keys, keys[:4]], *keys)
        .agg(F.grouping_id().alias("__gid"))
    )
    counted = distinct.groupBy("uf", "ano", "semestre", "bandeira", "__gid").agg(
        F.count(F.lit(1)).alias("__stations")
    )
    state = Window.partitionBy("uf", "ano", "semestre")
    both = counted.withColumn(
        "state_stations", F.max(F.when(F.col("__gid") == 1, F.col("__stations"))).over(state)
    )
    return both.where(F.col("__gid") == 0).select(
        "uf",
        "bandeira",
        "ano",
        "semestre",
        F.col("__stations").alias("stations"),
        "state_stations",
        (F.col("__stations") / F.col("state_stations")).alias("share"),
    )


def purchase_margin(clean_with_purchase: DataFrame) -> DataFrame:
    """Per (uf, produto, half-year), over clean rows whose purchase price
    (``valor_compra``) is known: rows, mean sale and purchase prices, mean margin
    (sale minus purchase) and the margin as a percentage of the mean purchase price."""
    rows = with_half_year(clean_with_purchase.where(F.col("valor_compra").isNotNull()))
    agg = rows.groupBy("uf", "produto", "ano", "semestre").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_mean().alias("avg_sale"),
        exact_mean("valor_compra").alias("avg_purchase"),
        exact_mean(minus="valor_compra").alias("avg_margin"),
    )
    return agg.select(
        "uf",
        "produto",
        "ano",
        "semestre",
        "rows",
        "avg_sale",
        "avg_purchase",
        "avg_margin",
        F.try_divide(100 * F.col("avg_margin"), F.col("avg_purchase")).alias("margin_pct"),
    )


def price_position(clean: DataFrame) -> DataFrame:
    """Per station, city, fuel and month: the station's mean price against the
    exact median price of all rows of its (uf, cidade, produto, month), as a ratio
    and a difference. Medians come from the distributed histogram, so a busy
    city is never sorted in one task; the median table is broadcast after a size
    check, otherwise joined by shuffle."""
    group = ["uf", "cidade", "produto", "month"]
    rows = clean.where(F.col("cidade").isNotNull()).withColumn("month", month_start("data_coleta"))
    medians = broadcast_if_small(exact_quantiles(rows, group, "valor_venda", {"__median": 0.5}))
    means = (
        rows.where(is_station("cnpj"))
        .groupBy(*group, "cnpj")
        .agg(F.count(F.lit(1)).alias("rows"), exact_mean().alias("__mean"))
    )
    return means.join(medians, group).select(
        *group,
        "cnpj",
        "rows",
        F.col("__mean").alias("avg_price"),
        F.col("__median").alias("city_median"),
        (F.col("__mean") - F.col("__median")).alias("diff"),
        F.try_divide("__mean", "__median").alias("ratio"),
    )


def survey_gaps(clean: DataFrame) -> DataFrame:
    """Months in which a state has no clean rows for a fuel, between the first and
    last month that state and fuel were surveyed. Each (uf, produto) expands to its
    own month range (bounded by the calendar), which is anti-joined with the
    months present."""
    months = clean.select("uf", "produto", month_start("data_coleta").alias("month")).distinct()
    spans = months.groupBy("uf", "produto").agg(
        F.min("month").alias("__first"), F.max("month").alias("__last")
    )
    expected = spans.select(
        "uf",
        "produto",
        F.explode(F.sequence("__first", "__last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.col("__first").alias("first_month"),
        F.col("__last").alias("last_month"),
    )
    return expected.join(months, ["uf", "produto", "month"], "left_anti")


def state_spread(clean: DataFrame) -> DataFrame:
    """Per (produto, ano, semestre): the number of states, the highest and lowest
    state mean price with their states (ties: the first state by code), the spread
    between them, and the spread's change from the immediately preceding half-year
    (null when that half-year has no rows). Means are exact decimals."""
    per_state = (
        with_half_year(clean)
        .groupBy("produto", "ano", "semestre", "uf")
        .agg(exact_mean().alias("__mean"))
    )
    spread = per_state.groupBy("produto", "ano", "semestre").agg(
        F.count(F.lit(1)).alias("states"),
        F.max("__mean").alias("__max"),
        F.min("__mean").alias("__min"),
        F.min_by("uf", F.struct(-F.col("__mean"), F.col("uf"))).alias("top_state"),
        F.min_by("uf", F.struct(F.col("__mean"), F.col("uf"))).alias("bottom_state"),
    ).withColumn("__idx", period_index("ano", "semestre"))
    series = Window.partitionBy("produto").orderBy("__idx")
    gap = F.col("__max") - F.col("__min")
    prev = F.when(F.lag("__idx").over(series) == F.col("__idx") - 1, F.lag(gap).over(series))
    return spread.select(
        "produto",
        "ano",
        "semestre",
        "states",
        F.col("__max").alias("max_state_avg"),
        "top_state",
        F.col("__min").alias("min_state_avg"),
        "bottom_state",
        gap.alias("spread"),
        (gap - prev).alias("spread_change"),
    )


def brand_premium(clean: DataFrame) -> DataFrame:
    """Per (uf, cidade, produto, month, bandeira) with unbranded stations in the
    same city, fuel and month: the brand's rows and mean price, the unbranded mean,
    and the premium (difference and percentage). Means are exact decimals; the
    unbranded mean is attached by a window over the small per-brand table."""
    group = ["uf", "cidade", "produto", "month"]
    per_brand = (
        clean.where(F.col("cidade").isNotNull() & F.col("bandeira").isNotNull())
        .withColumn("month", month_start("data_coleta"))
        .groupBy(*group, "bandeira")
        .agg(F.count(F.lit(1)).alias("rows"), exact_mean().alias("__mean"))
    )
    city = Window.partitionBy(*group)
    unbranded = F.max(F.when(F.col("bandeira") == UNBRANDED, F.col("__mean"))).over(city)
    paired = per_brand.withColumn("__base", unbranded).where(
        (F.col("bandeira") != UNBRANDED) & F.col("__base").isNotNull()
    )
    mean, base = F.col("__mean"), F.col("__base")
    return paired.select(
        *group,
        "bandeira",
        "rows",
        mean.alias("avg_price"),
        base.alias("unbranded_avg"),
        (mean - base).alias("premium"),
        F.try_divide(100 * (mean - base), base).alias("premium_pct"),
    )


def regional_rollup(clean: DataFrame) -> DataFrame:
    """Rows and mean price per fuel and half-year at three levels: (regiao, uf)
    'state', regiao 'region' and 'country'. One grouping-sets aggregation."""
    keys = ["produto", "ano", "semestre", "regiao", "uf"]
    grouped = with_half_year(clean).groupingSets(
        [keys, keys[:4], keys[:3]], *keys
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("valor_venda").alias("avg_price"),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, F.lit("state"))
        .when(F.col("__gid") == 1, F.lit("region"))
        .otherwise(F.lit("country"))
    )
    return grouped.select(
        "produto", "ano", "semestre", level.alias("level"), "regiao", "uf", "rows", "avg_price"
    )

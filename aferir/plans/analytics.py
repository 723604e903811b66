"""Price analytics jobs over the clean survey rows (lenient)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aferir.functions import parse_decimal_comma
from aferir.operators import clean as clean_ops
from aferir.operators import prices
from aferir.plans.cleaning import CLEAN_ROWS_SQL, clean_survey
from aferir.session import read_table

_HALF = "CAST(year(data_coleta) AS INT) AS ano, CASE WHEN month(data_coleta) <= 6 THEN 1 ELSE 2 END AS semestre"
_HALF_ROWS_SQL = f"SELECT *, {_HALF} FROM ({CLEAN_ROWS_SQL}) c"
_STATION = "CASE WHEN cnpj <> '' THEN cnpj END"


# Price summary per state, fuel and half-year of the survey date.
PRICE_SUMMARY_BY_STATE_PRODUCT_PERIOD_SQL = f"""
SELECT uf, produto, ano, semestre, count(*) AS rows, count(DISTINCT {_STATION}) AS stations,
       avg(valor_venda) AS avg_price, min(valor_venda) AS min_price, max(valor_venda) AS max_price,
       stddev_samp(valor_venda) AS stddev_price
FROM ({_HALF_ROWS_SQL}) h GROUP BY uf, produto, ano, semestre
"""


def price_summary_by_state_product_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stations, mean, min, max and spread of prices per state, fuel and half-year."""
    return prices.summary_by_state_period(clean_survey(spark, data_dir))


# Price summary per city, fuel and calendar month.
PRICE_SUMMARY_BY_CITY_PRODUCT_MONTH_SQL = f"""
SELECT uf, cidade, produto, CAST(date_trunc('month', data_coleta) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT {_STATION}) AS stations, avg(valor_venda) AS avg_price,
       min(valor_venda) AS min_price, max(valor_venda) AS max_price,
       max(valor_venda) - min(valor_venda) AS spread
FROM ({CLEAN_ROWS_SQL}) c GROUP BY uf, cidade, produto, CAST(date_trunc('month', data_coleta) AS DATE)
"""


def price_summary_by_city_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stations, mean, min, max and max-min gap per city, fuel and month."""
    return prices.summary_by_city_month(clean_survey(spark, data_dir))


# Price dispersion per city, fuel and month.
PRICE_DISPERSION_BY_CITY_MONTH_SQL = f"""
SELECT uf, cidade, produto, CAST(date_trunc('month', data_coleta) AS DATE) AS month,
       count(*) AS rows, avg(valor_venda) AS avg_price, stddev_samp(valor_venda) AS stddev_price,
       CASE WHEN avg(valor_venda) <> 0 THEN stddev_samp(valor_venda) / avg(valor_venda) END AS cv
FROM ({CLEAN_ROWS_SQL}) c GROUP BY uf, cidade, produto, CAST(date_trunc('month', data_coleta) AS DATE)
"""


def price_dispersion_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, standard deviation and coefficient of variation of prices per city,
    fuel and month."""
    return prices.dispersion_by_city_month(clean_survey(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per fuel and half-year."""
    return prices.approx_quantiles(clean_survey(spark, data_dir))


def approx_distinct_stations_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations per state and half-year."""
    return prices.approx_stations(clean_survey(spark, data_dir))


# Mean ethanol over mean gasoline price per state and month.
ETHANOL_GASOLINE_RATIO_SQL = f"""
SELECT uf, month, ethanol_rows, gasoline_rows, ethanol_avg, gasoline_avg,
       ethanol_avg / gasoline_avg AS ratio
FROM (SELECT uf, CAST(date_trunc('month', data_coleta) AS DATE) AS month,
             count(*) FILTER (WHERE produto = 'ETANOL') AS ethanol_rows,
             count(*) FILTER (WHERE produto = 'GASOLINA') AS gasoline_rows,
             avg(valor_venda) FILTER (WHERE produto = 'ETANOL') AS ethanol_avg,
             avg(valor_venda) FILTER (WHERE produto = 'GASOLINA') AS gasoline_avg
      FROM ({CLEAN_ROWS_SQL}) c GROUP BY uf, CAST(date_trunc('month', data_coleta) AS DATE)) t
WHERE ethanol_rows > 0 AND gasoline_rows > 0
"""


def ethanol_gasoline_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of mean ethanol to mean gasoline price per state and month."""
    return prices.ethanol_gasoline_ratio(clean_survey(spark, data_dir))


# Each brand's mean price against the overall mean per fuel and half-year.
BRAND_PRICE_COMPARISON_SQL = f"""
WITH h AS ({_HALF_ROWS_SQL}),
a AS (SELECT produto, ano, semestre, avg(valor_venda) AS all_avg FROM h GROUP BY ALL),
b AS (SELECT produto, ano, semestre, bandeira, count(*) AS rows, avg(valor_venda) AS avg_price
      FROM h WHERE bandeira IS NOT NULL GROUP BY ALL)
SELECT b.produto, b.ano, b.semestre, bandeira, rows, avg_price, all_avg, avg_price - all_avg AS diff,
       rank() OVER (PARTITION BY b.produto, b.ano, b.semestre ORDER BY round(avg_price, 9)) AS brand_rank
FROM b JOIN a USING (produto, ano, semestre)
"""


def brand_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's mean price against all stations' mean, per fuel and half-year."""
    return prices.brand_comparison(clean_survey(spark, data_dir))


# Mean price per state, fuel and half-year with its change from the previous half.
SEMESTER_PRICE_CHANGE_SQL = f"""
WITH s AS (SELECT uf, produto, ano, semestre, count(*) AS rows, avg(valor_venda) AS avg_price,
                  ano * 2 + semestre - 1 AS idx
           FROM ({_HALF_ROWS_SQL}) h GROUP BY uf, produto, ano, semestre)
SELECT s.uf, s.produto, s.ano, s.semestre, s.rows, s.avg_price, p.avg_price AS prev_avg_price,
       100 * (s.avg_price - p.avg_price) / p.avg_price AS change_pct
FROM s LEFT JOIN s p ON p.uf = s.uf AND p.produto = s.produto AND p.idx = s.idx - 1
"""


def semester_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per state, fuel and half-year and its change from the previous half."""
    return prices.half_year_change(clean_survey(spark, data_dir))


# Monthly price index per fuel, 100 at the fuel's first month.
MONTHLY_PRICE_INDEX_SQL = f"""
WITH m AS (SELECT produto, CAST(date_trunc('month', data_coleta) AS DATE) AS month, count(*) AS rows,
                  avg(valor_venda) AS avg_price
           FROM ({CLEAN_ROWS_SQL}) c GROUP BY produto, CAST(date_trunc('month', data_coleta) AS DATE))
SELECT produto, month, rows, avg_price,
       min(month) OVER (PARTITION BY produto) AS base_month,
       100 * avg_price / arg_min(avg_price, month) OVER (PARTITION BY produto) AS price_index
FROM m
"""


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean price per fuel as an index of its first month (= 100)."""
    return prices.monthly_index(clean_survey(spark, data_dir))


# The five cheapest stations per city and fuel in the latest month, ties included.
CHEAPEST_STATIONS_TOP_K_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
t AS (SELECT max(CAST(date_trunc('month', data_coleta) AS DATE)) AS month FROM c),
s AS (SELECT uf, cidade, produto, t.month, cnpj, count(*) AS rows, avg(valor_venda) AS avg_price
      FROM c, t
      WHERE cnpj IS NOT NULL AND cnpj <> '' AND cidade IS NOT NULL
        AND CAST(date_trunc('month', data_coleta) AS DATE) = t.month
      GROUP BY uf, cidade, produto, t.month, cnpj),
r AS (SELECT *, rank() OVER (PARTITION BY uf, cidade, produto ORDER BY round(avg_price, 9)) AS price_rank
      FROM s)
SELECT * FROM r WHERE price_rank <= 5
"""


def cheapest_stations_top_k(
    spark: SparkSession, data_dir: str, k: int = 5, month=None
) -> DataFrame:
    """The ``k`` cheapest stations per city and fuel in one month (default: latest)."""
    return prices.cheapest_stations(clean_survey(spark, data_dir), k=k, month=month)


# Every station ranked by mean price within its city, fuel and half-year.
STATION_PRICE_RANK_SQL = f"""
WITH s AS (SELECT uf, cidade, produto, ano, semestre, cnpj, count(*) AS rows,
                  avg(valor_venda) AS avg_price
           FROM ({_HALF_ROWS_SQL}) h
           WHERE cnpj IS NOT NULL AND cnpj <> '' AND cidade IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER g AS price_rank, count(*) OVER g AS stations FROM s
      WINDOW g AS (PARTITION BY uf, cidade, produto, ano, semestre ORDER BY round(avg_price, 9)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT *, CASE WHEN stations = 1 THEN 0.0 ELSE (price_rank - 1) / (stations - 1) END AS percentile
FROM r
"""


def station_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's price rank and relative position in its city, fuel and half-year."""
    return prices.station_rank(clean_survey(spark, data_dir))


# Prices outside the 3 x IQR fence of their fuel and half-year.
PRICE_OUTLIERS_SQL = f"""
WITH h AS (SELECT *, CAST(valor_venda AS DECIMAL(18,9)) AS p FROM ({_HALF_ROWS_SQL}) x),
q AS (SELECT produto, ano, semestre, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3
      FROM h GROUP BY ALL)
SELECT cnpj, uf, cidade, produto, data_coleta, valor_venda, ano, semestre,
       CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3,
       CASE WHEN p < q1 - 3 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM h JOIN q USING (produto, ano, semestre)
WHERE p < q1 - 3 * (q3 - q1) OR p > q3 + 3 * (q3 - q1)
"""


def price_outliers(spark: SparkSession, data_dir: str, f: float = 3.0) -> DataFrame:
    """Prices outside the interquartile fence (factor ``f``) of their fuel and half-year."""
    return prices.outliers(clean_survey(spark, data_dir), f=f)


# Distinct stations per state, brand and half-year and the brand's share.
STATIONS_PER_BRAND_STATE_SQL = f"""
WITH h AS (SELECT * FROM ({_HALF_ROWS_SQL}) x
           WHERE cnpj IS NOT NULL AND cnpj <> '' AND bandeira IS NOT NULL),
b AS (SELECT uf, bandeira, ano, semestre, count(DISTINCT cnpj) AS stations FROM h GROUP BY ALL),
s AS (SELECT uf, ano, semestre, count(DISTINCT cnpj) AS state_stations FROM h GROUP BY ALL)
SELECT uf, bandeira, ano, semestre, stations, state_stations, stations / state_stations AS share
FROM b JOIN s USING (uf, ano, semestre)
"""


def stations_per_brand_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations per state, brand and half-year, with the brand's share."""
    return prices.brand_station_share(clean_survey(spark, data_dir))


# Mean price per fuel and half-year at state, region and country level.
REGIONAL_PRICE_ROLLUP_SQL = f"""
SELECT produto, ano, semestre,
       CASE grouping(regiao, uf) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'country' END AS level,
       regiao, uf, count(*) AS rows, avg(valor_venda) AS avg_price
FROM ({_HALF_ROWS_SQL}) h
GROUP BY GROUPING SETS ((produto, ano, semestre, regiao, uf), (produto, ano, semestre, regiao),
                        (produto, ano, semestre))
"""


def regional_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per fuel and half-year by state, region and whole country."""
    return prices.regional_rollup(clean_survey(spark, data_dir))


# Sale against purchase price per state, fuel and half-year, where both are known.
PURCHASE_MARGIN_BY_STATE_PERIOD_SQL = f"""
WITH h AS (
  SELECT c.*, CAST(year(data_coleta) AS INT) AS ano,
         CASE WHEN month(data_coleta) <= 6 THEN 1 ELSE 2 END AS semestre,
         CASE WHEN regexp_matches(valor_de_compra, '^ *[+-]?([0-9]+(,[0-9]*)?|,[0-9]+) *$')
              THEN CAST(replace(trim(valor_de_compra), ',', '.') AS DOUBLE) END AS valor_compra
  FROM ({CLEAN_ROWS_SQL.replace("unidade_de_medida AS unidade_medida,", "unidade_de_medida AS unidade_medida, valor_de_compra,")}) c)
SELECT uf, produto, ano, semestre, count(*) AS rows, avg(valor_venda) AS avg_sale,
       avg(valor_compra) AS avg_purchase, avg(valor_venda - valor_compra) AS avg_margin,
       100 * avg(valor_venda - valor_compra) / avg(valor_compra) AS margin_pct
FROM h WHERE valor_compra IS NOT NULL GROUP BY uf, produto, ano, semestre
"""


def purchase_margin_by_state_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale and purchase prices and the retail margin per state, fuel and
    half-year, over clean rows whose purchase price is known and parses."""
    clean = clean_ops.clean_prices(
        read_table(spark, data_dir, "survey_rows"), strict=False, carry=["valor_de_compra"]
    )
    with_purchase = clean.withColumn("valor_compra", parse_decimal_comma(F.col("valor_de_compra")))
    return prices.purchase_margin(with_purchase)


# Each station's mean price per city, fuel and month against the city's median.
STATION_PRICE_POSITION_SQL = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', data_coleta) AS DATE) AS month,
                  CAST(valor_venda AS DECIMAL(18,9)) AS p
           FROM ({CLEAN_ROWS_SQL}) c WHERE cidade IS NOT NULL),
m AS (SELECT uf, cidade, produto, month, quantile_cont(p, 0.5) AS med FROM r GROUP BY ALL),
s AS (SELECT uf, cidade, produto, month, cnpj, count(*) AS rows, avg(valor_venda) AS avg_price
      FROM r WHERE cnpj IS NOT NULL AND cnpj <> '' GROUP BY ALL)
SELECT s.uf, s.cidade, s.produto, s.month, cnpj, rows, avg_price, CAST(med AS DOUBLE) AS city_median,
       avg_price - CAST(med AS DOUBLE) AS diff, avg_price / CAST(med AS DOUBLE) AS ratio
FROM s JOIN m USING (uf, cidade, produto, month)
"""


def station_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's mean price per city, fuel and month against the city's
    median price, to spot stations persistently above or below their market."""
    return prices.price_position(clean_survey(spark, data_dir))


# Months without clean rows between a state's first and last month for a fuel.
SURVEY_GAPS_BY_STATE_SQL = f"""
WITH m AS (SELECT DISTINCT uf, produto, CAST(date_trunc('month', data_coleta) AS DATE) AS month
           FROM ({CLEAN_ROWS_SQL}) c),
s AS (SELECT uf, produto, min(month) AS first_month, max(month) AS last_month FROM m GROUP BY ALL),
e AS (SELECT uf, produto, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE)
             AS month, first_month, last_month FROM s)
SELECT * FROM e WHERE NOT EXISTS
  (SELECT 1 FROM m WHERE m.uf = e.uf AND m.produto = e.produto AND m.month = e.month)
"""


def survey_gaps_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a state has no survey rows for a fuel it is otherwise
    surveyed for, to judge coverage over time."""
    return prices.survey_gaps(clean_survey(spark, data_dir))


# Correlation of stations' ethanol and gasoline prices per state and month.
ETHANOL_GASOLINE_CORRELATION_SQL = f"""
WITH s AS (SELECT uf, CAST(date_trunc('month', data_coleta) AS DATE) AS month, cnpj,
                  avg(valor_venda) FILTER (WHERE produto = 'ETANOL') AS e,
                  avg(valor_venda) FILTER (WHERE produto = 'GASOLINA') AS g
           FROM ({CLEAN_ROWS_SQL}) c
           WHERE cnpj IS NOT NULL AND cnpj <> '' AND produto IN ('ETANOL', 'GASOLINA')
           GROUP BY ALL)
SELECT uf, month, count(*) AS stations,
       CASE WHEN count(*) < 2 OR isnan(corr(e, g)) THEN NULL ELSE corr(e, g) END AS correlation
FROM s WHERE e IS NOT NULL AND g IS NOT NULL GROUP BY uf, month
"""


def fuel_price_correlation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely stations' ethanol and gasoline prices move together, per state
    and month: the correlation across stations selling both."""
    return prices.ethanol_gasoline_correlation(clean_survey(spark, data_dir))


# Spread between the most and least expensive state per fuel and half-year.
REGIONAL_PRICE_CONVERGENCE_SQL = f"""
WITH s AS (SELECT produto, ano, semestre, uf, avg(CAST(valor_venda AS DECIMAL(18,9))) AS m
           FROM ({_HALF_ROWS_SQL}) h GROUP BY ALL),
r AS (SELECT produto, ano, semestre, count(*) AS states, max(m) AS mx, min(m) AS mn,
             arg_min(uf, (-m, uf)) AS top_state, arg_min(uf, (m, uf)) AS bottom_state,
             ano * 2 + semestre - 1 AS idx
      FROM s GROUP BY produto, ano, semestre)
SELECT r.produto, r.ano, r.semestre, r.states, CAST(r.mx AS DOUBLE) AS max_state_avg, r.top_state,
       CAST(r.mn AS DOUBLE) AS min_state_avg, r.bottom_state,
       CAST(r.mx - r.mn AS DOUBLE) AS spread,
       CAST((r.mx - r.mn) - (p.mx - p.mn) AS DOUBLE) AS spread_change
FROM r LEFT JOIN r p ON p.produto = r.produto AND p.idx = r.idx - 1
"""


def regional_price_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fuel and half-year, the spread between the most and least expensive
    state's mean price and its change from the previous half-year, to see whether
    regional prices converge."""
    return prices.state_spread(clean_survey(spark, data_dir))


# Each brand's mean price against unbranded stations per city, fuel and month.
BRAND_PREMIUM_BY_CITY_SQL = f"""
WITH b AS (SELECT uf, cidade, produto, CAST(date_trunc('month', data_coleta) AS DATE) AS month,
                  bandeira, count(*) AS rows, avg(valor_venda) AS m
           FROM ({CLEAN_ROWS_SQL}) c WHERE cidade IS NOT NULL AND bandeira IS NOT NULL GROUP BY ALL)
SELECT b.uf, b.cidade, b.produto, b.month, b.bandeira, b.rows, b.m AS avg_price,
       u.m AS unbranded_avg, b.m - u.m AS premium, 100 * (b.m - u.m) / u.m AS premium_pct
FROM b JOIN b u ON u.uf = b.uf AND u.cidade = b.cidade AND u.produto = b.produto
               AND u.month = b.month AND u.bandeira = 'BRANCA'
WHERE b.bandeira <> 'BRANCA'
"""


def brand_premium_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each brand charges over unbranded stations in the same city, fuel and
    month."""
    return prices.brand_premium(clean_survey(spark, data_dir))

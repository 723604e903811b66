"""Jobs on how prices move: week by week, with purchase costs, ahead, and over any range."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aferir.functions import parse_decimal_comma
from aferir.operators import price_moves, price_profiles
from aferir.operators.clean import clean_prices
from aferir.plans.cleaning import CLEAN_ROWS_SQL, clean_survey
from aferir.session import read_table, run_dir

WEEKLY_ROWS_SQL = CLEAN_ROWS_SQL.replace("survey_rows", "weekly_survey")

_MOVES_SQL = f"""
p AS (SELECT uf, cidade, produto, cnpj, CAST(date_trunc('week', data_coleta) AS DATE) AS week,
             avg(valor_venda) AS price
      FROM ({WEEKLY_ROWS_SQL}) c WHERE cnpj <> '' GROUP BY ALL),
m AS (SELECT a.uf, a.cidade, a.produto, a.cnpj, a.week,
             CASE WHEN a.price - b.price > 0.0000001 THEN 1 WHEN a.price - b.price < -0.0000001 THEN -1 ELSE 0 END AS move
      FROM p a JOIN p b ON a.uf = b.uf AND a.cidade IS NOT DISTINCT FROM b.cidade AND a.produto = b.produto
                       AND a.cnpj = b.cnpj AND a.week = b.week + 7)
"""

# Per city, fuel and week, how many stations changed their price since the week before.
PRICE_CHANGE_SYNCHRONY_SQL = f"""
WITH {_MOVES_SQL}
SELECT uf, cidade, produto, week, count(*) AS stations, count(*) FILTER (WHERE move = 1) AS rises,
       count(*) FILTER (WHERE move = -1) AS falls, count(*) FILTER (WHERE move <> 0) / count(*) AS changed_share,
       greatest(count(*) FILTER (WHERE move = 1), count(*) FILTER (WHERE move = -1)) / count(*) AS same_direction_share
FROM m GROUP BY uf, cidade, produto, week
"""


def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the weekly survey, with the purchase price as ``valor_compra``."""
    clean = clean_prices(read_table(spark, data_dir, "weekly_survey"), strict=False, carry=["valor_de_compra"])
    return clean.withColumn("valor_compra", parse_decimal_comma("valor_de_compra"))


def price_change_synchrony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the stations of a city move their prices in the same weeks."""
    return price_moves.change_synchrony(_weekly(spark, data_dir))


# Changes of each station that others followed within eight weeks, or that followed theirs.
PRICE_LEADERS_SQL = f"""
WITH {_MOVES_SQL}, c AS (SELECT * FROM m WHERE move <> 0),
s AS (SELECT a.uf, a.cidade, a.produto, a.cnpj, a.week,
             count(*) FILTER (WHERE b.week > a.week) AS later, count(*) FILTER (WHERE b.week < a.week) AS earlier
      FROM c a LEFT JOIN c b ON a.uf = b.uf AND a.cidade IS NOT DISTINCT FROM b.cidade AND a.produto = b.produto
           AND a.move = b.move AND a.cnpj <> b.cnpj AND b.week <> a.week AND abs(b.week - a.week) <= 56
      GROUP BY ALL)
SELECT uf, cidade, produto, cnpj, count(*) AS changes, CAST(sum(later) AS BIGINT) AS followed,
       CAST(sum(earlier) AS BIGINT) AS following,
       CASE WHEN sum(later) + sum(earlier) > 0 THEN sum(later) / (sum(later) + sum(earlier)) END AS lead_share
FROM s GROUP BY uf, cidade, produto, cnpj
"""


def price_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations of a city that change their price before the others do, or after them."""
    return price_moves.price_leaders(_weekly(spark, data_dir))


def price_response_to_purchase_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how fast mean sale prices follow mean purchase prices, per state and fuel."""
    return price_moves.purchase_pass_through(_weekly(spark, data_dir))


def monthly_price_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = datetime.date(2025, 7, 1)
) -> DataFrame:
    """Each fuel's mean sale price in the six months from ``cutoff`` on, beside the actual one."""
    return price_moves.monthly_forecast(clean_survey(spark, data_dir), cutoff)


def price_profile_any_range(
    spark: SparkSession, data_dir: str, start_year: int = 2019, end_year: int = 2025, path: str | None = None
) -> DataFrame:
    """Rows, stations and price quantiles per fuel for every range of half-years.

    The summaries are stored at ``path`` (default: a fresh folder) and answer all ranges.
    """
    path = path or f"{run_dir(spark, 'price_profiles')}/summaries"
    rows = clean_survey(spark, data_dir).where(F.year("data_coleta").between(start_year, end_year))
    price_profiles.store_summaries(price_profiles.summarize_half_years(rows), path)
    return price_profiles.profile_ranges(spark.read.parquet(path), start_year, end_year)

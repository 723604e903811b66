"""Price quantiles and station counts for any range of half-years, from stored summaries.

A summary of one fuel and half-year holds its number of rows and two sketches of bounded size,
however many rows it covers. Sketches merge, so a range is answered without its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.functions import fold, half_of, is_station

STATIONS_LOG2 = 14  # 2^14 registers: about 0.8 % standard error of a count
PRICES_KEPT = 1000  # about 0.3 % error of a price's rank
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
HALF_YEAR = ["ano", "semestre"]


def summarize_half_years(clean: DataFrame) -> DataFrame:
    """One summary per fuel (``produto`` in folded form) and half-year of the survey date:
    ``rows`` and the sketches ``stations`` and ``prices``."""
    spelled = clean.groupBy("produto", F.year("data_coleta").alias("ano"), half_of("data_coleta").alias("semestre")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.when(is_station("cnpj"), F.col("cnpj")), STATIONS_LOG2).alias("stations"),
        F.kll_sketch_agg_double("valor_venda", PRICES_KEPT).alias("prices"),
    )
    return _merged(spelled.withColumn("produto", fold("produto")), ["produto", *HALF_YEAR])


def _merged(summaries: DataFrame, by: list[str]) -> DataFrame:
    return summaries.groupBy(*by).agg(
        F.sum("rows").alias("rows"),
        F.hll_union_agg("stations").alias("stations"),
        F.kll_merge_agg_double("prices", PRICES_KEPT).alias("prices"),
    )


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Add summaries to those at ``path``, replacing the half-years that they cover and leaving
    all others as they are."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*HALF_YEAR).parquet(path)


def profile_ranges(summaries: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """For each fuel and each range of successive half-years between two years that holds rows:
    the number of ``rows``, of ``stations`` and the ``QUANTILES`` of the price.

    Row numbers are exact. Prices are ones that occur; counts and ranks are off by the errors
    of the sketches.
    """
    half = F.col("ano") * 2 + F.col("semestre") - 1
    first, last = F.lit(start_year * 2), F.lit(end_year * 2 + 1)
    covered = summaries.where(F.col("ano").between(start_year, end_year)).withColumn("half", half)
    ranges = covered.withColumn("from", F.explode(F.sequence(first, "half"))).withColumn(
        "to", F.explode(F.sequence("half", last))
    )
    merged = _merged(ranges, ["produto", "from", "to"])
    years = [
        part
        for end in ("from", "to")
        for part in (F.floor(F.col(end) / 2).cast("int").alias(f"{end}_year"), (F.col(end) % 2 + 1).alias(f"{end}_half"))
    ]
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("produto", *years, "rows", F.hll_sketch_estimate("stations").alias("stations"), *quantiles)

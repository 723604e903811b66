"""Price movements, forecasts and range profiles against NumPy and exact versions."""

import datetime
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aferir.operators import price_moves, price_profiles
from aferir.plans import movements
from aferir.plans.cleaning import CLEAN_ROWS_SQL, clean_survey
from tests.compare import duck

FOLDED_SQL = "upper(trim(nfc_normalize(produto)))"
PURCHASE_SQL = movements.WEEKLY_ROWS_SQL.replace(
    "SELECT revenda,",
    r"""SELECT CASE WHEN regexp_matches(valor_de_compra, '^ *[+-]?([0-9]+(,[0-9]*)?|,[0-9]+) *$')
        THEN CAST(replace(trim(valor_de_compra), ',', '.') AS DOUBLE) END AS valor_compra, revenda,""",
)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_response(means: dict[tuple, dict[int, tuple]]) -> dict[tuple, tuple]:
    """(uf, produto, lag) -> pairs, slope, correlation, strongest."""
    found = {}
    for market, months in means.items():
        steps = [{}, {}]
        for month, values in months.items():
            for side in (0, 1):
                before = months.get(month - 1, (None, None))[side]
                if values[side] is not None and before is not None:
                    steps[side][month] = values[side] - before
        fits = {}
        for lag in range(4):
            pairs = [(steps[1][m - lag], sale) for m, sale in steps[0].items() if m - lag in steps[1]]
            if len(pairs) >= 3:
                cost, sale = np.array(pairs).T
                slope = np.polyfit(cost, sale, 1)[0] if np.ptp(cost) > 1e-7 else None
                both = slope is not None and np.ptp(sale) > 1e-7
                fits[lag] = len(pairs), slope, np.corrcoef(cost, sale)[0, 1] if both else None
        best = max((fit[2] for fit in fits.values() if fit[2] is not None), default=None)
        for lag, fit in fits.items():
            found[(*market, lag)] = (*fit, fit[2] is not None and fit[2] >= best - 1e-12)
    return found


def check_response(rows, expected):
    assert {tuple(row)[:3] for row in rows} == set(expected) and len(rows) == len(expected)
    for row in rows:
        pairs, slope, correlation, strongest = expected[tuple(row)[:3]]
        assert row["pairs"] == pairs and row["strongest"] == strongest
        for value, known in ((row["pass_through"], slope), (row["correlation"], correlation)):
            assert (value is None and known is None) or value == pytest.approx(known, rel=1e-6, abs=1e-9)


def test_response_to_purchase_cost_matches_numpy(spark, folder):
    means = defaultdict(dict)
    months = f"""SELECT uf, produto, year(data_coleta) * 12 + month(data_coleta), avg(valor_venda), avg(valor_compra)
                 FROM ({PURCHASE_SQL}) c GROUP BY ALL"""
    for uf, fuel, month, sale, purchase in duck(folder).sql(months).fetchall():
        means[uf, fuel][month] = sale, purchase
    check_response(movements.price_response_to_purchase_cost(spark, folder).collect(), plain_response(means))


def test_response_with_constant_and_interrupted_series(spark):
    chance, means = np.random.default_rng(2), defaultdict(dict)
    for month in range(1, 25):
        if month != 9:
            means["AA", "GNV"][month] = 5.0, 4.0
            means["BB", "GNV"][month] = 5.0 + round(chance.random(), 3), 4.0
            means["CC", "GNV"][month] = 5.0 + round(chance.random(), 3), None if month == 4 else round(chance.random(), 3)
    rows = [
        (*market, datetime.date(2020 + (month - 1) // 12, (month - 1) % 12 + 1, 5), *values)
        for market, months in means.items()
        for month, values in months.items()
    ]
    schema = "uf string, produto string, data_coleta date, valor_venda double, valor_compra double"
    check_response(price_moves.purchase_pass_through(spark.createDataFrame(rows, schema)).collect(), plain_response(means))


def test_forecast_of_held_out_months(spark, folder):
    rows = movements.monthly_price_forecast(spark, folder).collect()
    actual = f"""SELECT {FOLDED_SQL} AS p, CAST(date_trunc('month', data_coleta) AS DATE) AS m, avg(valor_venda)
                 FROM ({CLEAN_ROWS_SQL}) c GROUP BY ALL"""
    known = {(fuel, month): price for fuel, month, price in duck(folder).sql(actual).fetchall()}
    cutoff = datetime.date(2025, 7, 1)
    last = {fuel: price for (fuel, month), price in sorted(known.items()) if month < cutoff}
    assert len(rows) == 6 * len(last) and {row["produto"] for row in rows} == set(last)
    errors, naive = [], []
    for row in rows:
        price = known.get((row["produto"], row["month"]))
        assert row["forecast_price"] is not None
        assert row["actual_price"] == (pytest.approx(price) if price else None)
        if price:
            errors.append(abs(row["forecast_price"] - price) / price)
            naive.append(abs(last[row["produto"]] - price) / price)
    assert np.mean(errors) <= min(0.03, np.mean(naive))


def test_later_rows_change_no_forecast(spark, sf01):
    clean, cutoff = clean_survey(spark, sf01), datetime.date(2024, 7, 1)
    later = F.when(F.col("data_coleta") >= cutoff, F.lit(99.0)).otherwise(F.col("valor_venda"))

    def forecast(rows):
        found = price_moves.monthly_forecast(rows, cutoff).select("produto", "month", "forecast_price").collect()
        return {row[:2]: pytest.approx(row[2]) for row in found}

    assert forecast(clean) == {k: v.expected for k, v in forecast(clean.withColumn("valor_venda", later)).items()}
    one_month = clean.where("data_coleta between '2024-05-01' and '2024-05-31'")
    means = {row[0]: row[1] for row in one_month.groupBy(F.upper(F.trim("produto"))).avg("valor_venda").collect()}
    assert all(value == means[fuel] for (fuel, _), value in forecast(one_month).items())


def test_every_range_is_answered_within_the_error(spark, folder):
    rows = f"""SELECT {FOLDED_SQL} AS fuel, year(data_coleta) * 2 + (month(data_coleta) > 6)::INT AS half,
                      nullif(cnpj, '') AS cnpj, valor_venda FROM ({CLEAN_ROWS_SQL}) c
               WHERE year(data_coleta) BETWEEN 2019 AND 2025"""
    frame = duck(folder).sql(rows).df()
    found = {tuple(row)[:5]: row for row in movements.price_profile_any_range(spark, folder).collect()}
    ranges = [(a, b) for a in range(4038, 4052) for b in range(a, 4052)]
    count = 0
    for fuel, group in frame.groupby("fuel"):
        for first, last in ranges:
            part = group[group.half.between(first, last)]
            if part.empty:
                continue
            count += 1
            row = found[fuel, first // 2, first % 2 + 1, last // 2, last % 2 + 1]
            assert row["rows"] == len(part)
            assert abs(row["stations"] - part.cnpj.nunique()) <= 0.05 * part.cnpj.nunique()
            prices = part.valor_venda.to_numpy()
            for name, q in price_profiles.QUANTILES.items():
                assert row[name] in prices
                assert (prices < row[name]).mean() <= q + 0.01 and (prices <= row[name]).mean() >= q - 0.01
    assert count == len(found)


def test_one_half_year_is_replaced_alone(spark, sf01, tmp_path):
    clean, path = clean_survey(spark, sf01), f"{tmp_path}/summaries"
    price_profiles.store_summaries(price_profiles.summarize_half_years(clean.where("year(data_coleta) >= 2024")), path)
    others = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if "ano=2024/semestre=1" not in str(p)}
    some = clean.where("data_coleta between '2024-01-01' and '2024-02-15'")
    price_profiles.store_summaries(price_profiles.summarize_half_years(some), path)
    assert others and all(p.exists() and p.stat().st_mtime_ns == at for p, at in others.items())
    stored = spark.read.parquet(path).where("ano = 2024 and semestre = 1").agg(F.sum("rows")).first()[0]
    assert stored == some.count()

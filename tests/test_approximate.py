"""Approximate aggregates checked against exact brute-force answers."""

from collections import defaultdict

from pyspark.sql import functions as F

from aferir.functions import half_of
from aferir.plans import analytics
from aferir.plans.cleaning import clean_survey


def _groups(spark, data_dir, key_cols, value):
    clean = clean_survey(spark, data_dir).withColumns(
        {"ano": F.year("data_coleta"), "semestre": half_of("data_coleta")}
    )
    groups = defaultdict(list)
    for r in clean.select(*key_cols, value).collect():
        groups[tuple(r[:-1])].append(r[-1])
    return groups


def test_quantiles_have_bounded_rank_error(spark, sf01):
    groups = _groups(spark, sf01, ["produto", "ano", "semestre"], "valor_venda")
    result = analytics.approx_price_quantiles(spark, sf01).collect()
    assert len(result) == len(groups)
    for r in result:
        values = groups[(r["produto"], r["ano"], r["semestre"])]
        n = len(values)
        assert r["rows"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = r[name]
            assert v in values
            below = sum(1 for x in values if x < v) / n
            at_most = sum(1 for x in values if x <= v) / n
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_distinct_station_estimate_within_five_percent(spark, sf01):
    groups = _groups(spark, sf01, ["uf", "ano", "semestre"], "cnpj")
    result = analytics.approx_distinct_stations_by_period(spark, sf01).collect()
    assert len(result) == len(groups)
    for r in result:
        cnpjs = groups[(r["uf"], r["ano"], r["semestre"])]
        assert r["rows"] == len(cnpjs)
        exact = len({c for c in cnpjs if c})
        assert abs(r["stations"] - exact) <= 0.05 * exact

"""Physical plan shape: pushdown, pruning, no stray shuffles, no Python in the
hot path."""

import contextlib
import io

import pytest

from aferir.plans import analytics, cleaning, profiling, quality, stations


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_clean_prices_is_one_stage_with_pushdown(spark, sf01):
    text = plan(cleaning.clean_survey(spark, sf01))
    assert "Exchange" not in text
    assert "Python" not in text
    assert "IsNotNull(estado_sigla)" in text and "IsNotNull(bairro)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("nome_da_rua", "numero_rua", "complemento", "valor_de_compra"):
        assert unused not in read


def test_aggregate_reads_only_needed_columns(spark, sf01):
    text = plan(analytics.price_summary_by_state_product_period(spark, sf01))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    fields = {f.split(":")[0] for f in read.split("<", 1)[1].rstrip(">").split(",")}
    assert fields == {
        "estado_sigla", "cnpj_da_revenda", "bairro", "produto", "data_da_coleta", "valor_de_venda"
    }


@pytest.mark.parametrize(
    "job",
    [
        profiling.null_profile,
        profiling.dropped_row_count,
        quality.quality_report_by_period,
        analytics.price_summary_by_state_product_period,
        analytics.price_outliers,
        analytics.regional_price_rollup,
        stations.station_survey_frequency,
        stations.station_price_changes,
    ],
)
def test_no_python_evaluation(spark, sf01, job):
    text = plan(job(spark, sf01))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_latest_attributes_single_aggregation(spark, sf01):
    from aferir.operators.stations import latest_attributes

    text = plan(latest_attributes(cleaning.clean_survey(spark, sf01)), "simple")
    assert text.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "job",
    [
        stations.station_latest_attributes,
        stations.station_survey_frequency,
        stations.station_brand_history,
        stations.station_price_changes,
        quality.conflicting_observations,
    ],
)
def test_station_keyed_aggregations_combine_before_shuffling(spark, sf01, job):
    """One tax id may hold a third of all rows: every shuffle keyed by station must
    sit above a partial (map-side) aggregation, so the hot key arrives as one row
    per map task."""
    lines = plan(job(spark, sf01), "simple").splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(cnpj" in line:
            below = "\n".join(lines[i + 1 : i + 6])
            assert "partial_" in below or "HashAggregate(keys=[cnpj" in below, line


def test_clean_prices_runs_in_generated_code(spark, sf01):
    text = plan(cleaning.clean_survey(spark, sf01))
    assert "[codegen id : 1]" in text
    assert "Filter [codegen id : 1]" in text and "Project [codegen id : 1]" in text


def test_loaded_records_are_filtered_by_a_broadcast_semi_join(spark, sf01):
    from aferir.session import read_table
    from aferir.sources import archives as arc

    staged = arc.stage_archives(read_table(spark, sf01, "survey_archives"))
    _, loaded, _ = arc.summary(staged)
    text = plan(arc.loaded_records(staged, loaded), "simple")
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "Exchange hashpartitioning" not in text


def test_prices_find_their_station_version_by_equality(spark, sf01):
    text = plan(stations.prices_with_station_version(spark, sf01), "simple")
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_a_half_year_is_written_to_few_files(spark, sf01, tmp_path):
    from aferir.session import read_table
    from aferir.sinks.parquet import write_parquet

    rows = read_table(spark, sf01, "survey_rows").repartition(20)
    assert write_parquet(rows, f"{tmp_path}/rows").count() == rows.count()
    files = [len(list(half.glob("*.parquet"))) for half in tmp_path.glob("rows/*/*")]
    assert len(files) >= 14 and max(files) <= 2

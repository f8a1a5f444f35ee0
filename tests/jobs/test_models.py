"""Evaluate models on held-out data or injected effects, and check for leakage past the cutoff."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodgemart import models
from lodgemart.defaults import (
    ADOPTION_CUTOFF,
    CHURN_CUTOFF,
    START_DATE,
    FORECAST_CUTOFF,
)
from lodgemart.functions.dates import start_of_day
from lodgemart.jobs import JOBS
from lodgemart.models import forecast
from lodgemart.models.churn_risk import compute_roc_auc
from lodgemart.models.next_channel import compute_hit_rates
from lodgemart.sources import read
from tests.support.compare import assert_rows, query
from tests.support.sources import at, booking, day, records, write_source

CUSTOMERS_SQL = """
    SELECT company_id, ifnull(min(churned_at) < '2025-05-30', false)
    FROM contracts
    SEMI JOIN (FROM counter WHERE day BETWEEN '2024-12-01' AND '2025-02-28') USING (company_id)
    GROUP BY company_id
    HAVING ifnull(min(churned_at) >= '2025-03-01', true)
"""
WEEKLY_COUNTS_SQL = """
    WITH usual AS (
        SELECT company_id, count(DISTINCT reservation_id) / 8 AS baseline
        FROM priced
        WHERE DATE '2025-04-28' - day BETWEEN 1 AND 56 AND created_at < '2025-04-28'
        GROUP BY company_id
    )
    SELECT company_id, monday,
        count(DISTINCT reservation_id) FILTER (day - monday BETWEEN 0 AND 6), baseline
    FROM usual JOIN priced USING (company_id),
        (SELECT DATE '2025-04-28' + unnest([0, 7, 14, 21]) AS monday)
    GROUP BY company_id, monday, baseline
"""
MISSING_CHANNELS_SQL = """
    SELECT company_id, channel, bool_or(n > 0)
    FROM channel_counter
    WHERE day IS NOT NULL
        AND company_id IN (SELECT company_id FROM channel_counter WHERE n > 0 AND year(day) < 2025)
    GROUP BY company_id, channel
    HAVING NOT bool_or(n > 0 AND year(day) < 2025)
"""
CHANNEL_TOTALS_SQL = """
    SELECT company_id, channel, greatest(sum(n), 0)::BIGINT FROM channel_counter GROUP BY 1, 2
"""


@pytest.fixture(scope="module")
def large_source(data_dir):
    return str(data_dir / "sf0.1")


def area_under_curve(scores, labels):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


@pytest.mark.parametrize(
    ("job", "learned", "sql"),
    [
        (models.churn_risk_model, "risk", CUSTOMERS_SQL),
        (models.reservation_forecast, "forecast", WEEKLY_COUNTS_SQL),
        (models.next_channel_recommendation, "score", MISSING_CHANNELS_SQL),
    ],
    ids=["churn", "forecast", "next_channel"],
)
def test_observed_columns_match_sql_and_predictions_ignore_post_cutoff_data(
    spark, messy_source, job, learned, sql
):
    result = job(spark, messy_source)
    assert_rows(result.drop(learned), query(messy_source, sql))

    cutoff = {
        "risk": CHURN_CUTOFF,
        "forecast": FORECAST_CUTOFF,
        "score": ADOPTION_CUTOFF,
    }[learned]
    tables = ("daily_indicators", "contracts", "reservations")
    daily, contracts, reservations = (
        read(spark, messy_source, table) for table in tables
    )
    pre_cutoff_churn = F.when(
        F.col("churned_at") < start_of_day(cutoff), F.col("churned_at")
    )
    pre_cutoff_source = {
        "daily_indicators": daily.where(F.col("grouped_date") < cutoff),
        "contracts": contracts.withColumn("churned_at", pre_cutoff_churn),
        "reservations": reservations.where(F.col("created_at") < start_of_day(cutoff)),
    }
    label_cols = ["churned", "actual", "adopted"]
    assert_rows(
        job(spark, pre_cutoff_source).drop(*label_cols),
        result.drop(*label_cols).collect(),
    )


@pytest.mark.parametrize("name", models.__all__)
def test_empty_tables_return_no_rows(spark, empty_source, name):
    assert JOBS[name](spark, empty_source).collect() == []


def test_churn_risk_auc_matches_or_beats_low_usage_baseline(spark, large_source):
    result = models.churn_risk_model(spark, large_source)
    scored = result.toPandas()
    recent_usage_sql = """
        SELECT company_id, sum(if(DATE '2025-03-01' - day BETWEEN 1 AND 30, n, 0))::BIGINT
        FROM channel_counter GROUP BY company_id
    """
    usage = scored.company_id.map(dict(query(large_source, recent_usage_sql)))
    auc = area_under_curve(scored.risk, scored.churned)
    assert scored.risk.between(0, 1).all()
    assert auc >= area_under_curve(-usage, scored.churned)
    metrics = compute_roc_auc(result, "churned", {"model": F.col("risk")}).first()
    assert metrics.auc == pytest.approx(auc, abs=1e-3)


def test_forecast_beats_eight_week_mean_baseline(spark, large_source):
    weeks = models.reservation_forecast(spark, large_source).toPandas()
    assert (weeks.forecast >= 0).all()
    assert (weeks.forecast - weeks.actual).abs().sum() < (
        weeks.baseline - weeks.actual
    ).abs().sum()


def test_recommendations_beat_popularity_baseline(spark, large_source):
    result = models.next_channel_recommendation(spark, large_source)
    recommendations = result.toPandas()
    adopter_count = recommendations.groupby("company_id").adopted.any().sum()

    def hit_rate(rank):
        ranked = recommendations.assign(rank=rank).sort_values(["rank", "channel"])
        return ranked.drop_duplicates("company_id").adopted.sum() / adopter_count

    model_rate = hit_rate(-recommendations.score)
    baseline_rate = hit_rate(recommendations.groupby("channel").transform("size"))
    assert model_rate > baseline_rate
    assert_rows(
        compute_hit_rates(result), [(int(adopter_count), model_rate, baseline_rate)]
    )


@pytest.mark.parametrize("tables", ["large_source", "messy_source"])
def test_segment_inertia_does_not_exceed_main_channel_baseline(spark, request, tables):
    source = request.getfixturevalue(tables)
    totals = pd.DataFrame(query(source, CHANNEL_TOTALS_SQL)).pivot(
        index=0, columns=1, values=2
    )
    totals = totals[totals.sum(axis=1) >= 7]
    shares = totals.div(totals.sum(axis=1), axis=0)
    main_channel = totals.idxmax(axis=1)

    def squared_distances(segments):
        return ((shares - shares.groupby(segments).transform("mean")) ** 2).sum(axis=1)

    result = models.channel_mix_segments(spark, source)
    segments = result.toPandas().set_index("company_id").segment[totals.index]
    assert_rows(
        result,
        zip(
            totals.index,
            totals.sum(axis=1),
            main_channel,
            segments,
            squared_distances(segments),
        ),
    )
    assert set(segments) == set(range(5))
    baseline = main_channel.where(
        main_channel.isin(main_channel.value_counts().index[:4]), "other"
    )
    assert squared_distances(segments).sum() <= squared_distances(baseline).sum()


def test_segmentation_handles_fewer_distinct_mixes_than_segments(spark, tmp_path):
    daily = records(
        "company_id count_site count_email", ("a", 7, 0), ("b", 70, 0), ("c", 1, 9)
    )
    result = models.channel_mix_segments(
        spark, write_source(tmp_path, daily_indicators=daily)
    )
    assert_rows(
        result.drop("segment"),
        [("a", 7, "site", 0.0), ("b", 70, "site", 0.0), ("c", 10, "email", 0.0)],
    )


def test_anomaly_model_flags_injected_anomalies_but_not_seasonality(spark, tmp_path):
    rng = np.random.default_rng(1)
    offsets = np.arange(400)
    seasonality = 1 + 0.5 * np.sin(offsets / 58)
    counts = {
        "office": rng.poisson(seasonality * np.where(offsets % 7 < 5, 300, 60)),
        "resort": rng.poisson(seasonality * np.where(offsets % 7 < 5, 40, 70)),
        "cabin": rng.poisson(seasonality * 0.5),
    }
    counts["office"][100], counts["resort"][201], counts["cabin"][50] = 0, 400, 30
    # Inject weekday-level usage on a Saturday.
    counts["office"][299] = counts["office"][298]
    rows = [
        (company, START_DATE + timedelta(days=offset), count)
        for company, series in counts.items()
        for offset, count in enumerate(series.tolist())
        if count
    ]
    daily = records("company_id grouped_date count_site", *rows, (None, None, 9999))
    source = write_source(tmp_path, daily_indicators=daily)
    anomalies = models.usage_anomaly_model(
        spark, source, run_date=START_DATE + timedelta(days=399)
    )
    assert_rows(
        anomalies.select(
            "company_id", F.date_diff("day", F.lit(START_DATE)), "direction"
        ),
        [
            ("office", 100, "drop"),
            ("office", 299, "spike"),
            ("resort", 201, "spike"),
            ("cabin", 50, "spike"),
        ],
    )


def test_anomaly_model_flags_level_shifts_and_recent_inactivity_at_onset(
    spark, tmp_path
):
    start = day("2023-01-01")
    rng = np.random.default_rng(3)
    counts = {
        name: rng.poisson(300, 100) for name in ("outage", "surge", "silence", "steady")
    }
    counts["outage"][50:70], counts["surge"][50:70], counts["silence"][95:] = 0, 3000, 0
    rows = [
        (company, start + timedelta(days=offset), count)
        for company, series in counts.items()
        for offset, count in enumerate(series.tolist())
        if count
    ]
    source = write_source(
        tmp_path, daily_indicators=records("company_id grouped_date count_site", *rows)
    )
    anomalies = models.usage_anomaly_model(
        spark, source, run_date=start + timedelta(days=99)
    )
    onsets = anomalies.groupBy("company_id").agg(
        F.date_diff(F.min("day"), F.lit(start)), F.min_by("direction", "day")
    )
    assert_rows(
        onsets,
        [("outage", 50, "drop"), ("surge", 50, "spike"), ("silence", 95, "drop")],
    )


def test_forecast_uses_six_month_old_reservations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(forecast, "DECAYS", (0.9,))
    recent = [
        booking(name, "2025-04-20", None, created_at=at("2025-04-20")) for name in "ab"
    ]
    fields = {"created_at": at("2024-10-01")}
    earlier = [
        booking("b", "2024-10-01", None, reservation_id=n, **fields)
        for n in range(2, 2000)
    ]
    result = models.reservation_forecast(
        spark, write_source(tmp_path, reservations=recent + earlier)
    )
    max_forecast = dict(result.groupBy("company_id").max("forecast").collect())
    assert max_forecast["a"] == 0 and max_forecast["b"] >= 8


@pytest.mark.parametrize(
    "job", [models.churn_risk_model, models.next_channel_recommendation]
)
def test_training_cutoff_limit_only_affects_scores(spark, sample_source, job):
    one_cutoff, four_cutoffs = (
        job(spark, sample_source, training_cutoffs=limit).collect() for limit in (1, 4)
    )
    assert sorted(row[:-1] for row in one_cutoff) == sorted(
        row[:-1] for row in four_cutoffs
    )
    assert sorted(one_cutoff) != sorted(four_cutoffs)


def test_product_effect_controls_for_company_size(spark, tmp_path):
    # Size is a confounder: large companies churn less and buy more voice, but only WhatsApp
    # has a causal effect on churn.
    rng, count = np.random.default_rng(2), 8000
    size = rng.uniform(0, 1, count)
    voice = rng.random(count) < size
    whatsapp = rng.random(count) < 0.5
    churned = rng.random(count) < 0.6 - 0.4 * size - 0.15 * whatsapp
    daily = [
        (
            str(n),
            day("2025-02-01"),
            int(np.exp(2 + 5 * size[n])),
            7 * voice[n],
            7 * whatsapp[n],
        )
        for n in range(count)
    ]
    contracts = [
        (n, str(n), at("2025-04-01") if churned[n] else None) for n in range(count)
    ]
    columns = "company_id grouped_date count_site count_voice count_whatsapp"
    source = write_source(
        tmp_path,
        daily_indicators=records(columns, *daily),
        contracts=records("id company_id churned_at", *contracts),
    )
    estimates = {
        row.product: row
        for row in models.product_effect_on_churn(spark, source).collect()
    }

    assert estimates["voice"].raw_difference < -0.1
    for product, true_effect in (("voice", 0), ("whatsapp", -0.15)):
        assert (
            abs(estimates[product].effect - true_effect)
            < 3 * estimates[product].standard_error
            < 0.05
        )
    assert (
        estimates["flow"].users,
        estimates["flow"].non_users,
        estimates["flow"].effect,
    ) == (0, count, None)

"""Test estimates against exact counts, holdout data and injected patterns."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from slotmetrics.operators.facts import build_typed_facts
from slotmetrics.plans import audits, estimates
from slotmetrics.sources.inputs import read_facts, read_rules
from tests.builders import RULES, make_fact, write_tables
from tests.comparing import collect_rows

FIRST_DAY = date(2025, 1, 20)


def to_pandas(df):
    decimal_casts = {
        name: df[name].cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_casts).toArrow().to_pandas()


def load_dated_facts(spark, data_dir):
    facts = to_pandas(
        build_typed_facts(
            read_facts(spark, data_dir), read_rules(spark, data_dir)
        ).where("day is not null")
    )
    return facts.assign(
        week=[day - timedelta(day.weekday()) for day in facts.day],
        month=[day.replace(day=1) for day in facts.day],
    )


def load_current_facts(spark, data_dir):
    return load_dated_facts(spark, data_dir).query("is_current")


def make_fact_series(slots, days=70):
    """Build daily facts from a mapping of slot ID to a function of the day offset.

    Each function returns that day's metrics, or a falsy value to skip the day.
    """
    facts = []
    for pid, get_metrics in slots.items():
        for day_offset in range(days):
            if metrics := get_metrics(day_offset):
                raw_metrics = {name: str(value) for name, value in metrics.items()}
                facts.append(
                    make_fact(
                        len(facts),
                        f"{FIRST_DAY + timedelta(day_offset):%Y%m%d}",
                        pid,
                        **raw_metrics,
                    )
                )
    return facts


@pytest.fixture(params=["medium_data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write a dataset whose slot cardinality exceeds the sketch capacity, forcing approximate results."""
    slots_by_day = {
        "20250303": range(60_000),
        "20250311": range(35_000, 90_000),
        "20250401": range(100_000, 100_003),
    }
    keys = [(ds, str(slot)) for ds, slots in slots_by_day.items() for slot in slots]
    facts = [
        make_fact(i, *key, revenue=f"{i * 7919 % 100_003}00000000.123456")
        for i, key in enumerate(keys)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), files=4, slot_facts=facts)


@pytest.fixture(params=["awkward_data", "crowded_data"])
def sketched_data(request):
    return request.getfixturevalue(request.param)


def test_active_slots_are_within_five_percent(spark, sketched_data):
    facts = load_dated_facts(spark, sketched_data)
    exact_counts = {
        (grain, *key): count
        for grain in ("day", "week", "month")
        for key, count in facts.groupby([grain, "publisher"]).pid.nunique().items()
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_active_slots(spark, sketched_data))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_retention_is_within_five_percent(spark, sketched_data):
    slots = (
        load_dated_facts(spark, sketched_data).groupby("week").pid.agg(set).to_dict()
    )
    actual = collect_rows(estimates.approx_slot_retention(spark, sketched_data))
    assert [row[:2] for row in actual] == [
        (cohort, week) for cohort in slots for week in slots if cohort < week
    ]
    for cohort, week, cohort_size, retained_count in actual:
        assert cohort_size == pytest.approx(len(slots[cohort]), rel=0.05)
        assert abs(retained_count - len(slots[cohort] & slots[week])) <= 0.05 * len(
            slots[cohort] | slots[week]
        )
        assert 0 <= retained_count <= cohort_size


def test_quantiles_are_observed_values_within_rank_tolerance(spark, sketched_data):
    facts_df = build_typed_facts(
        read_facts(spark, sketched_data), read_rules(spark, sketched_data)
    )
    groups = {}
    for day, publisher, revenue in (
        facts_df.where("is_current")
        .select("day", "publisher", "revenue")
        .dropna()
        .collect()
    ):
        groups.setdefault((day.isoformat()[:7], publisher), []).append(revenue)
    actual = collect_rows(estimates.approx_revenue_quantiles(spark, sketched_data))
    assert [row[:2] for row in actual] == sorted(groups)
    for month, publisher, count, min_revenue, *quantiles, max_revenue in actual:
        values = sorted(groups[month, publisher])
        assert (count, min_revenue, max_revenue) == (len(values), values[0], values[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_sample_is_complete_uniform_and_independent_of_row_order(
    spark, medium_data, tmp_path
):
    facts = load_current_facts(spark, medium_data)
    groups = facts.groupby(["day", "publisher"]).id
    facts = facts.assign(rank=groups.rank(), true_size=groups.transform("size"))
    sample_df = audits.audit_sample(spark, medium_data)
    sampled = to_pandas(sample_df).merge(
        facts, on=["id", "day", "publisher", "pid"], validate="one_to_one"
    )
    draw_numbers = sampled.groupby(["day", "publisher"]).draw_no.agg(sorted).to_dict()
    assert draw_numbers == {
        key: list(range(1, min(size, 5) + 1)) for key, size in groups.size().items()
    }
    assert (sampled.group_size == sampled.true_size).all()
    assert ((sampled["rank"] - 0.5) / sampled.group_size).mean() == pytest.approx(
        0.5, abs=0.02
    )

    reversed_facts = collect_rows(read_facts(spark, medium_data))[::-1]
    rules = collect_rows(read_rules(spark, medium_data).table)
    reordered_dir = write_tables(
        tmp_path, files=5, slot_facts=reversed_facts, publisher_rules=rules
    )
    assert collect_rows(audits.audit_sample(spark, reordered_dir)) == collect_rows(
        sample_df
    )


def assert_least_squares(fitted):
    residual = np.log(fitted.revenue / fitted.expected_revenue)
    assert residual.groupby(fitted.pid).mean().abs().max() < 1e-5
    assert residual.groupby(fitted.day).mean().abs().max() < 1e-5
    assert abs(np.log(fitted.day_factor).mean()) < 1e-5
    assert np.allclose(fitted.slot_level * fitted.day_factor, fitted.expected_revenue)


def test_effects_converge_to_least_squares_solution(spark, any_data):
    fitted = to_pandas(estimates.slot_day_effects(spark, any_data))
    assert len(fitted) == (load_current_facts(spark, any_data).revenue > 0).sum()
    assert_least_squares(fitted)


def test_effects_are_recovered_with_minimal_slot_overlap(spark, data):
    def make_two_day_series(start):
        return lambda day: day - start in (0, 1) and {"revenue": (start + 1) * 2**day}

    slots = {f"s{start}": make_two_day_series(start) for start in [*range(12), 20]}
    fitted = to_pandas(
        estimates.slot_day_effects(spark, data(slot_facts=make_fact_series(slots)))
    )
    assert_least_squares(fitted)
    assert np.allclose(fitted.expected_revenue, fitted.revenue, rtol=1e-5)


def test_forecast_outperforms_last_week_baseline(spark, medium_data):
    facts = load_current_facts(spark, medium_data)
    last_week = facts[(facts.week == date(2025, 3, 17)) & (facts.revenue >= 0)]
    baseline = np.log1p(last_week.revenue).groupby(last_week.pid).mean()
    forecasts = to_pandas(estimates.slot_revenue_forecast(spark, medium_data))
    assert forecasts.groupby("pid").day.nunique().to_dict() == dict.fromkeys(
        baseline.index, 7
    )
    labeled = forecasts.dropna()
    actual = np.log1p(labeled.actual)
    assert (np.log1p(labeled.forecast) - actual).abs().mean() < 0.85 * (
        labeled.pid.map(baseline) - actual
    ).abs().mean()


def test_imputation_outperforms_flat_revenue_per_click_baseline(spark, medium_data):
    facts = load_current_facts(spark, medium_data)
    is_holdout = facts.day >= date(2025, 3, 24)
    imputed = to_pandas(estimates.revenue_imputation(spark, medium_data)).merge(
        facts, on=["pid", "day"]
    )
    assert len(imputed) == (is_holdout | facts.revenue.isna()).sum()
    train = facts[~is_holdout].query("revenue > 0 and clicks > 0")
    holdout = imputed.query("actual > 0 and clicks > 0")
    baseline = holdout.clicks * train.revenue.sum() / train.clicks.sum()
    assert (holdout.estimate / holdout.actual - 1).abs().median() < 0.2 * (
        baseline / holdout.actual - 1
    ).abs().median()


def test_stopped_slots_have_higher_risk_scores(spark, large_data):
    facts = load_current_facts(spark, large_data)
    active_pids, later_pids = (
        set(facts.pid[facts.week == date(2025, 3, monday)]) for monday in (10, 24)
    )
    scored = to_pandas(estimates.slot_stop_risk(spark, large_data))
    assert dict(zip(scored.pid, scored.stopped)) == {
        pid: pid not in later_pids for pid in active_pids
    }
    stopped_risk = scored.risk[scored.stopped].to_numpy()
    retained_risk = scored.risk[~scored.stopped].to_numpy()
    assert (np.sign(stopped_risk[:, None] - retained_risk).mean() + 1) / 2 > 0.8


@pytest.mark.parametrize(
    ("job", "prediction", "first_hidden", "hidden_metrics"),
    [
        (
            estimates.slot_revenue_forecast,
            ["pid", "day", "forecast"],
            "20250324",
            slice(4, 9),
        ),
        (
            estimates.revenue_imputation,
            ["pid", "day", "estimate"],
            "20250324",
            slice(8, 9),
        ),
        (estimates.slot_stop_risk, ["pid", "risk"], "20250317", slice(4, 9)),
    ],
)
def test_predictions_are_finite_and_free_of_holdout_leakage(
    spark, awkward_data, data, job, prediction, first_hidden, hidden_metrics
):
    perturbed = [list(row) for row in collect_rows(read_facts(spark, awkward_data))]
    for row in perturbed:
        if row[1] >= first_hidden:
            row[hidden_metrics] = ["777"] * len(row[hidden_metrics])
    before, after = (
        collect_rows(job(spark, data_dir), *prediction)
        for data_dir in (awkward_data, data(slot_facts=perturbed))
    )
    assert before and all(0 <= row[-1] < math.inf for row in before)
    assert {row[:-1]: row[-1] for row in after} == pytest.approx(
        {row[:-1]: row[-1] for row in before}, rel=1e-9
    )


def test_suggestions_meet_accuracy_threshold_for_new_slots(spark, large_data):
    suggestions = to_pandas(estimates.publisher_suggestion(spark, large_data))
    holdout = suggestions[
        suggestions.is_new & ~suggestions.publisher.isin(["other", "unknown"])
    ]
    assert len(holdout) > 100
    assert (holdout.suggested == holdout.publisher).mean() > 0.7
    assert suggestions.confidence.between(0, 1).all()


def test_suggestions_fall_back_from_site_to_member_to_market(spark, data):
    target_facts = [
        make_fact(11, pid="mm_1_1_9", name="星河"),
        make_fact(12, "20250101", "mm_1_2_9", None),
        make_fact(13, pid="", name=""),
    ]
    data_dir = data(slot_facts=target_facts, publisher_rules=RULES)
    assert set(
        collect_rows(
            estimates.publisher_suggestion(spark, data_dir), "suggested", "confidence"
        )
    ) == {(None, None)}

    labeled_slots = {
        "mm_1_1_1": "bravo",
        "mm_1_3_1": "星河",
        "mm_1_3_2": "星河",
        "a": "alpha",
        "b": "alpha",
        "mm_2_1_1": "alpha",
    }
    data(
        slot_facts=[
            make_fact(i, "20250101", *slot)
            for i, slot in enumerate(labeled_slots.items())
        ]
    )
    assert collect_rows(estimates.publisher_suggestion(spark, data_dir)) == [
        ("", "other", True, "alpha", 3 / 7),
        ("mm_1_1_9", "星河", True, "bravo", 1 / 2),
        ("mm_1_2_9", "unknown", False, "星河", 2 / 4),
    ]


def test_segments_are_compact_and_converged(spark, medium_data):
    sums = load_current_facts(spark, medium_data).query(
        "requests > 0 and impressions > 0 and clicks > 0 and revenue > 0"
    )
    sums = (
        sums.groupby("pid")[["requests", "impressions", "clicks", "revenue"]]
        .sum()
        .to_numpy()
    )
    segmented = to_pandas(estimates.slot_segments(spark, medium_data)).sort_values(
        "pid"
    )
    ratios = segmented[["fill_ratio", "click_ratio", "click_value"]].to_numpy()
    labels = segmented.segment.to_numpy()
    assert np.allclose(ratios, sums[:, 1:] / sums[:, :-1], atol=0)

    features = (np.log(ratios) - np.log(ratios).mean(0)) / np.log(ratios).std(0)
    distances = (
        (features[:, None] - [features[labels == label].mean(0) for label in range(5)])
        ** 2
    ).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.98
    assert distances.min(1).sum() <= 0.3 * (features**2).sum()


def test_identical_slots_share_one_segment(spark, data):
    invalid_facts = [
        make_fact(3, pid="c", clicks="x"),
        make_fact(4, pid="d", revenue="0"),
    ]
    data_dir = data(
        slot_facts=[make_fact(1, pid="a"), make_fact(2, pid="b"), *invalid_facts]
    )
    assert collect_rows(estimates.slot_segments(spark, data_dir), "pid", "segment") == [
        ("a", 0),
        ("b", 0),
    ]


def test_detects_level_shifts_and_ignores_outliers_drift_and_market_changes(
    spark, data
):
    rng = random.Random(4)

    def make_traffic_series(level_fn):
        def get_metrics(day):
            market_factor = (1.3 if day % 7 > 4 else 1) * (1.6 if day >= 50 else 1)
            return {
                "requests": (
                    "junk"
                    if day == 12
                    else round(1e6 * level_fn(day) * market_factor * rng.gauss(1, 0.04))
                )
            }

        return get_metrics

    slots = {f"steady{i}": make_traffic_series(lambda _: 1) for i in range(40)} | {
        "up": make_traffic_series(lambda day: 2 if day >= 30 else 1),
        "down and back": make_traffic_series(lambda day: 0.4 if 20 <= day < 41 else 1),
        "incident": make_traffic_series(lambda day: 0.01 if day in (25, 26, 40) else 1),
        "slide": make_traffic_series(lambda day: 0.92**day),
    }
    shifts = collect_rows(
        estimates.slot_level_shifts(spark, data(slot_facts=make_fact_series(slots))),
        "pid",
        "day",
        "factor",
    )
    expected = [("down and back", 20), ("down and back", 41), ("up", 30)]
    assert [(pid, (day - FIRST_DAY).days) for pid, day, _ in shifts] == expected
    assert [factor for _, _, factor in shifts] == pytest.approx([0.4, 2.5, 2], rel=0.1)


def test_flags_only_injected_click_bursts(spark, data):
    rng = random.Random(5)

    def make_click_series(ctr_fn):
        def get_metrics(day):
            market_factor = 3 if day == 55 else 1
            return {
                "impressions": 100_000,
                "clicks": round(
                    100_000 * ctr_fn(day) * market_factor * rng.gauss(1, 0.05)
                ),
            }

        return get_metrics

    slots = {
        f"usual{i}": make_click_series(lambda _, i=i: 0.01 + i / 2000)
        for i in range(30)
    } | {
        "always high": make_click_series(lambda _: 0.05),
        "burst": make_click_series(lambda day: 0.15 if day in (40, 41) else 0.015),
        "burst from below": make_click_series(lambda day: 0.005 if day == 0 else 0.001),
        "new": lambda day: day == 69 and {"impressions": 1000, "clicks": 900},
        "tiny": lambda day: {"impressions": 9, "clicks": int(day == 30)},
        "junk": lambda _: {"impressions": "", "clicks": -1},
    }
    facts = make_fact_series(slots)
    scores_df = estimates.invalid_traffic_scores(spark, data(slot_facts=facts))
    assert scores_df.where("score >= 0").count() == len(facts)
    flagged = collect_rows(scores_df.where("is_suspect"), "pid", "day")
    expected = [("burst", 40), ("burst", 41), ("burst from below", 0), ("new", 69)]
    assert [(pid, (day - FIRST_DAY).days) for pid, day in flagged] == expected


def test_proposes_publisher_keywords_but_not_formats_apps_or_placeholders(spark, data):
    names_by_member = {
        1: ["marrow_Appone_feed", "Appone-marrow-video", "alpha feed", "test"],
        2: ["marrow Apptwo feed", "bravo video", "ＡＬＰＨＡ feed", "test", None],
        3: ["ＡＬＰＨＡ video", ""],
    }
    slots = [
        (f"mm_{member}_1_{zone}", name)
        for member, names in names_by_member.items()
        for zone, name in enumerate(names)
    ]
    facts = [make_fact(i, "20250330", *slot) for i, slot in enumerate(slots)]
    proposals_df = estimates.keyword_discovery(
        spark, data(slot_facts=facts, publisher_rules=RULES)
    )
    assert collect_rows(
        proposals_df, "place", "keyword", "variant_of", "slot_count", "revenue"
    ) == [
        (1, "marrow", None, 3, Decimal("4.5")),
        (2, "ＡＬＰＨＡ", "alpha", 2, 3),
    ]


@pytest.mark.parametrize(
    "job",
    [
        estimates.slot_level_shifts,
        estimates.invalid_traffic_scores,
        estimates.slot_segments,
        estimates.keyword_discovery,
    ],
)
def test_edge_case_rows_produce_finite_values(spark, awkward_data, job):
    values = [
        value
        for row in job(spark, awkward_data).collect()
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, values))


def test_finds_keywords_in_names_without_delimiters(spark, data):
    names = "marrowFeed marrowVideo splashMarrow2 quillfeed quillvideo 青岚信息流 青岚开屏 视频青岚".split()
    names += (
        "alphaFeed alphaVideo splashAlpha_alpha 星河信息流 星河开屏 视频星河".split()
    )
    facts = [make_fact(i, pid=f"mm_{i}_1_1", name=name) for i, name in enumerate(names)]
    proposals_df = estimates.keyword_discovery(
        spark, data(slot_facts=facts, publisher_rules=RULES)
    )
    assert collect_rows(proposals_df, "keyword") == [("marrow",), ("quill",), ("青岚",)]


@pytest.mark.parametrize(
    ("names", "keywords"),
    [
        ("feedmarrow videomarrow", ["marrow"]),
        ("marrowfeed_01 marrowvideo_02", ["marrow"]),
        ("TOPMARROWFEED_1 2_SIDEMARROWVIDEO", ["MARROW"]),
        ("marrow_1 marrow_2 sparrow_1 sparrow_2", ["marrow", "sparrow"]),
    ],
)
def test_finds_substring_keywords_but_prefers_whole_words(spark, data, names, keywords):
    facts = [
        make_fact(i, pid=f"mm_{i}_1_1", name=name)
        for i, name in enumerate(names.split())
    ]
    proposals_df = estimates.keyword_discovery(
        spark, data(slot_facts=facts, publisher_rules=RULES)
    )
    assert collect_rows(proposals_df, "keyword", "slot_count") == [
        (keyword, 2) for keyword in keywords
    ]

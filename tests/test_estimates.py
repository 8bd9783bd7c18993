"""Tests that approximate results stay within their stated error bounds."""

import math

import pytest

from spanlens.analysis import estimates
from spanlens.plans import fleet
from spanlens.sources.tables import Tables
from tests.compare import assert_same_rows, collect_rows


def test_quantile_rank_error_is_within_half_a_percent(spark, fleet_dir, named_zones):
    groups = (
        named_zones[named_zones.tsc >= 0]
        .fillna({"platform": "-"})
        .groupby(["platform", "name"])
        .tsc
    )
    sorted_durations = {key: sorted(durations) for key, durations in groups}
    actual = collect_rows(fleet.approx_duration_quantiles(spark, fleet_dir))
    assert len(actual) == len(sorted_durations)
    for platform, name, n, *quantiles in actual:
        durations = sorted_durations[platform or "-", name]
        assert n == len(durations) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert durations[min_rank - 1] <= value <= durations[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, fleet_dir, named_zones):
    builds = named_zones.build_no.fillna(-1)
    actual = collect_rows(fleet.approx_instance_counts(spark, fleet_dir))
    assert len(actual) == builds.nunique() + 1
    for is_total, build_no, n_zones, n_names, n_instances in actual:
        group = (
            named_zones
            if is_total
            else named_zones[builds == (-1 if build_no is None else build_no)]
        )
        exact_instances = len(
            group[["capture_id", "name", "start_tsc"]].dropna().drop_duplicates()
        )
        assert n_zones == len(group)
        assert (n_names, n_instances) == pytest.approx(
            (group["name"].nunique(), exact_instances), rel=0.05, abs=2
        )


def test_sampled_totals_are_within_five_standard_errors(spark, fleet_dir, named_zones):
    timed_zones = named_zones[named_zones.tsc >= 0]
    actual = {
        name: (n, tsc)
        for name, n, tsc in collect_rows(fleet.sampled_zone_totals(spark, fleet_dir))
    }
    assert abs(sum(n for n, _ in actual.values()) - len(timed_zones)) <= 15 * math.sqrt(
        len(timed_zones)
    )
    within_bounds = []
    for name, durations in timed_zones.groupby("name").tsc:
        n, tsc = actual.get(name, (0, 0))
        l2_norm = math.sqrt(sum(float(duration) ** 2 for duration in durations))
        count_is_close = abs(n - len(durations)) <= 15 * math.sqrt(len(durations))
        within_bounds.append(
            count_is_close and abs(tsc - sum(durations)) <= 15 * l2_norm
        )
    assert sum(within_bounds) >= 0.98 * len(within_bounds)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    sample = collect_rows(estimates.sample_zones(tables.zones, tables.texts))
    assert set(sample) < set(collect_rows(tables.zones))
    assert_same_rows(
        estimates.sample_zones(tables.zones.repartition(3), tables.texts), sample
    )
    assert set(
        collect_rows(estimates.sample_zones(tables.zones, tables.texts, seed=1))
    ) != set(sample)

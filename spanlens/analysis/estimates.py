"""Approximate statistics across all captures, computed in a single pass with mergeable sketches and known error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from spanlens.analysis.dictionary import named, join_names_with_values
from spanlens.analysis.durations import with_valid_duration
from spanlens.analysis.profile import totals_by_id
from spanlens.functions.cycles import HAS_NON_NEGATIVE_DURATION
from spanlens.functions.sql import columns, sums
from spanlens.workspace import materialise

# HyperLogLog sketches of 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14

_HASH_RANGE = 1 << 32


def estimate_duration_quantiles(
    zones: DataFrame, texts: DataFrame, captures: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p95 and p99 durations per platform and name, with a rank error of about 1/``accuracy``."""
    quantiles_expr = (
        f"percentile_approx(duration_tsc, array(0.5, 0.95, 0.99), {accuracy:d})"
    )
    return (
        join_names_with_values(
            with_valid_duration(zones), texts, captures.select("capture_id", "platform")
        )
        .groupBy("platform", "name")
        .agg(*columns(n_zones="count(*)", tsc=quantiles_expr))
        .select(
            "platform",
            "name",
            "n_zones",
            *columns(p50_tsc="tsc[0]", p95_tsc="tsc[1]", p99_tsc="tsc[2]"),
        )
    )


def estimate_instance_counts(
    zones: DataFrame, texts: DataFrame, captures: DataFrame
) -> DataFrame:
    """Estimate distinct counts of names and of (capture, name, start) instances, per build and overall."""
    instance_hash = "if(start_tsc IS NULL, NULL, xxhash64(capture_id, name, start_tsc))"
    per_build = (
        join_names_with_values(zones, texts, captures.select("capture_id", "build_no"))
        .groupBy("build_no")
        .agg(
            *columns(
                n_zones="count(*)",
                names=f"hll_sketch_agg(xxhash64(name), {SKETCH_BITS})",
                instances=f"hll_sketch_agg({instance_hash}, {SKETCH_BITS})",
            )
        )
    )
    estimates = per_build.rollup("build_no").agg(
        *columns(
            is_total="grouping(build_no) = 1",
            n_zones="sum(n_zones)",
            approx_names="hll_sketch_estimate(hll_union_agg(names))",
            approx_instances="hll_sketch_estimate(hll_union_agg(instances))",
        )
    )
    return estimates.select(
        "is_total", "build_no", "n_zones", "approx_names", "approx_instances"
    )


def find_frequent_names(
    zones: DataFrame, texts: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the names that account for at least ``min_share`` of all named zones.

    Pre-aggregating by id before the dictionary join is cheaper than adding every zone to a sketch, so these counts
    happen to be exact.
    """
    counts = materialise(
        named(totals_by_id(zones), texts)
        .groupBy("name")
        .agg(*columns(approx_zones="sum(n_zones)"))
    )
    n_total = counts.agg(*sums("approx_zones")).scalar()
    return counts.withColumn("n_total", n_total).filter(
        f"approx_zones >= n_total * {float(min_share)}"
    )


def sample_zones(
    zones: DataFrame, texts: DataFrame, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample named zones that have a valid duration with probability ``rate``, leaving the rows unchanged.

    Sampling is based on a row hash, so it is deterministic across retries and repartitioning. Duplicate rows are
    either all kept or all dropped.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the sampling rate must be above 0 and at most 1, not {rate}")
    row_hash = pmod(xxhash64(lit(seed), *zones.columns), lit(_HASH_RANGE))
    return named(
        zones.filter(HAS_NON_NEGATIVE_DURATION).filter(row_hash < rate * _HASH_RANGE),
        texts,
    ).drop("name")


def estimate_totals_from_sample(
    sample: DataFrame, texts: DataFrame, rate: float = 0.1
) -> DataFrame:
    """Extrapolate each name's zone count and total cycles from a sample to the full dataset."""
    scale = 1 / rate
    per_name = named(totals_by_id(sample), texts).groupBy("name")
    return per_name.agg(
        *columns(
            est_zones=f"bigint(sum(n_zones) * {scale} + 0.5)",
            est_tsc=f"bigint(sum(total_tsc) * {scale} + 0.5)",
        )
    )

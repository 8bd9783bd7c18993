"""Ranking the captures whose profile is unusual for their platform and scene, with the zones to blame.

A capture is described by each template's share of its self time. What is *usual* among its peers is the median share,
and the usual spread is the median distance from that, so the anomalies themselves do not blur either. Shares are
compared on a square-root scale, which keeps large and small zones about equally noisy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from spanlens.analysis.dictionary import with_template
from spanlens.analysis.nesting import partial_self_times
from spanlens.analysis.register import with_capture_columns
from spanlens.functions.sql import columns
from spanlens.models.features import normalise_weights
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import (
    percentiles,
    rank_table,
    top_per_group,
    with_median,
)
from spanlens.operators.skew import measure_skew
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import materialise

# Converts a median absolute deviation to a standard deviation, assuming normally distributed values.
MAD_TO_SIGMA = 1.4826

# Added to every spread, so that a template with a near-constant share does not get a huge z-score for a small change.
MIN_SPREAD = 0.03


def rank_anomalies(
    zones: DataFrame,
    texts: DataFrame,
    captures: DataFrame,
    n_contributors: int = 3,
    min_peers: int = 8,
) -> DataFrame:
    """Rank captures that have self time, most anomalous first, with a row per top ``n_contributors`` template.

    ``deviation`` is a template's robust z-score, positive if it takes more time than the baseline, and ``score`` is
    the L2 norm of the capture's z-scores. ``peers`` names the comparison group: captures with the same platform and
    scene if there are at least ``min_peers``, falling back to the same scene, the same platform, then the whole fleet.
    """
    per_template = with_template(
        partial_self_times(zones, ["fullname_id"]), texts
    ).groupBy("capture_id", "template")
    weights = materialise(
        per_template.agg(*columns(weight="double(sum(self_tsc))")).filter("weight > 0")
    )
    levels = normalise_weights(weights, "sum(weight)").select(
        "capture_id", "template", *columns(level="sqrt(weight)")
    )

    memberships = _assign_peer_groups(weights.select("capture_id").distinct(), captures)
    eligible = memberships.filter(f"n_peers >= {min_peers:d} OR peers = 'fleet'")
    peer_groups = materialise(
        top_per_group(eligible, CAPTURE_KEYS, ["breadth"], 1).drop(
            "position", "breadth"
        )
    )
    baselines = materialise(
        _compute_baselines(
            levels,
            lookup_join(
                memberships, peer_groups.select("group_id").distinct(), ["group_id"]
            ),
        )
    )

    expected = lookup_join(
        peer_groups.select("capture_id", "group_id"), baselines, ["group_id"]
    )
    deviations = materialise(
        levels.join(expected, ["capture_id", "template"], "full")
        .fillna(0, ["level", "usual", "spread"])
        .select(
            "capture_id",
            "template",
            *columns(
                share="level * level",
                usual_share="usual * usual",
                deviation=f"(level - usual) / ({MAD_TO_SIGMA} * spread + {MIN_SPREAD})",
            ),
        )
    )
    scores = deviations.groupBy("capture_id").agg(
        *columns(score="sqrt(sum(deviation * deviation))")
    )
    ranked = rank_table(
        scores.join(peer_groups, "capture_id"), [desc("score"), "capture_id"], "rank"
    )
    contributors = top_per_group(
        deviations,
        CAPTURE_KEYS,
        [F.abs("deviation").desc(), "template"],
        n_contributors,
    )
    return ranked.join(
        contributors.withColumnRenamed("position", "blame_no"), "capture_id"
    ).select(
        *["rank", "capture_id", "platform", "scene", "peers", "n_peers", "score"],
        *["blame_no", "template", "share", "usual_share", "deviation"],
    )


def _assign_peer_groups(capture_ids: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per capture and peer group, with the group size. A lower ``breadth`` is a more specific group."""
    groups_expr = """
        stack(
            4,
            0, 'platform and scene', platform IS NOT NULL AND scene IS NOT NULL, xxhash64(0, platform, scene),
            1, 'scene', scene IS NOT NULL, xxhash64(1, scene),
            2, 'platform', platform IS NOT NULL, xxhash64(2, platform),
            3, 'fleet', true, xxhash64(3)
        ) AS (breadth, peers, applies, group_id)
    """
    metadata = with_capture_columns(capture_ids, captures, "platform", "scene")
    members = materialise(
        metadata.selectExpr("*", groups_expr).filter("applies").drop("applies")
    )
    return lookup_join(
        members,
        members.groupBy("group_id").agg(*columns(n_peers="count(*)")),
        ["group_id"],
    )


def _compute_baselines(levels: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute the median level (``usual``) and MAD (``spread``) per group and template.

    Only templates present in more than half of a group's captures are returned. Both values are 0 for the rest.
    """
    keys = ["group_id", "template"]
    group_levels = lookup_join(
        levels, memberships.select("capture_id", "group_id", "n_peers"), CAPTURE_KEYS
    )
    common_templates = (
        group_levels.groupBy(*keys, "n_peers")
        .count()
        .filter("2 * count > n_peers")
        .select(*keys)
    )
    dense_levels = (
        lookup_join(
            memberships.select("capture_id", "group_id"), common_templates, ["group_id"]
        )
        .join(levels, ["capture_id", "template"], "left")
        .fillna(0, ["level"])
    )
    skew = measure_skew(memberships, ["group_id"])
    abs_deviations = with_median(dense_levels, keys, "level", skew, "usual").withColumn(
        "distance", expr("abs(level - usual)")
    )
    return percentiles(
        abs_deviations, [*keys, "usual"], "distance", skew, spread=50
    ).select(*keys, "usual", "spread")

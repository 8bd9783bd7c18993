"""Find the hot path of each thread: the call chain that follows the longest zone at each level.

Descending one level per join would need as many joins as the maximum stack depth. Instead, each pass selects the
longest zones at many levels below the current zone as candidates, and traverses those. The highest-ranked candidate
contained in the current zone is guaranteed to be its longest child. If a full candidate list contains no child, the
next pass resumes from that zone and considers only the zones nested in it, so the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from spanlens.analysis.dictionary import with_decoded_text
from spanlens.functions.cycles import DURATION, IS_COMPLETE, HAS_NON_NEGATIVE_DURATION
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join, union_all
from spanlens.operators.ordered import top_per_group
from spanlens.schemas import LANE_KEYS, SPAN_KEYS, THREAD_KEYS
from spanlens.workspace import materialise

# Together these limit the number of candidates collected per thread in one pass.
MAX_CANDIDATES = 32
LEVELS_PER_PASS = 512

_ZONE_STRUCT = "struct(depth, position, start_tsc, end_tsc, fullname_id)"

_DESCENT_EXPR = """
    aggregate(
        shortlists,
        array(reached),
        (trail, zone) -> if(
            zone.depth - 1 = trail[0].depth
                AND zone.start_tsc >= trail[0].start_tsc AND zone.end_tsc <= trail[0].end_tsc,
            array_prepend(trail, zone),
            trail
        )
    )
"""


def find_hot_paths(
    zones: DataFrame, texts: DataFrame, shortlist: int = MAX_CANDIDATES
) -> DataFrame:
    """Return each thread's path from its longest zone at depth 0 to a leaf, following the longest child at each level.

    Ties are broken by earliest start, then lowest name id.
    """
    valid_zones = zones.filter(f"{IS_COMPLETE} AND {HAS_NON_NEGATIVE_DURATION}").select(
        *SPAN_KEYS, "fullname_id"
    )
    frontier = materialise(
        _top_zones_by_duration(valid_zones.filter("depth = 0"), 1).selectExpr(
            *THREAD_KEYS, f"{_ZONE_STRUCT} AS reached"
        )
    )
    segments = [frontier.select(*THREAD_KEYS, "reached.*")]
    while not frontier.isEmpty():
        extended_paths = materialise(
            _extend_hot_paths(valid_zones, frontier, shortlist)
        )
        segments.append(
            extended_paths.selectExpr(
                *THREAD_KEYS, "inline(slice(trail, 1, size(trail) - 1))"
            )
        )
        frontier = extended_paths.filter("may_go_on").selectExpr(
            *THREAD_KEYS, "trail[0] AS reached"
        )
    return with_decoded_text(union_all(*segments), texts, "fullname_id", "name").select(
        *THREAD_KEYS, "depth", "name", "start_tsc", *columns(duration_tsc=DURATION)
    )


def _top_zones_by_duration(zones: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        zones,
        LANE_KEYS,
        [expr(DURATION).desc(), "start_tsc", asc_nulls_last("fullname_id")],
        limit,
    )


def _extend_hot_paths(
    valid_zones: DataFrame, frontier: DataFrame, shortlist: int
) -> DataFrame:
    """Run one pass and return each thread's ``trail``, from the deepest zone found up to the prior ``reached`` zone."""
    descendants = lookup_join(valid_zones, frontier, THREAD_KEYS).filter(f"""
        depth - bigint(reached.depth) BETWEEN 1 AND {LEVELS_PER_PASS}
        AND start_tsc >= reached.start_tsc AND end_tsc <= reached.end_tsc
    """)
    needs_another_pass = f"""
        size(trail) > {LEVELS_PER_PASS}
        OR exists(shortlists, zone -> zone.depth - 1 = trail[0].depth AND zone.position = {shortlist:d})
    """
    return (
        _top_zones_by_duration(descendants, shortlist)
        .groupBy(*THREAD_KEYS, "reached")
        .agg(*columns(shortlists=f"sort_array(collect_list({_ZONE_STRUCT}))"))
        .withColumn("trail", expr(_DESCENT_EXPR))
        .select(*THREAD_KEYS, "trail", *columns(may_go_on=needs_another_pass))
    )

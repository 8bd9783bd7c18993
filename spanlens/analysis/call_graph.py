"""Per-capture call graphs: name A calls name B if a zone named A has a child named B."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from spanlens.analysis.dictionary import with_decoded_text
from spanlens.analysis.tally import CHILD_TSC, partition_zones, aggregate_zones
from spanlens.functions.sql import columns, sums
from spanlens.operators.graphs import shortest_hops, strong_components
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import group_total, with_running_aggregates
from spanlens.operators.skew import measure_skew
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import materialise


def compute_call_edges(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the call count and time per caller-callee pair, with the caller's share of the callee's time."""
    skew = measure_skew(texts, CAPTURE_KEYS)
    edges = skew.computed_once(_aggregate_edges(zones, texts))
    with_totals = with_running_aggregates(
        edges,
        ["capture_id", "callee"],
        ["caller"],
        skew,
        total=group_total("callee_tsc"),
    )
    return with_totals.withColumn(
        "share_of_callee", try_divide("callee_tsc", "total")
    ).drop("total")


def reach(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the call graph's transitive closure with minimum hop counts. A name reaches itself only via a cycle."""
    paths = shortest_hops(_build_call_graph(zones, texts), CAPTURE_KEYS)
    return paths.withColumnsRenamed({"source": "caller", "target": "callee"})


def find_recursion_groups(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Group recursive names by strongly connected component, labelling each group with its smallest name.

    Their inclusive times are overstated, because every recursion level is counted.
    """
    graph = _build_call_graph(zones, texts)
    members = materialise(
        strong_components(graph, CAPTURE_KEYS).toDF("capture_id", "name", "group_name")
    )
    group_sizes = members.groupBy("capture_id", "group_name").agg(
        *columns(group_size="count(*)")
    )
    self_loops = graph.filter("source = target").selectExpr(
        "capture_id", "source AS name", "true AS calls_itself"
    )
    with_sizes = lookup_join(members, group_sizes, ["capture_id", "group_name"])
    return with_sizes.join(self_loops, ["capture_id", "name"], "left").fillna(
        {"calls_itself": False}
    )


def _aggregate_edges(zones: DataFrame, texts: DataFrame) -> DataFrame:
    partitioned = partition_zones(zones, ["fullname_id"])
    edge_keys = ["fullname_id", "child_fullname_id"]
    edges = aggregate_zones(
        partitioned,
        edge_keys,
        having="n_calls > 0",
        n_calls="sum(n_calls)",
        callee_tsc=CHILD_TSC,
    )
    names = texts.filter("content IS NOT NULL")
    for id_column, role in (("fullname_id", "caller"), ("child_fullname_id", "callee")):
        edges = with_decoded_text(edges, names, id_column, role, how="inner")
    return edges.groupBy("capture_id", "caller", "callee").agg(
        *sums("n_calls", "callee_tsc")
    )


def _build_call_graph(zones: DataFrame, texts: DataFrame) -> DataFrame:
    return materialise(
        _aggregate_edges(zones, texts).selectExpr(
            "capture_id", "caller AS source", "callee AS target"
        )
    )

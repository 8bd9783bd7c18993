"""Split CSV text of any size into parts aligned to record boundaries, in parallel.

The input arrives in *chunks* that end at line breaks, but a line break may fall inside a quoted cell. Each chunk is
therefore parsed twice, assuming it starts inside and outside quotes. Running aggregates over the per-chunk statistics
then give its actual quote state and record offset. Only records that span chunks need to be reassembled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, right, try_element_at, when

from spanlens.functions.csv_text import split_records
from spanlens.functions.sql import columns
from spanlens.operators.ordered import max_before, with_running_aggregates, running_sum
from spanlens.operators.skew import measure_skew
from spanlens.workspace import materialise

_CHUNK_KEY = ["csv_id", "place"]


def align_to_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Convert materialised chunks (``csv_id``, ``place``, ``text``) into parts whose ``content`` is complete records.

    ``first_row`` is the zero-based index of a part's first record within its sheet.
    """
    chunks_df = chunks_df.filter("text != ''")
    positioned_df = chunks_df.join(_compute_chunk_positions(chunks_df), _CHUNK_KEY)
    parseable_text = when(col("is_inside"), concat(lit('"'), "text")).otherwise(
        col("text")
    )
    records_df = positioned_df.withColumn(
        "records", split_records(parseable_text)
    ).withColumn("is_open", _ends_inside_quotes(col("records")))

    n_complete_expr = "size(records) - int(is_inside) - int(is_open)"
    complete_records_expr = f"array_join(slice(records, 1 + int(is_inside), greatest({n_complete_expr}, 0)), '\\n')"
    segments_expr = f"""stack(
        3,
        is_inside, true, first_row, substr(get(records, 0), 2),
        {n_complete_expr} > 0, false, first_row + int(is_inside), {complete_records_expr},
        is_open AND {n_complete_expr} >= 0, true, first_row + size(records) - 1, try_element_at(records, -1)
    ) AS (is_there, is_shared, first_row, content)"""
    segments_df = materialise(
        records_df.selectExpr(*_CHUNK_KEY, segments_expr).filter("is_there")
    )
    concat_agg = columns(
        content="array_join(sort_array(collect_list(struct(place, content))).content, '')"
    )
    reassembled_df = (
        segments_df.filter("is_shared").groupBy("csv_id", "first_row").agg(*concat_agg)
    )
    return reassembled_df.union(
        segments_df.filter("NOT is_shared").select(*reassembled_df.columns)
    )


def _compute_chunk_positions(chunks_df: DataFrame) -> DataFrame:
    """Return whether each chunk starts inside quotes, and the index of the first record that it overlaps."""
    candidate_parses_df = chunks_df.select(
        *_CHUNK_KEY,
        split_records(col("text")).alias("outside"),
        split_records(expr("""'"' || text""")).alias("inside"),
    )
    opens_quote = _ends_inside_quotes(col("outside")).alias("opens")
    stays_in_quotes = _ends_inside_quotes(col("inside")).alias("stays_open")
    record_count_cols = columns(n_outside="size(outside)", n_inside="size(inside) - 1")
    chunk_stats_df = materialise(
        candidate_parses_df.select(
            *_CHUNK_KEY, opens_quote, stays_in_quotes, *record_count_cols
        )
    )

    # A chunk either resets the quote state (it ends in the same state however it starts), preserves it or toggles it.
    # The state therefore follows from the most recent reset and the number of toggles since.
    skew = measure_skew(chunk_stats_df, ["csv_id"])
    toggle_expr = "int(opens AND NOT stays_open)"
    toggle_counts_df = with_running_aggregates(
        chunk_stats_df, ["csv_id"], ["place"], skew, n_flips=running_sum(toggle_expr)
    )
    last_reset_agg = max_before(
        "if(opens = stays_open, struct(place, int(opens) - n_flips AS state), NULL)"
    )
    is_inside_expr = f"pmod(coalesce(settled.state, 0) + n_flips - {toggle_expr}, 2) = 1 AS is_inside"
    quote_state_df = with_running_aggregates(
        toggle_counts_df, ["csv_id"], ["place"], skew, settled=last_reset_agg
    ).selectExpr("*", is_inside_expr)
    n_started_expr = "if(is_inside, n_inside, n_outside)"
    record_counts_df = with_running_aggregates(
        quote_state_df, ["csv_id"], ["place"], skew, so_far=running_sum(n_started_expr)
    )
    return record_counts_df.select(
        *_CHUNK_KEY,
        "is_inside",
        *columns(first_row=f"so_far - {n_started_expr} - int(is_inside)"),
    )


def _ends_inside_quotes(records: Column) -> Column:
    """Check whether a chunk ends inside quotes, the only case in which its last record keeps the trailing line break."""
    return (
        right(try_element_at(records, lit(-1)), lit(1))
        .isin("\r", "\n")
        .eqNullSafe(True)
    )

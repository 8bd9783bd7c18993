"""Test cross-document line deduplication against reference SQL and hand-computed cases."""

from spanlens.llm import line_dedup, queries, statements
from tests.compare import assert_same_rows
from tests.llm.samples import assert_matches_sql, make_documents_df

FOOTER = "Written by the editors"


def test_corpus_matches_reference_sql(spark, corpus_dir, tiny_batches):
    assert_matches_sql(
        queries.shared_lines(spark, corpus_dir), statements.SHARED_LINES, corpus_dir
    )


def test_only_lowest_doc_id_keeps_all_occurrences_of_a_shared_line(spark):
    rows = [
        (None, f"{FOOTER}\nonly without an id"),
        (7, f" {FOOTER.upper()}\r\nshort one\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé"),
        *[(3, f"{FOOTER}\nshort one\n{FOOTER}\néééééééééé")] * 2,
        (3, FOOTER),
        (8, f"{FOOTER}\n{FOOTER}"),
        (9, None),
    ]
    expected = [
        (None, "only without an id", 2, 1),
        (7, "short one\nÉÉÉÉÉÉÉÉÉÉ", 4, 2),
        *[(*rows[2], 4, 0)] * 2,
        (3, FOOTER, 1, 0),
        (8, "", 2, 2),
        (9, "", 1, 0),
    ]
    assert_same_rows(
        line_dedup.drop_shared_lines(make_documents_df(spark, rows)), expected
    )


def test_builds_a_compressed_bitmap_for_every_document(spark):
    lines = [f"line number {i}" for i in range(200_000)]
    bitmaps_df = line_dedup.build_keep_bitmaps(
        make_documents_df(spark, [(1, lines[77]), (2, "\n".join(lines)), (3, None)])
    )
    short_doc, long_doc, null_doc = sorted(bitmaps_df.collect())
    assert [
        (row.n_lines, row.n_dropped) for row in (short_doc, long_doc, null_doc)
    ] == [(1, 0), (200_000, 1), (1, 0)]
    assert (
        ~line_dedup.decompress_bitmap(long_doc.keep_bitmap, long_doc.n_lines)
    ).nonzero()[0].tolist() == [77]
    assert len(long_doc.keep_bitmap) < 100

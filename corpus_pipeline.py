"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each of the ``STAGES`` takes a session, the previous stage's output, and the data directory. All but the last preserve
the input schema; ``n_chars`` is recomputed to match the text. The first stage filters out null and empty texts.
See the individual operators for how null ids, duplicate rows and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from spanlens.functions.sql import quoted
from spanlens.llm import decontamination, line_dedup, packing, quality, simhash
from spanlens.llm.corpus import read_table, settle
from spanlens.llm.queries import WORD_TOKENIZER, piece_digests
from spanlens.llm.tokens import get_tokenizer_path
from spanlens.workspace import temporary_stages


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed."""
    return _restore_columns(
        docs,
        quality.clean(_nest_metadata_columns(docs), carry=["others"]).filter("kept"),
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document. All documents are kept, and null texts become empty."""
    return _restore_columns(
        docs,
        line_dedup.drop_shared_lines(_nest_metadata_columns(docs), carry=["others"]),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts with no words form a single cluster."""
    return _restore_columns(
        docs,
        simhash.drop_near_duplicates(_nest_metadata_columns(docs), carry=["others"]),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Documents with no text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    leaks = decontamination.find_leaks(
        _nest_metadata_columns(docs), benchmark, carry=["text", "others"]
    )
    return _restore_columns(docs, leaks.filter("n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids.

    A null or empty text is packed as just the EOS token, a long text spans multiple sequences, and duplicate rows are
    packed separately.
    """
    return piece_digests(_pack_documents(docs))


STAGES = [
    ("quality_rules", clean_lines),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output to shared storage."""
    return settle(STAGES[-1][1](spark, _run_filter_stages(spark, sf_dir), sf_dir))


def write_training_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write the training sequences, including token ids, to the new directory ``output``."""
    with temporary_stages():
        packing.assemble_sequences(
            _pack_documents(_run_filter_stages(spark, sf_dir))
        ).write.parquet(output)


def _run_filter_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, get_tokenizer_path(WORD_TOKENIZER))


def _nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in an ``others`` struct to avoid name collisions with operator output."""
    metadata = struct(*[quoted(name) for name in docs.columns if name != "text"])
    return docs.select("doc_id", "text", metadata.alias("others"))


def _restore_columns(docs: DataFrame, nested_docs: DataFrame) -> DataFrame:
    """Flatten ``text`` and the ``others`` struct back into the columns of ``docs``, recomputing ``n_chars``."""
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    return nested_docs.select(
        *[overrides.get(name, col("others")[name]).alias(name) for name in docs.columns]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    write_training_sequences(
        SparkSession.builder.getOrCreate(), arguments.data_dir, arguments.output_dir
    )

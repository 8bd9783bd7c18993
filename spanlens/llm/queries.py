"""Predefined queries over the ``documents`` table of a data directory. Long outputs are replaced with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from spanlens.functions.sql import columns
from spanlens.llm import (
    decontamination,
    language,
    line_dedup,
    packing,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from spanlens.llm.corpus import read_table
from spanlens.llm.tokens import get_tokenizer_path
from spanlens.workspace import new_staging_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences that match the corpus's source mixture and return each piece's position."""
    return piece_digests(
        packing.pack(
            _read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
        )
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces with their CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines against earlier documents and return line counts and a digest of each remaining text."""
    deduplicated_df = line_dedup.drop_shared_lines(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", *columns(kept_sha256="sha2(text, 256)")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the ``benchmark`` table, and summarise the matching items."""
    leaks_df = decontamination.find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    summary_cols = columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return leaks_df.select("doc_id", "n_words", "n_hit", *summary_cols)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead, body and footer.

    A token that spans two sections is assigned to the one it overlaps most.
    """
    sections_df = token_counts.with_prose_sections(_read_documents(spark, data_dir))
    return token_counts.count_by_section(
        sections_df, get_tokenizer_path(BYTE_TOKENIZER), rule="most"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    staging_path = new_staging_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        staging_path,
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    restored_df = token_files.read_token_files(spark, staging_path)
    return restored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, along with the underlying metrics."""
    return quality.clean(_read_documents(spark, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters_df = simhash.near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.select(
        "doc_id",
        *columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on a 75% split; the rest is ``held_out`` for evaluation."""
    held_out_sql = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
    documents = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", *columns(held_out=held_out_sql)
    )
    predictions_df = language.identify_languages(
        documents,
        language.train_identifier(documents.filter("NOT held_out")),
        ["doc_id", "held_out"],
    )
    return predictions_df.select(
        "doc_id", "held_out", *columns(lang_pred="closest"), "score", "bits", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return the amount removed and a digest of each remaining text."""
    deduplicated_df = repeats.remove_repeats(_read_documents(spark, data_dir))
    summary_cols = columns(
        n_spans="bigint(size(removed))", kept_sha256="sha2(kept, 256)"
    )
    return deduplicated_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a model trained on 80% of the ``labels``; the rest is ``held_out``."""
    held_out_sql = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
    documents = _read_documents(spark, data_dir).select(
        "doc_id", "text", *columns(held_out=held_out_sql)
    )
    scorer = toxicity.train(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT {held_out_sql}")
    )
    scored_df = toxicity.score(documents, scorer, ["doc_id", "held_out"])
    return scored_df.select(
        "doc_id", "held_out", "score", *columns(predicted="int(score >= 0.5)")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")

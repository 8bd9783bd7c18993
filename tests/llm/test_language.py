"""Test character n-gram models against the Kneser-Ney formula, and language identification on held-out documents."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from spanlens.llm import hash_arrays, kneser_ney, language, queries
from spanlens.llm.corpus import select_text_rows
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose

# Syllables used to generate synthetic languages.
NORTH = ["kir", "sto", "vak", "ül", "en"]
SOUTH = ["la", "mio", "ve", "ña", "en"]
STRANGE = ["zzq", "xw", "щи", "jh"]


def extract_trigrams(text: str) -> list[str]:
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def smoothed_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / 140_000
    lower_order_prob = smoothed_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(count) for count in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropies_match_reference_formula(spark):
    training_texts = [generate_prose(1, 40, NORTH), "Kir, 12 STOÜL!", "..."]
    training_df = select_text_rows(
        make_documents_df(spark, enumerate(training_texts)), lang="'north'", fold="1"
    )
    counts = kneser_ney.count_ngrams(training_df, order=3)
    texts = [generate_prose(2, 9, NORTH), "  ...unseen? Letters", "", "7"]
    text_array = pa.array(texts, pa.binary())
    bits, n_chars = kneser_ney.fit(counts, 3).cross_entropies(text_array)

    trigram_counts = Counter(
        ngram for text in training_texts for ngram in extract_trigrams(text)
    )
    assert n_chars.tolist() == [len(extract_trigrams(text)) for text in texts]
    expected_bits = [
        -sum(
            math.log2(smoothed_probability(trigram_counts, ngram))
            for ngram in extract_trigrams(text)
        )
        for text in texts
    ]
    assert bits[:, 0] * n_chars == pytest.approx(expected_bits)


def test_sharded_predictions_match_formula_and_break_ties_alphabetically(
    spark, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "SHARD_ROWS", 40)
    training_texts = {
        "north": generate_prose(1, 60, NORTH),
        "south": generate_prose(2, 60, SOUTH),
        "austral": generate_prose(2, 60, SOUTH),
    }
    identifier = language.train_identifier(
        make_documents_df(
            spark, [(1, *row[::-1]) for row in training_texts.items()], "lang string"
        ),
        order=3,
    )
    counts = {
        lang: Counter(extract_trigrams(text)) for lang, text in training_texts.items()
    }
    n_ngrams = sum(
        len({ngram[start:] for ngram in lang_counts for start in range(3)})
        for lang_counts in counts.values()
    )
    assert identifier.models.n_ngrams == n_ngrams

    def find_closest_language(text: str) -> tuple[float, str]:
        bits_by_lang = {
            lang: [
                -math.log2(smoothed_probability(counts[lang], ngram))
                for ngram in extract_trigrams(text)
            ]
            for lang in counts
        }
        return min((sum(bits) / len(bits), lang) for lang, bits in bits_by_lang.items())

    texts = [
        generate_prose(
            seed, 1 + seed % 4, [NORTH, SOUTH, NORTH + SOUTH, STRANGE][seed % 7 % 4]
        )
        for seed in range(28)
    ]
    predictions = sorted(
        language.identify_languages(
            make_documents_df(spark, enumerate(texts)), identifier
        ).collect()
    )
    expected_bits, expected_labels = zip(*map(find_closest_language, texts))
    assert [row.closest for row in predictions] == list(expected_labels) and set(
        expected_labels
    ) == {"austral", "north"}
    assert [row.bits for row in predictions] == pytest.approx(expected_bits)


def test_trains_on_edge_case_rows(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows(generate_prose(1, 400_000))]
    docs = make_documents_df(spark, rows, "lang string")
    expected = [
        (doc_id, "odd" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        language.identify_languages(docs, language.train_identifier(docs)).select(
            "doc_id", "closest"
        ),
        expected,
    )


def test_identifies_held_out_documents(spark, fleet_dir):
    ground_truth = (
        spark.read.parquet(f"{fleet_dir}/documents.parquet")
        .select("doc_id", "lang")
        .toPandas()
    )
    predictions = (
        queries.language_predictions(spark, fleet_dir).toPandas().merge(ground_truth)
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(ground_truth)
        and len(held_out) > 200
        and predictions.score.between(0, 1).all()
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and held_out.rejected.mean() <= 0.03
    assert held_out.score.mean() == pytest.approx(
        (held_out.lang_pred == held_out.lang).mean(), abs=0.03
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark):
    training_rows = [
        (n, generate_prose(n, 30, [NORTH, SOUTH][n % 2]), ["north", "south"][n % 2])
        for n in range(600)
    ]
    training_rows += [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_prose(0, 500, STRANGE), None),
        training_rows[0],
    ]
    identifier = language.train_identifier(
        make_documents_df(spark, training_rows, "lang string"), false_rejections=0.02
    )
    assert identifier.models.languages == ("north", "south")

    rows = [
        (1, generate_prose(-1, 400_000, NORTH)),
        *[(None, generate_prose(-2, 99, SOUTH))] * 2,
        (3, generate_prose(3, 30, STRANGE)),
    ]
    result_df = language.identify_languages(
        make_documents_df(spark, [*rows, (4, None), (5, "12 \u0301 ?")]), identifier
    )
    expected = [
        (1, "north", False),
        *[(None, "south", False)] * 2,
        *[(doc_id, "und", True) for doc_id in (3, 4, 5)],
    ]
    assert_same_rows(result_df.select("doc_id", "lang", "rejected"), expected)
    assert_same_rows(
        result_df.where("closest = 'und'").select("doc_id", "score", "bits"),
        [(4, 0.0, None), (5, 0.0, None)],
    )

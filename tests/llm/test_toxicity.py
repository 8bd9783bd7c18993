"""Tests for toxicity features and held-out scores. All abusive texts are synthetic and the slurs are invented."""

import math
from random import Random

import pandas as pd
import pyarrow as pa
import pytest

from spanlens.llm import queries, toxicity
from spanlens.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    WordIndex,
    WordLists,
    extract_features,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def extract_nonzero_features(
    *texts: str | None, lexicon: Lexicon = Lexicon()
) -> list[dict[str, float]]:
    """Return the nonzero features of each text."""
    features = extract_features(pa.array(texts, pa.string()), WordLists(), lexicon)
    assert tuple(features) == FEATURES
    return [
        {name: values[row] for name, values in features.items() if values[row]}
        for row in range(len(texts))
    ]


def test_features_match_hand_computed_values():
    lexicon = Lexicon(["blorf", "snarg-"], [0.5, 0.25])
    (features,) = extract_nonzero_features(
        "You're such an IDIOT!!! F*ck this blorf, 1d10t snargles", lexicon=lexicon
    )
    expected = {
        "insult_density": 2 / 10,
        "profanity_density": 1 / 10,
        "listed_peak": 3,
        "learned_word_density": 0.5 / 10,
        "learned_stem_density": 0.25 / 10,
        "lexicon_peak": 3.75,
        "lexicon_density": 3.75 / 10,
        "second_person_density": 1 / 10,
        "second_person_proximity": 1 / 4,
        "capital_rate": 3 / 10,
        "shouting_rate": 1 / 10,
        "exclamation_rate": 3 / 10,
        "repeated_mark_rate": 2 / 10,
        "obfuscation_rate": 2 / 10,
        "disguised_abuse_density": 2 / 10,
        "log_words": math.log(11),
    }
    assert features == pytest.approx(expected)


@pytest.mark.parametrize(
    "word", ["stuuuupid", "m.o.r.o.n", "$cum", "l0ser", "id**t", "«Crétin»"]
)
def test_detects_obfuscated_and_quoted_insults(word):
    assert extract_nonzero_features(word)[0]["insult_density"] == 1


@pytest.mark.parametrize(
    "word",
    [
        "idi\u043et",
        "m\u03bfr\u03bfn",
        "stu\u200bpid",
        "ｌｏｓｅｒ",
        "𝐈𝐝𝐢𝐨𝐭",
        "f\u0336o\u0336o\u0336l\u0336",
    ],
)
def test_flags_insults_with_unicode_confusables_as_obfuscated(word):
    (features,) = extract_nonzero_features(word)
    assert features["insult_density"] == features["disguised_abuse_density"] == 1


def test_ordinary_multilingual_words_are_not_flagged_as_obfuscated():
    text = "хорошо καλημέρα e\u0301te\u0301 Wör\u00adter می\u200cروم PDF-файл"
    assert "obfuscation_rate" not in extract_nonzero_features(text)[0]


def test_features_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        "so stupid",
        "you there!",
        "!idiot",
        f"idiot {'and ' * 60} idiot moron",
    ]
    batch_features = extract_nonzero_features(*texts)
    assert batch_features == [extract_nonzero_features(text)[0] for text in texts]
    assert batch_features[:2] == [{}, {}] and batch_features[-1]["listed_peak"] == 2


def test_document_frequency_ignores_sparse_stems_but_counts_their_words():
    texts = [
        "snargles",
        f"snargles {'and ' * 99}",
        f"snargles {'and ' * 100}",
        f"snargle snargles {'and ' * 198}",
        None,
    ]
    doc_frequencies = WordIndex.of(pa.array(texts)).spread()
    words, stems = (
        dict(zip(terms.to_pylist(), n_texts)) for terms, n_texts in doc_frequencies
    )
    assert words == {"snargles": 4, "snargle": 1, "and": 3} and stems["snarg-"] == 3


def test_learns_unlisted_slurs_and_second_person_abuse_from_labels(spark, tmp_path):
    def make_text(seed: int) -> str:
        """Generate one of four text types: a slur, a personal insult (both toxic), a weather complaint or neutral text."""
        slur = f"zibber{Random(seed).choice(['s', 'ing', 'ish'])}"
        prefix, suffix = [
            (slur, ""),
            ("you stupid", ""),
            ("stupid rain", "you"),
            ("", "you"),
        ][seed % 4]
        return f"{prefix} {generate_prose(seed, 20 + seed % 41)} {suffix}"

    labels = [
        *[(seed, int(seed % 4 < 2)) for seed in range(400)],
        (0, 0),
        (None, 1),
        (2, None),
        (999, 1),
    ]
    train_df = make_documents_df(
        spark,
        [*[(seed, make_text(seed)) for seed in range(400)], *[(0, make_text(0))] * 200],
    )
    scorer = toxicity.train(
        train_df,
        make_df(spark, LABEL_SCHEMA, labels),
        toxicity.TrainingConfig(most_examples=350, n_trees=4),
    )
    assert "zibbe-" in scorer.lexicon.terms and len(scorer.lexicon.terms) < 8

    held_out_rows = [(seed, make_text(seed)) for seed in range(400, 480)]
    long_text = f"{generate_prose(1, 400_000)} you stupid"
    *scored_rows, long_row = sorted(
        toxicity.score(
            make_documents_df(spark, [*held_out_rows, (800, long_text)]), scorer
        ).collect()
    )
    assert [round(row.score) for row in scored_rows] == [
        seed % 4 < 2 for seed, _ in held_out_rows
    ]
    # No training example covers one insult in a book-length text, so accept any valid score but require detection.
    assert (long_row.second_person_proximity, long_row.listed_peak) == (
        1,
        1,
    ) and 0 <= long_row.score <= 1

    toxicity.write(spark, scorer, str(tmp_path))
    assert (
        sorted(
            toxicity.score(
                make_documents_df(spark, held_out_rows),
                toxicity.read(spark, str(tmp_path)),
            ).collect()
        )
        == scored_rows
    )


def test_scorer_without_trees_round_trips_and_is_not_overwritten(spark, tmp_path):
    scorer = toxicity.ToxicityScorer(
        WordLists(insults=("blörf",)), Lexicon(("snarg-",), (0.25,)), 1.0
    )
    toxicity.write(spark, scorer, str(tmp_path))
    with pytest.raises(FileExistsError):
        toxicity.write(
            spark, toxicity.ToxicityScorer(WordLists(), Lexicon(), 0.0), str(tmp_path)
        )
    assert toxicity.read(spark, str(tmp_path)) == scorer


@pytest.mark.parametrize(
    "labels, rate", [([], 0.0), ([(5, 0), (6, 0)], 0.0), ([(5, 1)], 1.0)]
)
def test_scores_fall_back_to_base_rate_without_both_classes(spark, labels, rate):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    scored_df = toxicity.score(
        docs_df, toxicity.train(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [(doc_id, rate) for doc_id, _ in make_edge_case_rows()],
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    predictions = queries.toxicity_scores(spark, str(data_root / "sf0.1")).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    assert len(predictions) == 10_000 and predictions.score.between(0, 1).all()
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.015)
    assert ((held_out.score - held_out.toxic) ** 2).mean() <= 0.015

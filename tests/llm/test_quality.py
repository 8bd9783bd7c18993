"""Test line rules on hand-written pages, and base counts against brute force. The low-quality samples are synthetic."""

import re
from collections import Counter
from random import Random

import pandas as pd

from spanlens.llm import quality, queries
from tests.compare import assert_same_rows
from tests.llm.samples import (
    NON_ENGLISH_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            line in lines[:i] and bool(re.search(r"[^ \t-\r]", line))
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_counts_match_brute_force(spark):
    rng = Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "é#\n"], [9, 3, 1], k=rng.randrange(80)))
        for _ in range(300)
    ]
    rows = make_edge_case_rows(
        *repetitive_texts, generate_prose(1, 50) * 2, generate_prose(2, 400_000)
    )
    assert_same_rows(
        quality.clean(make_documents_df(spark, rows)).select(BASE_COLUMNS),
        [(n, *compute_base_counts(t or "")) for n, t in rows],
    )


def test_removes_failing_lines_and_keeps_surrounding_prose(spark):
    first = generate_prose(1, 28)
    second = generate_prose(2, 90)
    page = [
        "Home | News | Sport | Weather",
        "Sign in",
        first,
        "",
        "BUY!! NOW!! CHEAP!!",
        "$$$ ### win big today, friend %%%",
        second,
        first,
        "This site uses cookies, as you know.",
    ]
    (row,) = quality.clean(
        make_documents_df(spark, [(1, "\n".join(page))]),
        quality.QualityRules(most_repeat_percent=50),
    ).collect()
    assert (row.text, row.kept) == (f"{first}\n\n{second}", True)
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (4, 2, 2)


def test_keeps_non_english_prose_and_removes_navigation_and_boilerplate(spark):
    long_chinese_lines = [
        "我们读了" + "这份很长的文件" * 12 + "隐私政策。",
        "他说今天的天气很好 · 我们决定一起去公园散步",
    ]
    boilerplate_lines = [
        "» Главная.",
        "Zum Inhalt springen",
        "© 2031, tous droits RÉSERVÉS.",
        "本站版权所有。",
        "[ login ].",
    ]
    texts = [*NON_ENGLISH_TEXTS, "\n".join([NON_ENGLISH_TEXTS[2], *long_chinese_lines])]
    pages = [*texts, *("\n".join([*boilerplate_lines, text]) for text in texts)]
    cleaned_df = quality.clean(make_documents_df(spark, enumerate(pages)))
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "kept"),
        [(*row, True) for row in enumerate(texts * 2)],
    )


def test_keeps_french_dialogue_and_thai_paragraphs_but_removes_breadcrumbs_and_tag_lists(
    spark,
):
    dialogue = [
        "« Bonjour. »",
        "« Oui » dit-elle.",
        "« Toi » ou « moi » ?",
        "et voilà tout. »",
    ]
    prose_lines = [
        generate_prose(1, 300),
        *dialogue,
        " ".join(f"วันนี้เราอ่านหนังสือถึงหน้าที่ {page}" for page in range(60)),
    ]
    boilerplate_lines = [
        "Accueil » Livres » Romans",
        "« Précédent | Suivant »",
        " ".join(f"ข่าว {n}" for n in range(60)),
    ]
    (row,) = quality.clean(
        make_documents_df(spark, [(1, "\n".join([*boilerplate_lines, *prose_lines]))])
    ).collect()
    assert (row.text, row.n_navigation_lines, row.kept) == (
        "\n".join(prose_lines),
        2,
        True,
    )


def violates_line_rule(line: str, previous_lines: list[str]) -> bool:
    words, n_symbols = line.split(), len(re.findall(r"[#*$%&|<>]", line))
    n_separators = len(re.findall(r"\s[|>]\s", f"{line}\n"))
    return bool(words) and (
        (n_symbols >= 3 and n_symbols > 0.1 * len("".join(words)))
        or line.count("!") > len(words)
        or (len(words) < 3 and not re.search(r"[.,!]", line))
        or (n_separators > 0 and len(words) - n_separators <= 4 * n_separators)
        or re.sub(r"^\W+|\W+$", "", line.lower()) in quality.MENU_ITEMS
        or line in previous_lines
        or any(
            re.search(rf"\b{phrase}\b", line.lower()) for phrase in quality.BOILERPLATE
        )
    )


def test_line_rules_match_brute_force(spark):
    rng = Random(7)
    fragments = [
        *["word ", "été ", "дом ", "\n"] * 4,
        ". ",
        ", ",
        "!!",
        "| ",
        "> ",
        "#",
        "Home",
        "поиск",
        "Terms of use",
    ]
    pages = ["".join(rng.choices(fragments, k=60)).split("\n") for _ in range(200)]
    expected_pages = [
        [line for i, line in enumerate(page) if not violates_line_rule(line, page[:i])]
        for page in pages
    ]
    cleaned_df = quality.clean(
        make_documents_df(spark, enumerate(map("\n".join, pages)))
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), enumerate(map("\n".join, expected_pages))
    )


def test_rejects_document_only_when_removed_chars_exceed_threshold(spark):
    make_text = "abc de.\n{}".format
    rules = quality.QualityRules(least_words=1, boilerplate=(), menu_items=())
    cleaned_df = quality.clean(
        make_documents_df(
            spark, [(1, make_text("#" * 4)), (2, make_text("#" * 5)), (3, None)]
        ),
        rules,
    )
    expected = [(1, "abc de.", 4, True), (2, "abc de.", 5, False), (3, "", 0, False)]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "lost_chars", "kept"), expected
    )


def test_filter_results_agree_with_quality_labels(spark, fleet_dir):
    results = (
        queries.quality_verdicts(spark, fleet_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{fleet_dir}/labels.parquet"))
    )
    assert not results.kept[results.base_failed].any()
    assert results.kept[(results.quality == 1) & ~results.base_failed].mean() >= 0.97
    assert results.kept[results.quality == 0].mean() <= 0.2

"""Quality filtering: drop non-prose lines, then reject documents that lost too much of their text.

Filtering lines first keeps an article despite its menu and footer, while still rejecting a page that is mostly menu.
Words are delimited by ASCII whitespace, and sizes are measured in code points within words. No shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanlens.llm import arrays
from spanlens.llm.batches import Columns
from spanlens.llm.corpus import annotate, select_text_rows
from spanlens.llm.texts import WHITESPACE, TextBatch, WordBatch, build_byte_table

# Markup and decoration characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"

# A word counts as repeated if it is part of an n-gram of this length that occurs more than once in its text.
REPEAT_WINDOW = 8

# Site navigation labels, matched against whole lines, in English, German, French, Spanish, Russian and Chinese.
MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "share this",
    "startseite",
    "menü",
    "suche",
    "über uns",
    "kontakt",
    "impressum",
    "anmelden",
    "nächste seite",
    "weiterlesen",
    "zum inhalt springen",
    "accueil",
    "rechercher",
    "à propos",
    "nous contacter",
    "se connecter",
    "page suivante",
    "lire la suite",
    "retour en haut",
    "inicio",
    "menú",
    "buscar",
    "quiénes somos",
    "contacto",
    "iniciar sesión",
    "página siguiente",
    "leer más",
    "ir al contenido",
    "главная",
    "меню",
    "поиск",
    "о нас",
    "контакты",
    "войти",
    "читать далее",
    "首页",
    "菜单",
    "搜索",
    "关于我们",
    "联系我们",
    "登录",
    "下一页",
)

# Phrases from site-wide notices, in the same languages.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "mentions légales",
    "utilise des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "aviso legal",
    "utiliza cookies",
    "все права защищены",
    "политика конфиденциальности",
    "использует файлы cookie",
    "版权所有",
    "隐私政策",
    "使用条款",
)

# Punctuation that ends a sentence or clause: Latin, East Asian, Greek, Armenian, Arabic, Indic, Tibetan, Burmese,
# Ethiopic and Khmer. Thai and Lao have no such punctuation and end a run of several words with a space instead.
_SENTENCE_PUNCTUATION = (
    r"[.,;:!?…。、，．；：！？\x{37e}\x{387}։؟،؛۔।॥།၊။።፣។]|[\p{Thai}\p{Lao}]{16} "
)

# Scripts written without spaces between words, and their approximate number of characters per word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)
_UNSPACED_WORD_CHARS = 2

# The regex engine's built-in word boundaries are ASCII-only.
_NON_ALPHANUMERIC = r"[^\pL\pM\pN]"
_WORD_BOUNDARY = f"(?:^|$|{_NON_ALPHANUMERIC}|[{_UNSPACED_SCRIPTS}])"
_BREADCRUMB_SEPARATOR = r"\s[|>»›•·]\s"

# French puts a space before a closing quotation mark, which makes it look like a breadcrumb separator.
_CLOSING_QUOTE = r"(?:«[^«»]*|[.!?…])\s»\s|‹[^‹›]*\s›\s"

_WORD_TABLE = build_byte_table(WHITESPACE, lower_case=False)

_SCHEMA = """
    text binary, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long,
    lost_chars long
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level filters.

    A line fails the *punctuation* rule if ``SYMBOLS`` make up at least three of its characters and more than
    ``most_symbol_share`` of them; if it has more exclamation and question marks than words; or if it has no sentence
    punctuation and either fewer than ``least_unmarked_words`` (a fragment) or more than ``most_unmarked_words`` (a list).

    It fails the *navigation* rule if it is one of the ``menu_items``, or has breadcrumb separators with at most
    ``most_label_words`` words per separator; closing quotation marks do not count as separators. It fails the
    *boilerplate* rule if it duplicates an earlier line, or contains a ``boilerplate`` phrase and has at most
    ``most_notice_words`` words.

    For rules that a low word count can trigger, every two characters of an unspaced script count as one word.

    A document fails the base checks if it has fewer than ``least_words`` words or more than ``most_repeat_percent`` of
    them are repeated. Otherwise it is kept unless failed lines make up more than ``most_lost_percent`` of it.
    """

    most_symbol_share: float = 0.1
    least_unmarked_words: int = 3
    most_unmarked_words: int = 100
    menu_items: Sequence[str] = MENU_ITEMS
    most_label_words: int = 4
    boilerplate: Sequence[str] = BOILERPLATE
    most_notice_words: int = 30
    least_words: int = 20
    most_repeat_percent: int = 30
    most_lost_percent: int = 40


def clean(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``text`` with failed lines removed, a ``kept`` flag, and the underlying quality metrics.

    Metrics are computed on the original text. A line that fails several rules is counted under each; blank lines are
    preserved. A null or empty text has no words and is rejected. Rows are evaluated independently, so duplicate rows
    get the same result.
    """
    cleaned_df = annotate(
        select_text_rows(documents, carry), partial(_clean_batch, rules=rules), _SCHEMA
    )
    return cleaned_df.withColumn("text", col("text").cast("string"))


def _clean_batch(batch: pa.RecordBatch, rules: QualityRules) -> Columns:
    texts = TextBatch.of(batch["text"], end=b"\n")
    words, (lines, line_offsets) = WordBatch.of(texts, _WORD_TABLE), texts.lines()
    word_offsets = np.searchsorted(words.origins, lines.offsets)
    line_words = np.diff(word_offsets)
    line_chars = (
        np.diff(words.spaced.characters_before(words.spaced.offsets[word_offsets]))
        - line_words
    )
    line_symbols = lines.count(SYMBOLS)
    is_duplicate = _is_duplicate_line(lines, line_offsets) & (line_words > 0)

    line_strings = lines.to_arrow(pa.large_string())
    estimated_words = line_words + _count_unspaced_chars(lines) // _UNSPACED_WORD_CHARS
    is_fragment = (line_words > 0) & (estimated_words < rules.least_unmarked_words)
    fails_punctuation = (
        ((line_symbols >= 3) & (line_symbols > rules.most_symbol_share * line_chars))
        | (lines.count(b"!?") > estimated_words)
        | (
            (is_fragment | (line_words > rules.most_unmarked_words))
            & ~_matches(line_strings, _SENTENCE_PUNCTUATION)
        )
    )
    is_navigation = _is_navigation(line_strings, estimated_words, rules)
    has_phrase = _matches(
        line_strings,
        f"(?i){_WORD_BOUNDARY}{_build_phrase_pattern(rules.boilerplate)}{_WORD_BOUNDARY}",
    )
    is_boilerplate = is_duplicate | (
        has_phrase & (estimated_words <= rules.most_notice_words)
    )
    line_failed = fails_punctuation | is_navigation | is_boilerplate

    sum_per_text = partial(arrays.sums, offsets=line_offsets)
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(words)
    word_chars = sum_per_text(line_chars)
    lost_chars = sum_per_text(line_chars * line_failed)
    base_failed = (n_words < rules.least_words) | (
        100 * n_repeat_words > rules.most_repeat_percent * n_words
    )
    return {
        "text": lines.joined(~line_failed, line_offsets),
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_per_text(line_symbols),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.most_lost_percent * word_chars),
        "n_punctuation_lines": sum_per_text(fails_punctuation),
        "n_navigation_lines": sum_per_text(is_navigation),
        "n_boilerplate_lines": sum_per_text(is_boilerplate),
        "lost_chars": lost_chars,
    }


def _count_unspaced_chars(lines: TextBatch) -> np.ndarray:
    """Count each line's characters in unspaced scripts.

    These all take at least three bytes in UTF-8, so the regex only runs on the few lines with such characters.
    """
    counts = np.zeros(len(lines), np.int64)
    has_wide_chars = lines.count(bytes(range(0xE0, 0xF5))) > 0
    unspaced = pc.replace_substring_regex(
        lines.to_arrow(pa.large_string()).filter(has_wide_chars),
        f"[^{_UNSPACED_SCRIPTS}]+",
        "",
    )
    counts[has_wide_chars] = pc.utf8_length(unspaced).to_numpy()
    return counts


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = (
        pc.count_substring_regex(lines, _BREADCRUMB_SEPARATOR).to_numpy().copy()
    )
    has_separator = n_separators > 0
    n_separators[has_separator] -= pc.count_substring_regex(
        lines.filter(has_separator), _CLOSING_QUOTE
    ).to_numpy()
    is_breadcrumb = (n_separators > 0) & (
        n_words - n_separators <= rules.most_label_words * n_separators
    )
    return is_breadcrumb | _matches(
        lines,
        f"(?i)^{_NON_ALPHANUMERIC}*{_build_phrase_pattern(rules.menu_items)}{_NON_ALPHANUMERIC}*$",
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches any of the literal phrases. It never matches if there are none."""
    return (
        "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or r"[^\s\S]") + ")"
    )


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _is_duplicate_line(lines: TextBatch, offsets: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(arrays.owners(offsets) << 32 | lines.codes(), return_index=True)[1]
    ] = False
    return is_duplicate


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    Uses prefix doubling. Unique n-grams are pruned at each step, since they cannot be part of a longer repeat.
    """
    starts = np.arange(len(words.spaced))
    ngram_ids = arrays.owners(words.offsets) << 32 | words.spaced.codes()
    length = 1
    while True:
        ngram_ids = (
            pa.array(ngram_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if length == REPEAT_WINDOW:
            break
        id_by_start = np.full(len(words.spaced) + length, -1)
        id_by_start[starts] = ngram_ids
        next_ids = id_by_start[starts + length]
        can_extend = (next_ids >= 0) & (
            starts + 2 * length
            <= words.offsets[arrays.sequence_index_of(starts, words.offsets) + 1]
        )
        starts = starts[can_extend]
        ngram_ids = (ngram_ids << 32 | next_ids)[can_extend]
        length = 2 * length
    n_covered = np.minimum(np.diff(starts, append=len(words.spaced)), REPEAT_WINDOW)
    return arrays.sums(n_covered, np.searchsorted(starts, words.offsets))

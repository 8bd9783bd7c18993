"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df
from tests.compare import SPARK_TYPES, assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n\t\r\n",
    "one",
    "Two WORDS",
    "a\x00b \x1c c\x0bd\x0ce",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "漢字とかな、それから🙂。 \u00a0wide\u3000 \u2028 spaces \u0085 ",
    "It's 12:30,  isn't it?\r\n\r\n\n<|endoftext|>  <|startoftext|>!",
    "la " * 300,
    "x" * 1000,
]

# Russian, Greek and Chinese prose. Each line contains one Latin-script word that is also a menu item label.
NON_ENGLISH_TEXTS = [
    "Вчера вечером мы долго обсуждали, почему кнопка search на новом сайте работает так медленно, и решили завтра "
    "утром ещё раз внимательно проверить все настройки.",
    "Χθες το βράδυ συζητήσαμε πολλή ώρα γιατί η σελίδα home ανοίγει τόσο αργά, και αποφασίσαμε να ελέγξουμε ξανά "
    "όλες τις ρυθμίσεις αύριο το πρωί.",
    "\n".join(
        f"第{day}天晚上我们讨论了很久，为什么 login 页面打开得这么慢。"
        for day in "一二三四五六七"
    ),
]


def generate_prose(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("an", "be", "co", "dé", "er", "fu", "gi", "ho"),
) -> str:
    """Generate text from random words, with ten words per sentence and three sentences per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [
        ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " "
        for i in range(n_words - 1)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def make_edge_case_rows(*texts: str | None) -> list[tuple[int | None, str | None]]:
    """Return ``texts`` and ``EDGE_CASE_TEXTS`` with ids from 0, plus null ids, a duplicate row and a duplicate id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, generate_prose(901, 60)),
        (None, None),
        *[(-5, generate_prose(902, 60))] * 2,
        (-5, generate_prose(903, 60)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    return make_df(
        spark,
        f"doc_id long, text string{extra_columns_ddl and ', '}{extra_columns_ddl}",
        rows,
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(sql)
        assert result.dtypes == [
            (c, SPARK_TYPES[str(t)]) for c, t in zip(relation.columns, relation.types)
        ]
        assert_same_rows(result, relation.fetchall())

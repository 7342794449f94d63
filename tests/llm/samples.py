"""Small test corpora that cover edge cases. All texts and URLs are synthetic."""

import random
import re
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from afterclick.llm.corpus import BENCHMARK, DOCUMENTS, PAGES
from afterclick.sources.tables import create_local_table
from tests.datasets import write_rows

SYLLABLES = {
    "en": ["th", "ing", "ed", "sh", "ou", "er", "ly", "wh", "and", "of"],
    "de": ["sch", "ung", "ein", "ch", "ü", "tz", "keit", "ge", "ß", "zu"],
    "fr": ["eau", "é", "oi", "que", "ç", "aux", "è", "ment", "le", "ai"],
    "ru": ["ни", "ко", "ст", "ов", "ра", "ый", "по", "ел", "ть", "ся"],
}
# Names the operators use for intermediate and output columns, plus some that need quoting in SQL.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "row",
        "found",
        "kept",
        "bitmap",
        "n_dropped",
        "n_tokens",
        "score",
        "cell",
        "probability",
        "group",
    ),
    *(
        "node",
        "digest",
        "hits",
        "flag",
        "block",
        "pos",
        "col",
        "count",
        "host",
        "rule",
        "claim",
        "topic",
        "N_WORDS",
    ),
    *("a.b", "with space", "back`tick"),
]


def make_random_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_numbered_words(prefix: str, count: int, start: int = 0) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def split(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def make_texts_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


BENCHMARK_ITEMS = [
    (1, make_random_text("item", 40)),
    (10, f"{make_random_text('item', 20)} {make_random_text('other ending', 15)}"),
    (2, "What's the Answer, café?"),
    (3, "zebra"),
    (4, make_numbered_words("t", 12)),
    (4, make_numbered_words("t", 12)),
    (5, make_numbered_words("n", 9)),
    (6, "go " * 20),
    (7, "?!"),
    (8, None),
    (None, make_numbered_words("anonymous", 14)),
]


@cache
def odd_documents() -> list[tuple]:
    """Generate regular documents, exact and near duplicates, shared lines and passages, and degenerate rows."""
    rng = random.Random(1)
    passage = make_random_text("passage", 60)
    base_text = make_random_text("base", 200)
    rows = []
    for doc_id in range(120):
        lang = rng.choice(["en", *SYLLABLES])
        lines = [
            make_random_text((doc_id, line_index), rng.randint(15, 40), lang)
            for line_index in range(3)
        ]
        lines += rng.choice(
            [[], [], [" Share THIS page\r"], ["share this page", "", "share this page"]]
        )
        if doc_id % 10 == 0:
            lines.append(
                " ".join(passage.split()[rng.randrange(20) :][: rng.randint(11, 40)])
            )
        rows.append(
            (
                doc_id,
                "\n".join(lines),
                lang,
                rng.choice(["web", "web", "books", "forum", None]),
            )
        )
    texts = [
        *(
            None,
            None,
            "",
            "",
            " ",
            "\n",
            "\t\r\n\x0b\x0c",
            "123 456 !!!",
            "one",
            "ONE",
            "a\x00b \u00a0 c\u2028d",
        ),
        *(
            "É é",
            "go " * 12,
            "go " * 13,
            "go " * 300,
            "go stop " * 40,
            "  lead and trail  ",
            "x" * 50_000,
            "🌍 雲の上",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(" ", "\t"),
            f"{base_text} tail",
            f"{base_text} {make_random_text('more', 80)}",
        ),
        *(
            f"{make_random_text('before', 50)} {BENCHMARK_ITEMS[0][1].upper().replace(' ', ', ')}",
            f"{make_random_text('item', 13)} {make_random_text(0, 400)}",
        ),
        *(
            make_random_text("item", 12),
            "So: what s the answer café",
            "a Zebra!",
            make_numbered_words("t", 11),
            f"x {make_numbered_words('t', 12)}",
        ),
        *(
            make_numbered_words("n", 9),
            make_numbered_words("n", 8),
            make_numbered_words("anonymous", 13),
            f"{make_random_text('long', 30_000)} {passage}",
        ),
        *["the same short notice\non two lines"] * 12,
    ]
    rows += [(200 + i, text, None, "web") for i, text in enumerate(texts)]
    rows += [
        rows[3],
        rows[3],
        (4, make_random_text("same id", 30), "en", "web"),
        (-5, passage, "en", "web"),
    ]
    rows += [
        (None, base_text, "en", None),
        (None, make_random_text("no id", 30), "en", None),
        (None, None, None, None),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def make_edge_case_texts() -> list[tuple]:
    return [row[:2] for row in odd_documents()]


URLS = [
    *(
        "https://example.org/es/1",
        "http://A.B.Example.ORG/en/123?x=/es/",
        "https://example.org/en/2",
        "x://org/",
    ),
    *(
        "https://notexample.org/es/",
        "https://example.org",
        "https://example.org?/es/",
        "https://example.org#/es/",
    ),
    *(
        "https://example.org:80/es/",
        "https://example.org./es/",
        "https://example.org/ES/",
        "https://shop.com/de/",
    ),
    *(
        "https://shop.com/fr/x#y",
        "https://shop.com/de",
        "https://a.net/?u=http://b.com/de/",
        "https://É.com/de/é",
    ),
    *(
        "example.org/es/",
        "://",
        ":///de/",
        "",
        None,
        "http://.com/de/",
        "http://a\n.com/de/\n",
    ),
    f"https://{'a.' * 5_000}com/de/{'b' * 50_000}",
]


def make_edge_case_pages() -> list[tuple]:
    return [*enumerate(URLS), (0, URLS[0]), (0, URLS[2]), (None, URLS[1]), (None, None)]


def write_corpus(
    data_dir: Path, documents: Sequence = (), items: Sequence = (), pages: Sequence = ()
) -> str:
    """Write the corpus tables to a data directory, split into three Parquet files each."""
    for layout, rows in ((DOCUMENTS, documents), (BENCHMARK, items), (PAGES, pages)):
        for part in range(3):
            write_rows(
                data_dir / f"{layout.name}.parquet" / f"part-{part}.parquet",
                layout,
                rows[part::3],
            )
    return str(data_dir)

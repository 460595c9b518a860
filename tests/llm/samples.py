"""Small sample corpora and test helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter

from inventally.joins import BROADCAST_CONFIG_KEY
from tests.building import frame

NO_BROADCASTS = {
    BROADCAST_CONFIG_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ten",
    "ru",
    "sa",
    "vel",
    "on",
    "é",
    "zu",
    "ni",
    "por",
    "da",
    "ße",
    "wi",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "x",
    "two words",
    "  Leading and trailing  ",
    "closing space ",
    "nul\x00byte and \x1c separator",
    "no\u00a0 break\u2003 spaces\u3000 here\u0085 too",
    "e\u0301 combining \u0301 marks, İ and ΟΔΟΣ. ﬁ",
    "漢字かな交じり文 😀😀 🇸🇪 flags",
    "<|endoftext|> inside<|startoftext|>text <s> </s> <unk>",
    "marks ▁ and▁ ▁▁ runs   of    spaces",
    "it's they'll 'quoted' end.'s done...!? 12345 3.14",
    "line\r\nline\r\n\r\nline\n\n\nline",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_rows_with_edge_cases(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign random ids to ``texts`` and the edge cases, then add a duplicate row, a duplicate id and two null ids."""
    all_texts = [*texts, *EDGE_CASE_TEXTS]
    ids = random.Random(0).sample(range(-5, 2 * len(all_texts)), len(all_texts))
    rows = list(zip(ids, all_texts))
    return [
        *rows,
        rows[0],
        (ids[1], generate_text(9001, 60)),
        (None, texts[2]),
        (None, generate_text(9002, 60)),
    ]


def documents(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns whose names collide with those the operators use."""
    df = frame(spark, "doc_id long, text string", rows).coalesce(3)
    colliding_columns = [
        "row_index",
        "row_file",
        "kept",
        "start",
        "content",
        "spans",
        "score",
        "length",
        "input_0",
        "_metadata",
    ]
    return df.selectExpr(
        "*",
        "string(NULL) AS lang",
        *(f"'other' AS {name}" for name in colliding_columns),
    )


def collect_row_counts(df, *columns) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparison."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def by_id(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

"""Tests for exact deduplication against a plain Python reference implementation."""

import hashlib
from collections import Counter, defaultdict

from inventally.llm.corpus import Corpus
from inventally.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sort_into_runs,
)
from tests.llm.samples import (
    collect_row_counts,
    by_id,
    documents,
    get_executed_plan,
    generate_text,
    make_rows_with_edge_cases,
)

OPENING = generate_text(1, 30)
LONG = generate_text(2, 40_000)
HOT_KEY_TEXTS = [OPENING + " " * (n % 5) for n in range(600)]
SHARED_PREFIX_TEXTS = [OPENING + generate_text(n % 300, 3) for n in range(600)]
ROWS = make_rows_with_edge_cases(
    [*HOT_KEY_TEXTS, *SHARED_PREFIX_TEXTS, LONG, LONG + "x", "\n" + LONG, "twowords"]
)


def groups(rows):
    rows_by_content = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), by_id(row[0]))
    ):
        rows_by_content[b"".join((text or "").encode().split())].append((doc_id, text))
    return rows_by_content


def test_annotates_every_row_with_its_duplicate_group(spark):
    expected = Counter(
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, members in groups(ROWS).items()
        for rank, (doc_id, _) in enumerate(members)
    )
    assert collect_row_counts(find_exact_duplicates(documents(spark, ROWS))) == expected


def test_keeps_one_row_per_group_with_all_columns(spark):
    deduplicated_df = drop_exact_duplicates(documents(spark, ROWS))
    expected_df = documents(spark, [members[0] for members in groups(ROWS).values()])
    assert deduplicated_df.columns == expected_df.columns and collect_row_counts(
        deduplicated_df
    ) == collect_row_counts(expected_df)


def test_hot_key_is_distributed_in_one_shuffle_without_python_udfs(spark):
    runs_df = sort_into_runs(Corpus(documents(spark, ROWS)).texts("doc_id", "text"))
    assert max(collect_row_counts(runs_df, "range").values()) < len(HOT_KEY_TEXTS) / 2
    plan = get_executed_plan(runs_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_and_single_row_tables(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )
    assert collect_row_counts(
        find_exact_duplicates(documents(spark, [(None, None)])),
        "keep_id",
        "group_size",
        "kept",
    ) == {(None, 1, True): 1}

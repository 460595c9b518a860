"""Test SimHash fingerprints and their index against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from inventally.llm.corpus import StagedWorkspace
from inventally.llm.gray_index import GrayIndex
from inventally.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.building import frame
from tests.llm.brute_force import fingerprint, to_signed_int64
from tests.llm.samples import (
    collect_row_counts,
    by_id,
    documents,
    generate_text,
    make_rows_with_edge_cases,
)

BASE_TEXT = generate_text(1, 500)
NEAR_DUPLICATE_TEXTS = [f"{BASE_TEXT} {generate_text(2, 4 * n)}" for n in range(40)]
ROWS = make_rows_with_edge_cases(
    [
        *NEAR_DUPLICATE_TEXTS,
        BASE_TEXT.upper(),
        BASE_TEXT.title(),
        *(generate_text(n, 50) for n in range(3, 30)),
        generate_text(0, 40_000),
    ]
)


def close_pairs(fingerprints, max_distance):
    array = np.array(fingerprints, np.int64).view(np.uint64)
    return [
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(
            np.bitwise_count(array[:, None] ^ array) <= max_distance
        )
    ]


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_connected_components_match_brute_force(spark):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    fingerprints = list({fp for _, fp in doc_fingerprints})
    component_by_fp = components(fingerprints, close_pairs(fingerprints, 3))
    representatives = {
        component: min((i for i, fp in doc_fingerprints if fp in component), key=by_id)
        for component in component_by_fp.values()
    }
    assert max(map(len, representatives)) > 5

    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (i, fp, representatives[component_by_fp[fp]]) for i, fp in doc_fingerprints
    )
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(
        representatives.values()
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (3, BASE_TEXT),
        (3, BASE_TEXT),
        (4, BASE_TEXT + " end"),
        (None, BASE_TEXT),
        (5, None),
        (6, " "),
        (7, generate_text(3, 50)),
    ]
    assert collect_row_counts(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_row_counts(documents(spark, [rows[0], rows[4], rows[6]]))


@pytest.mark.parametrize(
    "distance, page_size", [(3, 16), (3, 8192), (6, 100), (0, 100)]
)
def test_index_preserves_connectivity_across_pages(spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = {0, -1, 1, 2**63 - 1, -(2**63)}
    for cluster_size in [600, *[4] * 150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                to_signed_int64(
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
                )
            )
    df = frame(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    with StagedWorkspace(spark, "test") as workspace:
        edges = GrayIndex(distance, page_size).links(df, workspace).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, close_pairs(list(fingerprints), distance)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []

"""Tests for the pruned nearest-neighbour search against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter

import pytest

from inventally.graphs.neighbours import find_nearest_neighbours
from inventally.joins import BROADCAST_CONFIG_KEY
from inventally.queries.indicators import applicant_rivals
from inventally.queries.sql import build_statement
from tests.building import frame, make_publication, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.settings import session_settings

# Vary the ratio of the two features so that both posting lists have profiles in every band.
FEATURE_VECTORS = {f"i{n:02d}": {"left": n, "right": 61 - n} for n in range(1, 61)}


def make_feature_counts(spark, vectors):
    rows = [
        (item, feature, n)
        for item, vector in vectors.items()
        for feature, n in vector.items()
    ]
    return frame(spark, "item string, feature string, count bigint", rows)


def brute_force_neighbours(vectors, k):
    squared_norms = {
        item: sum(n * n for n in vector.values()) for item, vector in vectors.items()
    }
    for item, vector in vectors.items():
        candidates = []
        for other, other_vector in vectors.items():
            if other != item and (shared := vector.keys() & other_vector.keys()):
                cosine = sum(
                    vector[name] * other_vector[name] for name in shared
                ) / math.sqrt(squared_norms[item] * squared_norms[other])
                candidates.append((-round(cosine, 6), other, cosine, len(shared)))
        for rank, (_, other, cosine, n_shared) in enumerate(
            sorted(candidates)[:k], start=1
        ):
            yield item, other, rank, cosine, n_shared


@pytest.mark.parametrize(
    "k, block_profiles, broadcast_bytes", [(10, 1000, 2**20), (3, 16, -1)]
)
def test_pruning_and_blocking_preserve_all_neighbours(
    spark, k, block_profiles, broadcast_bytes
):
    rng = random.Random(k)
    features = [f"f{number}" for number in range(25)]
    weights = [1 / (1 + number) for number in range(25)]
    vectors = {
        f"i{n}": Counter(rng.choices(features, weights, k=rng.choice([1, 2, 4, 40])))
        for n in range(400)
    }
    vectors |= {f"{'Äz😀'[n % 3]}{n}": {"f0": 2 * n, "f1": n} for n in range(1, 200)}
    vectors |= {"alone": {"rare": 1}, "faint": {"rarer": 10**7, "f24": 1}}
    with session_settings(spark, {BROADCAST_CONFIG_KEY: str(broadcast_bytes)}):
        assert_same_rows(
            find_nearest_neighbours(
                make_feature_counts(spark, vectors), k, block_profiles
            ),
            brute_force_neighbours(vectors, k),
        )


def test_rounded_cosine_ties_are_broken_by_name(spark):
    vectors = {f"i{n:02d}": {"main": 10**5 + 7 * n, f"own{n}": 1} for n in range(40)}
    assert_same_rows(
        find_nearest_neighbours(
            make_feature_counts(spark, vectors), 2, block_profiles=8
        ),
        brute_force_neighbours(vectors, 2),
    )


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_neighbours(make_feature_counts(spark, {}), 10).count() == 0


def test_handles_empty_blocks_and_bands_split_across_blocks(spark):
    assert_same_rows(
        find_nearest_neighbours(
            make_feature_counts(spark, FEATURE_VECTORS), 2, block_profiles=3
        ),
        brute_force_neighbours(FEATURE_VECTORS, 2),
    )


def test_single_block_posting_list_does_not_replicate_profiles(spark, scratch_shuffles):
    assert_same_rows(
        find_nearest_neighbours(make_feature_counts(spark, FEATURE_VECTORS), 20),
        brute_force_neighbours(FEATURE_VECTORS, 20),
    )
    shuffle_row_counts = [
        shuffle.n_rows for shuffle in scratch_shuffles if "member_block" in shuffle.keys
    ]
    assert max(shuffle_row_counts) <= sum(map(len, FEATURE_VECTORS.values()))


def test_deduplicates_pairs_without_extra_shuffle(spark, scratch_shuffles):
    assert_same_rows(
        find_nearest_neighbours(make_feature_counts(spark, FEATURE_VECTORS), 40),
        brute_force_neighbours(FEATURE_VECTORS, 40),
    )
    profile_shuffle_keys = [
        shuffle.keys for shuffle in scratch_shuffles if "profile" in shuffle.keys
    ]
    assert profile_shuffle_keys and not any(
        "other" in keys for keys in profile_shuffle_keys
    )


def test_names_are_not_shuffled_to_blocks_or_broadcast(spark, scratch_shuffles):
    vectors = {
        item * 300: {name * 300: n for name, n in vector.items()}
        for item, vector in FEATURE_VECTORS.items()
    }
    neighbours = find_nearest_neighbours(make_feature_counts(spark, vectors), 2)
    assert "Broadcast" not in get_physical_plan(neighbours)
    assert_same_rows(neighbours, brute_force_neighbours(vectors, 2))
    assert (
        max(
            shuffle.n_bytes / shuffle.n_rows
            for shuffle in scratch_shuffles
            if "member_block" in shuffle.keys
        )
        < 300
    )


def test_applicant_rivals_ignores_missing_and_duplicate_values(spark, tmp_path):
    # The applicants and their patents are synthetic test data.
    applicants = [
        ["Acme", " ACME "],
        ["Bolt", "Acme"],
        ["Core", None, ""],
        ["Dyna"],
        ["Echo", "Dyna"],
        [],
        None,
    ]
    codes = [
        ["C12N1/00", "C12N5/00"],
        ["C12N1/00", "G06F1/00"],
        ["G06F1/00", None],
        ["junk"],
        None,
    ]
    publications = [
        make_publication(
            None if serial % 11 == 0 else f"WO-2010{serial % 50:06d}-A1",
            date=[20100415, 20110415, None, 0][serial % 4],
            codes=codes[serial % 5],
            assignee_harmonized=applicants[serial % 7]
            and [{"name": name} for name in applicants[serial % 7]],
        )
        for serial in range(140)
    ]
    tables_dir = write_tables(tmp_path, publications=publications * 2)
    rivals = applicant_rivals(spark, tables_dir)
    assert rivals.count() > 0
    assert_matches_sql(rivals, build_statement("applicant_rivals"), tables_dir)

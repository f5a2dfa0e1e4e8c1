import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    collect_ids_and_texts,
    read_table_rows,
)
from tickloom.llm import queries
from tickloom.llm.pigeonring import Ring
from tickloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    with_components,
)
from tickloom.plans.workspace import materialize_parquet


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components_brute_force(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    """Return the minimum index in each fingerprint's connected component, using all-pairs Hamming distance."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_fingerprints_and_components_match_brute_force(spark, archive):
    ids, texts = zip(*sorted(read_table_rows(archive, "documents", "doc_id", "text")))
    fingerprints = list(map(fingerprint, texts))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root])
        for i, root in enumerate(find_components_brute_force(fingerprints, 2))
    ]
    assert_rows(queries.simhash_components(spark, archive), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives(distance):
    ring = Ring(distance)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    is_candidate = differences[:, None] & np.array(ring.key_masks(), np.uint64) == 0
    for masks, threshold in ring.checks():
        is_candidate &= np.bitwise_count(differences[:, None] & masks) <= threshold
    assert is_candidate.any(axis=1).all()


@pytest.mark.parametrize("distance, max_bucket", [(2, 40), (3, 512)])
def test_components_are_exact_with_skewed_buckets_long_chains_and_duplicates(
    spark, distance, max_bucket
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(3, 6)))
        for _ in range(900)
    ]
    fingerprints = [
        *cluster,
        *((1 << 2 * step) - 1 for step in range(33)),
        *[rng.getrandbits(64)] * 450,
    ]
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = materialize_parquet(
        spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    )
    expected = find_components_brute_force(fingerprints, distance)
    assert 3 < len(set(expected)) < 900
    assert_rows(
        with_components(df, distance, max_bucket).drop("fingerprint"),
        enumerate(expected),
    )


def test_short_texts_use_one_shingle_and_tied_bits_are_zero(spark):
    texts = ["one", "One\x0btwo", "a b c d", "É \x1c x"]
    rows = (
        find_near_duplicates(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == list(map(fingerprint, texts))


def test_edge_case_rows(odd_docs):
    assert (
        fingerprint(EDGE_CASE_ROWS[-2][1]) ^ fingerprint(EDGE_CASE_ROWS[-1][1])
    ).bit_count() <= 2
    assert_rows(
        collect_ids_and_texts(drop_near_duplicates(odd_docs)),
        [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 7, 9, 10)],
    )


def test_empty_input(no_docs):
    assert collect_ids_and_texts(drop_near_duplicates(no_docs)) == []

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyward.llm import queries
from tallyward.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    make_corpus,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = {bits: {bits} for _, bits in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    for doc_id, bits in fingerprints:
        ids = [
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in components[bits] and other_id is not None
        ]
        yield doc_id, bits, min(ids, default=None)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    # Cover flips that cancel out in a segment's popcount, as well as the sign bit.
    flip_positions = [0, 1, 2, 3, 30, 31, 62, 63]
    fingerprints = {
        base_bits
        ^ sum(1 << bit for bit in rng.sample(flip_positions, rng.randrange(5)))
        for base_bits in (0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64))
        for _ in range(40)
    }
    expected = {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    df = spark.createDataFrame(
        [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    assert set(collect_rows(find_similar_pairs(df, distance))) == expected


def test_edge_cases_and_transitive_near_duplicates(spark_as_if_large):
    words = generate_text(9, 4000).split()
    edit_chain = [
        (100 + step, " ".join(words[3 * step : 3 * step + 3000])) for step in range(60)
    ]
    rows = make_edge_case_rows() + edit_chain
    expected = list(brute_force(rows))
    first_fingerprint = fingerprint(edit_chain[0][1])
    assert any(
        group == 100 and (bits ^ first_fingerprint).bit_count() > 2
        for _, bits, group in expected
    )

    result = near_duplicate_groups(make_corpus(spark_as_if_large, rows, clashing=True))
    assert_same_rows(
        result.collect(), [(i, signed(bits), group) for i, bits, group in expected]
    )


def test_retains_exactly_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (8, c),
        (7, c),
    ]
    docs = make_corpus(spark, [*rows, (2, None), (3, "")], clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated, "doc_id", "text"),
        [(2, None), (5, a), (7, c), (None, b)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_job_matches_brute_force(spark, clinic):
    expected = brute_force(read_stored_rows(clinic, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.near_duplicates(spark, clinic).collect(),
        [(doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected],
    )

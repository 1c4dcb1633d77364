import random
from itertools import combinations

import pytest
import xxhash

from strandfront.llm import queries
from strandfront.llm.components import LINK_SCHEMA, connected_components
from strandfront.llm.simhash import (
    BUCKET_ROWS,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_edges,
)
from strandfront.plans.limits import settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import TINY_LIMITS, collect_partition_invariant

MASK_64_BITS = (1 << 64) - 1


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_component_roots(values, radius=2):
    """Return the lowest index in each value's connected component, linking values within Hamming distance ``radius``."""
    labels = [None] * len(values)
    for root in range(len(values)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                distances = (
                    ((value ^ values[node]) & MASK_64_BITS).bit_count()
                    for value in values
                )
                stack += [
                    neighbour
                    for neighbour, distance in enumerate(distances)
                    if distance <= radius
                ]
    return labels


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for fixed_bits in [0, *covering_masks(0, radius)[:3]]:
        masks = covering_masks(fixed_bits, radius)
        assert all(
            mask & fixed_bits == fixed_bits and -(1 << 63) <= mask < 1 << 63
            for mask in masks
        )
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


def test_clusters_match_brute_force_regardless_of_partitioning(spark):
    rng, texts = random.Random(0), [*EDGE_CASE_TEXTS, generate_prose(0, 30_000)]
    for seed in range(12):
        words = generate_prose(seed, 300).split()
        for _ in range(15):
            words[rng.randrange(300)] = "changed"
            texts += [" ".join(words), "\n".join(words).upper()][: rng.randint(1, 2)]
    rng.shuffle(texts)
    rows = sorted(
        collect_partition_invariant(
            spark, lambda: find_near_duplicates(make_documents_df(spark, texts))
        )
    )
    fingerprints = list(map(fingerprint, texts))
    assert [row.fingerprint & MASK_64_BITS for row in rows] == fingerprints
    assert [row.component_id for row in rows] == find_component_roots(fingerprints)
    assert len({row.component_id for row in rows}) < len(set(fingerprints)) - 20


@pytest.mark.parametrize(("radius", "bucket_rows"), [(2, 512), (2, 4), (3, 20)])
def test_splitting_oversized_buckets_preserves_connectivity(spark, radius, bucket_rows):
    rng = random.Random(radius)
    varying_bits = [
        -(1 << 63),
        *(1 << bit for bit in rng.sample(range(63), 10 + 3 * radius)),
    ]
    values = sorted(
        {sum(bit for bit in varying_bits if rng.random() < 0.5) for _ in range(600)}
    )
    with settings(spark, {BUCKET_ROWS.key: bucket_rows}):
        edges_df = near_duplicate_edges(
            spark.createDataFrame([(value,) for value in values], "fingerprint long"),
            radius,
        )
        roots = dict(connected_components(edges_df).collect())
    assert [roots.get(value, value) for value in values] == [
        values[i] for i in find_component_roots(values, radius)
    ]


def test_connected_components_of_long_path_and_star_spanning_multiple_tasks(spark):
    path = random.Random(0).sample(range(400), 400)
    edges = [
        *map(sorted, zip(path, path[1:])),
        *((leaf, 999) for leaf in range(500, 900)),
    ]
    with settings(spark, TINY_LIMITS):
        roots = connected_components(
            spark.createDataFrame([edge[::-1] for edge in edges], LINK_SCHEMA)
        ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 400)] + [
        (node, 500) for node in [*range(501, 900), 999]
    ]


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (None, text_b),
        (7, None),
        (8, ""),
        (2, text_c),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "fingerprint", "first", "words"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        [rows[i] for i in (1, 4, 5, 7)], key=repr
    )
    assignments = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicates(documents_df).collect()
    ]
    assert sorted(assignments, key=repr) == [
        (2, 2),
        (2, 2),
        (2, 2),
        (5, 2),
        (7, 7),
        (8, 7),
        (None, 2),
        (None, None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_near_duplicate_classes_on_sample_documents(spark, sample_tables):
    fingerprints = [
        fingerprint(row["text"]) for row in read_sample_rows(sample_tables, "documents")
    ]
    expected = [
        (f"{value:016x}", root)
        for value, root in zip(fingerprints, find_component_roots(fingerprints))
    ]
    assert [
        row[1:] for row in by_id(queries.near_duplicate_classes(spark, sample_tables))
    ] == expected

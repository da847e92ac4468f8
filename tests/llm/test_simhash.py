import random
import re
from itertools import combinations, product
from unittest import mock

import pytest
from xxhash import xxh64_intdigest

from roadflow.llm import hamming, queries
from roadflow.llm.hamming import BITS, split_segments, find_hamming_edges
from roadflow.llm.simhash import (
    add_fingerprints,
    find_similar_documents,
    group_fingerprints,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_corpus_sql,
    documents,
    generate_prose,
    create_partitioned_df,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def compute_reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def signed(fingerprint: int) -> int:
    return (fingerprint + 2**63) % 2**64 - 2**63


def find_connected_components(vertices, edges) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {vertex: min(component) for vertex, component in components.items()}


def compute_reference_clusters(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    def hamming_distance(left_id: int, right_id: int) -> int:
        return ((fingerprints[left_id] ^ fingerprints[right_id]) % 2**64).bit_count()

    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def generate_fingerprints() -> list[int]:
    """Generate a dense cluster, a long chain, pairs at Hamming distances 0-7, and values sharing only low bits."""
    rng = random.Random(0)

    def flip_bits(fingerprint: int, n_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(BITS), n_bits))

    cluster = [flip_bits(2**64 - 1, rng.randint(0, 5)) for _ in range(150)]
    chain = [0]
    for _ in range(80):
        chain.append(flip_bits(chain[-1], 4))
    originals = [rng.getrandbits(BITS) for _ in range(160)]
    variants = [
        flip_bits(fingerprint, index % 8) for index, fingerprint in enumerate(originals)
    ]
    low_bit_collisions = [rng.getrandbits(24) << 40 | 12345 for _ in range(100)]
    return list(
        map(signed, cluster + chain + originals + variants + low_bit_collisions)
    )


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference_simhash(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        " A\tb\nc  d e ",
        "la " * 700,
        generate_prose(0, 70_000),
        None,
    ]
    result_df = add_fingerprints(
        add_conflicting_columns(documents(texts), "fingerprint", "source"), width
    )
    assert result_df.columns == ["doc_id", "text", "source", "fingerprint"]
    assert [row.fingerprint for row in collect_sorted_by_id(result_df)] == [
        signed(compute_reference_fingerprint(text, width)) for text in texts
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        add_fingerprints(documents(["Só  FEW"]))
        .selectExpr("fingerprint = xxhash64('só few')")
        .first()[0]
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), list(product([0, 1, 3, 4, 7], [2, 3, 5]))
)
def test_segments_are_disjoint_and_radii_satisfy_pigeonhole_bound(
    max_distance, n_segments
):
    segments = split_segments(max_distance, n_segments)
    bits = [bit for shift, width, _ in segments for bit in range(shift, shift + width)]
    assert len(set(bits)) == len(bits) and set(bits) <= set(range(BITS))
    assert sum(radius + 1 for *_, radius in segments) == max_distance + 1


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "page_size"),
    [(4, None, 8), (4, 2, 512), (7, 4, 30), (1, 3, 2)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, n_segments, page_size
):
    distinct_values = set(generate_fingerprints())
    fingerprints_df = create_partitioned_df(
        list(zip(distinct_values)), "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_hamming_edges(fingerprints_df, max_distance, n_segments, page_size)
    )
    assert find_connected_components(
        distinct_values, edges
    ) == compute_reference_clusters(
        {value: value for value in distinct_values}, max_distance
    )


def test_clique_yields_far_fewer_edges_than_pairs(spark):
    clique = [(signed(1 << i | 1 << j),) for i, j in combinations(range(BITS), 2)]
    assert find_hamming_edges(
        create_partitioned_df(clique, "fingerprint bigint"), 4
    ).count() < 10 * len(clique)


def test_skips_page_pairs_within_cluster_but_finds_external_edge(spark):
    cluster = [bits << 44 for bits in range(2**10)]
    connected, isolated = 0b1111 << 55, 0b11111 << 58
    fingerprints_df = create_partitioned_df(
        list(zip([*cluster, connected, isolated])), "fingerprint bigint"
    )
    with mock.patch.object(hamming, "_verified", wraps=hamming._verified) as verify_spy:
        edges = collect_sorted_rows(
            find_hamming_edges(fingerprints_df, 4, page_size=16)
        )
    expected = dict.fromkeys([*cluster, connected], 0) | {isolated: isolated}
    assert find_connected_components(expected, edges) == expected
    # Two buckets each contain all 65 pages, which would produce over 4,000 page pairs without pruning.
    assert (
        sum(
            call.args[0].filter("size(members) > 1").count()
            for call in verify_spy.call_args_list
        )
        < 300
    )


@pytest.mark.usefixtures("either_scale")
def test_clusters_match_brute_force_with_many_duplicates(spark):
    fingerprints = generate_fingerprints() + [77] * 300
    random.Random(0).shuffle(fingerprints)
    result_df = group_fingerprints(
        create_partitioned_df(
            list(enumerate(fingerprints)), "doc_id bigint, fingerprint bigint"
        )
    )
    expected = compute_reference_clusters(dict(enumerate(fingerprints)))
    assert collect_sorted_rows(result_df) == [
        (doc_id, fingerprints[doc_id], component_id, doc_id == component_id)
        for doc_id, component_id in sorted(expected.items())
    ]


def test_handles_nulls_blank_texts_and_duplicate_rows(spark):
    text = generate_prose(1, 3000)
    rows = [
        (3, text),
        (3, text),
        (2, f"{text} more"),
        (None, text.upper()),
        (None, "alone"),
        (7, None),
        (8, " \n"),
    ]
    result_df = find_similar_documents(
        add_conflicting_columns(
            create_partitioned_df(rows, DOCUMENT_SCHEMA),
            "fingerprint",
            "component_id",
            "kept",
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 2, False),
        (2, 2, True),
        (3, 2, False),
        (3, 2, False),
        (7, 7, True),
        (8, 7, False),
    ]


def test_empty_input_has_no_clusters(spark):
    assert find_similar_documents(documents([])).collect() == []


def test_query_matches_brute_force(spark, medium_dataset):
    rows = run_corpus_sql(medium_dataset, "SELECT doc_id, text FROM documents")
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in compute_reference_clusters(fingerprints).items()
    ]
    assert (
        collect_sorted_rows(queries.simhash_groups(spark, medium_dataset)) == expected
    )
    assert not all(is_kept for *_, is_kept in expected)

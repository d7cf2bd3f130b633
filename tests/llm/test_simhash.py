from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallydock.llm import queries, simhash
from tallydock.sources.inline import create_inline_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import rows


def plain_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def reference_components(fingerprints: dict, max_distance=2) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(rows(queries.simhash_groups(spark, data_dir))) == sorted(expected)
    assert len(set(components.values())) < len(fingerprints)


def test_groups_near_duplicates_transitively(spark):
    original = generate_prose(1500, seed=1)
    texts = [f"{original} {generate_prose(seed % 9, seed)}" for seed in range(120)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_components(fingerprints)
    assert (
        dict(
            rows(
                simhash.near_duplicate_groups(make_documents_df(spark, texts)).drop(
                    "fingerprint"
                )
            )
        )
        == components
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in components.items()
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, small_batches, max_distance
):
    rng = random.Random(1)
    fingerprints = {0, 2**64 - 1}
    for n_variable_bits in (10, 20, 64, 64):
        cluster = [rng.getrandbits(64)]
        variable_bits = rng.sample(range(64), n_variable_bits)
        for _ in range(200):
            flipped_bits = rng.sample(variable_bits, rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(cluster)
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges_df = simhash.find_spanning_edges(
        create_inline_df(spark, zip(signed), "fingerprint long"), max_distance
    )
    assert find_connected_components(signed, rows(edges_df)) == reference_components(
        dict(zip(signed, signed)), max_distance
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_splitting_oversized_buckets_preserves_components(
    spark, small_batches, max_distance
):
    # Vary only bits outside one bucket's mask (including the sign bit), so every fingerprint starts in that bucket.
    n_blocks, rng = 4 + max_distance, random.Random(2)
    variable_bits = [bit for bit in range(64) if (63 - bit) % n_blocks < max_distance]
    base_fingerprint, fingerprints = rng.getrandbits(64), set()
    for n_flips in (1, 2, 3, 7):
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(variable_bits, n_flips))
            for _ in range(150)
        }
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges_df = simhash.find_spanning_edges(
        create_inline_df(spark, zip(signed), "fingerprint long"),
        max_distance,
        max_cell_size=4,
    )
    expected = reference_components(dict(zip(signed, signed)), max_distance)
    assert find_connected_components(signed, rows(edges_df)) == expected
    assert 10 < len(set(expected.values())) < len(signed)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_mask_refinement_preserves_candidates_within_max_distance(max_distance):
    for mask in [0, *simhash._refine_mask(0, max_distance)]:
        child_masks = simhash._refine_mask(mask, max_distance)
        assert all(child & mask == mask != child for child in child_masks)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not mask >> bit & 1], max_distance
        ):
            assert any(not child & sum(flipped_bits) for child in child_masks)


def test_rejects_too_small_max_cell_size(spark):
    with pytest.raises(ValueError, match="cannot be split"):
        simhash.find_spanning_edges(
            create_inline_df(spark, [(0,)], "fingerprint long"), max_cell_size=3
        )


def test_edge_case_and_long_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(450_000, seed=1),
        "x" * 1_500_000 + " Y",
        "A" + " " * 2_500_000,
    ]
    actual = collect_by_id(
        simhash.near_duplicate_groups(
            with_clashing_columns(make_documents_df(spark, texts))
        )
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == reference_components(fingerprints)


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(5, "a b c"), (5, "a b c"), (9, "A  B C"), (None, "a b c")]
        )
    )
    groups_df = simhash.near_duplicate_groups(docs_df).drop("fingerprint")
    assert rows(groups_df.orderBy("doc_id")) == [(None, 5), (5, 5), (5, 5), (9, 5)]
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == ["5", "5", "None"]


def test_null_id_row_connects_its_neighbors(spark, monkeypatch):
    records = [(1, 0b0000), (None, 0b0011), (2, 0b1111), (None, -1)]
    fingerprints_df = create_inline_df(spark, records, "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)
    groups_df = (
        simhash.near_duplicate_groups(fingerprints_df)
        .orderBy("fingerprint")
        .drop("fingerprint")
    )
    assert rows(groups_df) == [(None, None), (1, 1), (None, 1), (2, 1)]


def test_drops_all_rows_sharing_a_near_duplicate_id(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, "A B C"), (2, "something else entirely")]
    )
    assert rows(simhash.drop_near_duplicates(docs_df)) == [(1, "a b c")]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []

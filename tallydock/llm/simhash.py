"""Near-duplicate detection with SimHash and pivot-based filtering.

If two fingerprints have Hamming distance `d`, their distances to any pivot differ by at most `d`. Each fingerprint
therefore gets a vector of distances to many pivots. A pair is pruned when its vectors differ by more than the threshold
in any coordinate, and the exact distance is computed only for the remaining candidates.

Pivot distances concentrate around 32, so they cannot partition billions of fingerprints across a cluster. Hash buckets
("cells") do that instead: the bits are split into blocks, and a fingerprint is assigned to one cell for each way of
masking out `max_distance` blocks. Fingerprints within the threshold always share a cell. Identical fingerprints are
deduplicated first. If near-duplicates still make a cell too large, its masked-out bits are split into blocks in the
same way and its members are repartitioned, so only small cells are ever searched for pairs. Each task emits a spanning
forest of its matches rather than every edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

from tallydock.llm.selection import exclude_doc_ids
from tallydock.llm.slabs import (
    Batches,
    Columns,
    as_bytes,
    select_id_and_text,
    map_batches,
    map_text_batches,
    split_text_sections,
    rebatch_by_key,
)
from tallydock.operators.components import connected_components
from tallydock.operators.joins import join_group_totals
from tallydock.sinks.scratch import materialize

SHINGLE_SEED = 42
_KEY_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    n_pivots: int = 32,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if they differ in at most `max_distance` bits. Null, empty and blank texts have fingerprint
    zero, which is matched like any other. Duplicate rows are preserved. Rows with a null id are matched too, and their
    `component_id` is null only if every id in the component is null. Long texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    doc_hashes = materialize(fingerprints(docs, shingle_words))
    distinct_hashes = materialize(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(distinct_hashes, max_distance, n_pivots)
    ).toDF("fingerprint", "root")
    matched = distinct_hashes.join(components, "fingerprint")
    component_ids = matched.groupBy("root").agg(F.min("first_id").alias("component_id"))
    assignments = join_group_totals(matched, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    groups = distinct_hashes.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("component_id", "first_id").alias("component_id")
    )
    return join_group_totals(doc_hashes, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, preserving all columns.

    Rows are dropped by id: null ids are kept, and rows that share an id are all dropped if any is a near-duplicate.
    """
    return exclude_doc_ids(
        docs,
        near_duplicate_groups(docs, **options).filter(
            col("doc_id") != col("component_id")
        ),
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` for every row."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_batches(
        select_id_and_text(docs),
        lambda batch: [
            batch["doc_id"],
            [_compute_simhash(text, shingle_words) for text in as_bytes(batch["text"])],
        ],
        "doc_id long, fingerprint long",
    )


def find_spanning_edges(
    distinct_hashes: DataFrame,
    max_distance: int = 2,
    n_pivots: int = 32,
    max_cell_size: int = 2048,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all `fingerprint` pairs within `max_distance` bits.

    Cells larger than `max_cell_size` are split in another pass. This affects the cost but not the components.
    """
    if not 0 <= max_distance <= 4 or n_pivots < 1:
        raise ValueError("max_distance must be 0 to 4, and there must be a pivot")
    if max_cell_size < 2**max_distance:
        raise ValueError("a cell cannot be split below 2**max_distance fingerprints")
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(n_pivots)], np.uint64
    )

    def find_cell_edges(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "cell"):
            cells, hashes = (column.to_numpy() for column in batch.columns)
            yield _spanning_forest(
                *_find_close_pairs(cells, hashes, pivots, max_distance)
            )

    def split_cells(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            hashes, masks = (column.to_numpy() for column in batch.columns)
            for mask in np.unique(masks):
                members = hashes[masks == mask]
                refined_masks = _refine_mask(mask, max_distance)
                yield [
                    members.repeat(len(refined_masks)),
                    np.tile(refined_masks, len(members)),
                ]

    initial_masks = array(
        *[lit(mask).cast("long") for mask in _refine_mask(0, max_distance)]
    )
    pending = distinct_hashes.select(
        "fingerprint", explode(initial_masks).alias("mask")
    )
    edge_dfs = []
    is_oversized = col("size") > max_cell_size
    while True:
        cells = _assign_candidate_cells(pending)
        small_cells = (
            cells.filter(~is_oversized)
            .select("cell", "fingerprint")
            .sortWithinPartitions("cell")
        )
        oversized_cells = cells.filter(is_oversized).select("fingerprint", "mask")
        # Materialize the edges and oversized cells together so that they share one shuffle.
        result = materialize(
            map_batches(small_cells, find_cell_edges, "a long, b long").unionByName(
                oversized_cells, allowMissingColumns=True
            )
        )
        edge_dfs.append(result.filter(col("mask").isNull()).select("a", "b"))
        remaining = result.filter(col("mask").isNotNull()).select("fingerprint", "mask")
        if remaining.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        pending = map_batches(
            remaining, split_cells, "fingerprint long, mask long"
        ).distinct()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the shingle hashes. A text with too few words is a single shingle."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for section in split_text_sections(text, shingle_words - 1):
        words = section.lower().split()
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes) // 8
    if words and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), SHINGLE_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the bits outside `mask` into blocks and return every mask that excludes only `max_distance` of them."""
    n_blocks = _KEY_BLOCKS + max_distance
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    free_bits = bits[bits & mask == 0]
    blocks = [int(free_bits[block::n_blocks].sum()) for block in range(n_blocks)]
    return sorted(
        {
            int(mask) + sum(key_blocks)
            for key_blocks in combinations(blocks, _KEY_BLOCKS)
        }
    )


def _assign_candidate_cells(df: DataFrame) -> DataFrame:
    """Add `cell`, the bucket of fingerprints that are equal under `mask`, and its `size`. Drop singleton cells."""
    cell = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    partitioned = df.repartition(cell).withColumn("cell", cell)
    return partitioned.withColumn(
        "size", F.count("*").over(Window.partitionBy("cell"))
    ).filter(col("size") > 1)


def _find_close_pairs(
    cells: np.ndarray, hashes: np.ndarray, pivots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find matching pairs within sorted cells, using a sweep bounded by the distance to the first pivot."""
    same_cell = cells[1:] == cells[:-1]
    shares_cell = np.append(same_cell, False) | np.append(False, same_cell)
    cells, hashes = cells[shares_cell], hashes[shares_cell].view(np.uint64)
    distances = np.stack(
        [np.bitwise_count(hashes ^ pivot) for pivot in pivots], axis=1
    ).view(np.int8)
    order = np.lexsort((distances[:, 0], cells))
    cells, hashes, distances = cells[order], hashes[order], distances[order]

    left, matches = np.arange(len(cells)), []
    for gap in count(1):
        left = left[left + gap < len(cells)]
        left = left[
            (cells[left + gap] == cells[left])
            & (distances[left + gap, 0] - distances[left, 0] <= max_distance)
        ]
        candidates = left[
            np.abs(distances[left + gap] - distances[left]).max(axis=1) <= max_distance
        ]
        pairs = hashes[[candidates, candidates + gap]]
        matches.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance])
        if not len(left):
            return tuple(np.concatenate(matches, axis=1).astype(np.int64))


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> Columns:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return [nodes[is_child], nodes[root[is_child]]]

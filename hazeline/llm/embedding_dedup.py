"""Near-duplicate vector detection with random-hyperplane LSH (Charikar 2002) and exact cosines.

Each hash table buckets the vectors by the signs of a few random projections. Only a compact sketch
of each vector is shuffled to all of its buckets; the full vector is shuffled only to buckets where
the sketch matched a new set of candidates. Cosine similarities are computed there as matrix
products. Tasks emit only link counts and spanning edges, so pairs are never materialized.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    inline,
    length,
    lit,
    min_by,
    posexplode,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import FloatType

from hazeline.llm.arrays import segment_sums, lengths_to_offsets
from hazeline.llm.components import compute_star_edges, with_connected_components
from hazeline.llm.skew import TILE_KEY, skew_join, assign_tiles
from hazeline.llm.staging import materialize, materialized
from hazeline.llm.tasks import Batches, map_batches, map_groups
from hazeline.llm.texts import Texts, with_text_columns
from hazeline.session import union_all

# Comparing a vector with this many others costs about as much as shuffling it once.
BUCKET_ROWS = 256
MIN_BITS = 6
MAX_CENTERS = 256
SKETCH_BITS = 256
# Large inputs need hundreds of hash tables. Processing them in batches bounds shuffle disk usage.
TABLES_AT_ONCE = 16
# Fraction of the false-negative budget allocated to the sketch filter rather than the hash tables.
SKETCH_MISS_RATE = 0.02
_ANGLE_MARGIN = 1e-6
_BUCKET_KEY = ("width", "table_no", "bucket")


@dataclass(frozen=True)
class Hyperplanes:
    """``tables`` LSH tables of ``bits`` random hyperplanes each, for vectors of any dimension.

    Sketches use a separate set of hyperplanes. Two sketches match if their Hamming distance is at
    most ``sketch_radius``.
    """

    bits: int
    tables: int
    seed: int
    sketch_radius: int = SKETCH_BITS

    @classmethod
    def sized_for(
        cls, count: int, threshold: float, recall: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough bits to keep buckets small, then enough tables to achieve ``recall``."""
        bits = max(MIN_BITS, (count // BUCKET_ROWS).bit_length())
        p_flip = math.acos(threshold) / math.pi
        miss_rate = 1 - recall
        p_table_miss = 1 - (1 - p_flip) ** bits
        tables = math.ceil(
            math.log(miss_rate * (1 - SKETCH_MISS_RATE)) / math.log(p_table_miss)
        )
        tail_probs = accumulate(
            math.comb(SKETCH_BITS, flips)
            * p_flip**flips
            * (1 - p_flip) ** (SKETCH_BITS - flips)
            for flips in range(SKETCH_BITS, 0, -1)
        )
        return cls(
            bits,
            tables,
            seed,
            sum(p > miss_rate * SKETCH_MISS_RATE for p in tail_probs),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each scaled vector in each hash table."""
        signs = _hyperplane_signs(vectors, self.tables * self.bits, self.seed)
        return signs.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return a row of ``SKETCH_BITS`` packed bits for each scaled vector."""
        return np.packbits(
            _hyperplane_signs(vectors, SKETCH_BITS, self.seed + 1), axis=1
        )


def _hyperplane_signs(vectors: np.ndarray, planes: int, seed: int) -> np.ndarray:
    """Return whether each scaled vector is on the positive side of each random hyperplane.

    ``planes`` is the number of hyperplanes. Both operands are rounded to integers, so the dot
    products are exact and reproducible across machines.
    """
    normals = np.rint(
        np.random.default_rng(seed).normal(0, 2**10, (vectors.shape[1], planes))
    )
    return np.rint(vectors * 2**20) @ normals > 0


@materialized
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    block_rows: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Cluster rows by linking embeddings whose cosine similarity is at least ``threshold``.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. For each input row, returns
    ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether it has that id). Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability
    ``recall`` regardless of input size, and more similar pairs with higher probability.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked. Rows with a null id are also never linked, and are kept. Vectors of different
    dimensions never link to each other. Duplicate rows count as separate vectors, and rows with
    the same id belong to the same component. Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    dtype, sql_type = (
        (np.float32, "array<float>") if is_float32 else (np.float64, "array<double>")
    )
    input_df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast(sql_type)
    )
    rows = map_batches(input_df, _serialize_valid_vectors, "vec_id long, vector binary")
    rows = materialize(rows.withColumn("digest", _vector_digest()))
    distinct_vectors = materialize(
        rows.filter(col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    planes = Hyperplanes.sized_for(distinct_vectors.count(), threshold, recall, seed)
    centers = _sample_hot_bucket_centers(distinct_vectors, planes, dtype, block_rows)
    hashed = materialize(
        _with_lsh_buckets(
            distinct_vectors, planes, dtype, centers, math.acos(threshold) / 2
        )
    )

    candidates = _suspects(hashed, planes, block_rows).select(
        *("node", "copies", "family", "vector", "width"),
        lit(1).alias("weight"),
        inline("meetings"),
    )
    matches = map_groups(
        assign_tiles(candidates, _BUCKET_KEY, "vector", block_rows),
        [*_BUCKET_KEY, *TILE_KEY],
        partial(_compare_tiles, planes=planes, dtype=dtype, threshold=threshold),
        "vector binary, links long, node long, linked_to long",
        order=["block"],
    )
    matches = materialize(
        matches.select(_vector_digest().alias("digest"), "links", "node", "linked_to")
    )

    link_counts = (
        _compute_cluster_edges(hashed)
        .unionByName(matches.select("digest", "links"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.sum("links").alias("links"),
            *(F.max(name).alias(name) for name in ("size", "head")),
        )
    )
    valid_rows = skew_join(
        rows.filter(col("digest").isNotNull()).drop("vector"),
        materialize(link_counts),
        ["digest"],
    )
    invalid_rows = rows.filter(col("digest").isNull()).select(
        "vec_id", lit(0).alias("n_links")
    )
    return with_connected_components(
        valid_rows.select("vec_id", col("links").alias("n_links")).union(invalid_rows),
        "vec_id",
        valid_rows.select("vec_id", "head").union(matches.select("node", "linked_to")),
    )


def _vector_digest() -> Column:
    return unhex(sha2("vector", 256))


def _serialize_valid_vectors(batches: Batches) -> Iterator[Sequence]:
    """Serialize each vector to raw bytes, or to null if it is invalid or its id is null."""
    for batch in batches:
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(
            batch["embedding"].value_lengths().fill_null(0).to_numpy()
        )
        is_valid = (
            (segment_sums(~np.isfinite(values), offsets) == 0)
            & (segment_sums(values != 0, offsets) > 0)
            & batch["vec_id"].is_valid().to_numpy(zero_copy_only=False)
        )
        indices = pa.array(np.arange(batch.num_rows), mask=~is_valid)
        yield batch["vec_id"], Texts.packed(values, offsets).to_arrow().take(indices)


def _decode_scaled_vectors(packed: pa.Array, dtype: type) -> np.ndarray:
    """Decode equal-length vectors to float64 and scale each by a power of two.

    The scaling is exact and prevents overflow and underflow when values are squared.
    """
    vectors = (
        Texts.of(packed).data.view(dtype).reshape(len(packed), -1).astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _with_lsh_buckets(
    rows: DataFrame,
    planes: Hyperplanes,
    dtype: type,
    centers: Sequence[bytes] = (),
    radius: float = 0.0,
) -> DataFrame:
    """Add each vector's LSH ``buckets``, ``sketch``, ``width`` in bytes and hash ``key``.

    Also adds ``family``, the vector's cluster id: the index of the first of ``centers`` within the
    angle ``radius``, or null if there is none.
    """

    def hash_chunk(packed: Texts) -> Sequence:
        buckets = np.zeros((len(packed), planes.tables), np.int64)
        sketches = np.zeros((len(packed), SKETCH_BITS // 8), np.uint8)
        cluster_id = np.full(len(packed), -1)
        for width in np.unique(packed.lengths):
            row_idx = np.flatnonzero(packed.lengths == width)
            vectors = _decode_scaled_vectors(packed.to_arrow().take(row_idx), dtype)
            buckets[row_idx], sketches[row_idx] = planes.buckets(
                vectors
            ), planes.sketches(vectors)
            center_idx = np.flatnonzero([len(center) == width for center in centers])
            if len(center_idx):
                cosines = _cosine_similarities(
                    vectors,
                    _decode_scaled_vectors(pa.array(centers).take(center_idx), dtype),
                )
                in_radius = np.arccos(cosines.clip(-1, 1)) < radius - _ANGLE_MARGIN
                cluster_id[row_idx] = np.where(
                    in_radius.any(axis=1), center_idx[in_radius.argmax(axis=1)], -1
                )
        bucket_lists = pa.FixedSizeListArray.from_arrays(buckets.ravel(), planes.tables)
        return (
            bucket_lists,
            Texts.packed(sketches),
            pa.array(cluster_id, mask=cluster_id < 0),
        )

    schema = "buckets array<long>, sketch binary, family long"
    return with_text_columns(rows, col("vector"), hash_chunk, schema).withColumns(
        {"width": length("vector"), "key": xxhash64("vector")}
    )


@materialized
def _suspects(hashed: DataFrame, planes: Hyperplanes, block_rows: int) -> DataFrame:
    """Return the candidate vectors: those whose sketch matches one outside their own cluster.

    ``meetings`` lists the buckets where the matches occur, at most one per hash table. A pair is
    linked in the first bucket it shares, so a bucket with the same set of matches as an earlier
    one is dropped. A hash collision on ``key`` may send a vector to a few more of its own buckets,
    which does not affect the links.
    """
    sketch_matches = union_all(
        _find_candidates_in_tables(
            hashed, first_table, planes.sketch_radius, block_rows
        )
        for first_table in range(0, planes.tables, TABLES_AT_ONCE)
    )
    first_matches = sketch_matches.groupBy("key", "partners").agg(
        F.min("table_no").alias("table_no")
    )
    tables_by_key = first_matches.groupBy("key").agg(
        collect_set("table_no").alias("tables")
    )

    def to_bucket_struct(table_no: Column) -> Column:
        return struct(
            table_no.alias("table_no"), get("buckets", table_no).alias("bucket")
        )

    # The candidate set grows in proportion to the input, so use a sort-merge join at every scale.
    return hashed.join(tables_by_key.hint("merge"), "key").select(
        *("node", "copies", "family", "vector", "width"),
        transform("tables", to_bucket_struct).alias("meetings"),
    )


def _find_candidates_in_tables(
    hashed: DataFrame, first_table: int, radius: int, block_rows: int
) -> DataFrame:
    """Find sketch matches in up to ``TABLES_AT_ONCE`` hash tables, starting at ``first_table``."""
    bucketed = hashed.select(
        *("key", "family", "sketch", "width"),
        lit(1).alias("weight"),
        posexplode(F.slice("buckets", first_table + 1, TABLES_AT_ONCE)).alias(
            "table_no", "bucket"
        ),
    )
    sketch_matches = map_groups(
        assign_tiles(bucketed, _BUCKET_KEY, "key", block_rows),
        [*_BUCKET_KEY, *TILE_KEY],
        partial(_find_candidates_in_tiles, radius=radius),
        "key long, table_no int, partners long",
    )
    return materialize(
        sketch_matches.withColumn("table_no", col("table_no") + first_table)
    )


def _find_candidates_in_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, radius: int
) -> Iterator[Sequence]:
    """Yield the rows that match another sketch in their tile within Hamming distance ``radius``.

    Each row includes the sum of its matches' keys, as a fingerprint of that set of matches.
    """
    bits = np.unpackbits(Texts.of(batch["sketch"]).data).reshape(-1, SKETCH_BITS)
    key, block, low_block, high_block = (
        batch[name].to_numpy() for name in ("key", "block", *TILE_KEY)
    )
    cluster_id = batch["family"].fill_null(-1).to_numpy()
    # Give each unclustered row a unique cluster id so that it doesn't match itself.
    cluster_id = np.where(cluster_id < 0, ~np.arange(batch.num_rows), cluster_id)
    is_candidate = np.zeros(batch.num_rows, bool)
    key_sums = np.zeros_like(key)
    for start, stop in zip(offsets, offsets[1:]):
        left, right = (
            start + np.flatnonzero(block[start:stop] == side[start])
            for side in (low_block, high_block)
        )
        left_signs, right_signs = (
            bits[idx] * np.float32(2) - 1 for idx in (left, right)
        )
        is_match = (left_signs @ right_signs.T >= SKETCH_BITS - 2 * radius) & (
            cluster_id[left, None] != cluster_id[right]
        )
        for src, dst, mask in ((left, right, is_match), (right, left, is_match.T)):
            has_match = mask.any(axis=1)
            is_candidate[src], key_sums[src[has_match]] = (
                has_match,
                mask[has_match] @ key[dst],
            )
    yield key[is_candidate], batch["table_no"].filter(is_candidate), key_sums[
        is_candidate
    ]


def _sample_hot_bucket_centers(
    distinct_vectors: DataFrame, planes: Hyperplanes, dtype: type, block_rows: int
) -> list[bytes]:
    """Sample one vector from each of the largest buckets of one hash table as a cluster center.

    By the triangle inequality, all vectors within half the threshold angle of a center are linked
    to each other. This avoids pairwise comparison within very large groups of near-duplicates.
    Hot buckets without a center fall back to the regular tiled comparison.
    """
    hot_buckets = (
        _with_lsh_buckets(
            distinct_vectors, Hyperplanes(planes.bits, 1, planes.seed), dtype
        )
        .groupBy(col("buckets")[0])
        .agg(
            F.count("*").alias("size"),
            min_by("vector", xxhash64("vector")).alias("vector"),
        )
        .filter(col("size") > block_rows)
    )
    return [
        row.vector
        for row in hot_buckets.orderBy(desc("size"), "vector").take(MAX_CENTERS)
    ]


def _compute_cluster_edges(hashed: DataFrame) -> DataFrame:
    """Count each distinct vector's links to its exact duplicates and the rest of its cluster.

    ``head`` is the minimum id in that group.
    """
    cluster_stats = (
        hashed.filter(col("family").isNotNull())
        .groupBy("family")
        .agg(F.sum("copies").alias("relatives"), F.min("node").alias("eldest"))
    )
    return hashed.join(broadcast(cluster_stats), "family", "left").select(
        _vector_digest().alias("digest"),
        (coalesce("relatives", "copies") - 1).alias("links"),
        col("copies").alias("size"),
        coalesce("eldest", "node").alias("head"),
    )


def _compare_tiles(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    planes: Hyperplanes,
    dtype: type,
    threshold: float,
) -> Iterator[Sequence]:
    """Yield each vector with new links in a tile, its link count and its minimum reachable node."""
    for start, stop in zip(offsets, offsets[1:]):
        tile = batch[start:stop]
        src, dst = _find_new_edges(tile, planes, dtype, threshold)
        if not len(src):
            continue
        nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        link_counts = np.zeros(tile.num_rows, np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        linked_idx = np.flatnonzero(link_counts)
        root_by_node = dict(zip(*compute_star_edges(nodes[src], nodes[dst])))
        roots = [root_by_node.get(node, node) for node in nodes[linked_idx]]
        yield tile["vector"].take(linked_idx), link_counts[linked_idx], nodes[
            linked_idx
        ], roots


def _find_new_edges(
    tile: pa.RecordBatch, planes: Hyperplanes, dtype: type, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a tile whose cosine similarity is at least ``threshold``.

    Pairs that are in the same cluster or share a bucket in an earlier hash table are excluded.
    """
    vectors = _decode_scaled_vectors(tile["vector"], dtype)
    block = tile["block"].to_numpy()
    low_block, high_block = (tile[name][0].as_py() for name in TILE_KEY)
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)
    src, dst = np.nonzero(
        _cosine_similarities(vectors[left], vectors[right]) >= threshold
    )
    src, dst = left[src], right[dst]
    cluster_id = tile["family"].fill_null(-1).to_numpy()
    is_new = (src < dst) & (
        (cluster_id[src] < 0) | (cluster_id[src] != cluster_id[dst])
    )
    src, dst = src[is_new], dst[is_new]
    if len(src):
        for earlier_buckets in planes.buckets(vectors).T[: tile["table_no"][0].as_py()]:
            is_new = earlier_buckets[src] != earlier_buckets[dst]
            src, dst = src[is_new], dst[is_new]
    return src, dst

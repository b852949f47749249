"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, high cosine similarity means small Euclidean distance. In each hash table, a vector's bucket key
combines a few Gaussian projections, each shifted and rounded down to a multiple of the bucket width. Projections
are added as the row count grows to keep buckets small, and tables are added to maintain recall.

A pair is verified only in the first table in which it collides, so links are counted without materialising an edge
list. Identical vectors are deduplicated first, and skewed buckets are split into blocks that are compared pairwise
in separate tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import mix64
from foldsmith.llm.batches import with_batch_columns
from foldsmith.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    summarise_links,
)
from foldsmith.llm.workspace import (
    Workspace,
    join_lookup,
    deduplicate_by_id,
    shuffle_partitions,
    with_canonical_id,
    workspace,
)
from foldsmith.operators.batches import to_arrow, to_matrix
from foldsmith.runtime import materialise_as_parquet

BUCKET_WIDTH_FACTOR = 5
BUCKET_ROWS = 256
BLOCK_ROWS = 1024


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide in one quantised Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@dataclass(frozen=True)
class StableHashing:
    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls, n_rows: int, threshold: float, recall: float, seed: int
    ) -> "StableHashing":
        """Tune for about ``BUCKET_ROWS`` unrelated rows per bucket and the given ``recall`` at the threshold."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = BUCKET_WIDTH_FACTOR * radius
        n_buckets = max(n_rows / BUCKET_ROWS, 1)
        n_projections = max(
            math.ceil(-math.log(n_buckets, collision_probability(math.sqrt(2), width))),
            1,
        )
        n_tables = math.log(
            1 - recall, 1 - collision_probability(radius, width) ** n_projections
        )
        return cls(math.ceil(n_tables), n_projections, width, seed)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each table. Vectors of different dimensions share no buckets."""
        rng = np.random.default_rng(self.seed)
        n_hashes = self.tables * self.projections
        shifts = rng.uniform(size=n_hashes)
        directions = rng.standard_normal((unit_vectors.shape[1], n_hashes))
        quantised = (
            np.floor(unit_vectors @ directions / self.width + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        keys = np.full(
            (len(unit_vectors), self.tables), unit_vectors.shape[1], np.uint64
        )
        for projection in np.split(quantised, self.projections, axis=1):
            keys = mix64(mix64(keys) + projection)
        return keys.view(np.int64)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.9995, seed: int = 0
) -> DataFrame:
    """Cluster near duplicates in ``vectors(vec_id, embedding)`` and return ``(vec_id, n_links, component_id, kept)``.

    Two vectors are linked if their cosine similarity, in double precision, is at least ``threshold``. A pair at the
    threshold is found with probability ``recall``, and closer pairs with higher probability. Each component is
    identified by its minimum id, and that vector is kept. Vectors that are null, empty or zero, or contain a null or
    non-finite value, have no links. Vectors of different dimensions are never linked.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    rows = deduplicate_by_id(vectors, "vec_id", "embedding").withColumnRenamed(
        "vec_id", "id"
    )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    fingerprint = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )

    with workspace(vectors.sparkSession) as work:
        rows = with_canonical_id(
            work.store(rows.withColumn("fingerprint", F.when(is_valid, fingerprint))),
            work,
        )
        distinct = rows.where("id = first AND fingerprint IS NOT NULL").select(
            "id", "copies", "embedding"
        )
        n_distinct = distinct.count()
        lsh = StableHashing.tuned(n_distinct, threshold, recall, seed)
        keyed = with_batch_columns(
            distinct,
            lambda batch: [_compute_lsh_keys(batch, lsh)],
            "keys array<long>",
            F.col("embedding"),
        )
        tiles = _assign_tiles(
            work.store(keyed), max(n_distinct // BUCKET_ROWS, 1), work
        )
        tiles = tiles.repartition(
            shuffle_partitions(vectors.sparkSession), "tile"
        ).groupBy("tile")
        links = work.store(
            tiles.applyInArrow(
                lambda tile: _verify_tile(tile, threshold), LINK_SUMMARY_SCHEMA
            )
        )

        link_counts = work.store(
            links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
        )
        components = connected_components(links, work).withColumnRenamed("id", "first")
        rows_with_counts = join_lookup(
            rows.select("id", "first", "copies"), link_counts, "first", "left"
        )
        return materialise_as_parquet(
            join_lookup(rows_with_counts, components, "first", "left").selectExpr(
                "id AS vec_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component, first) AS component_id",
                "id = coalesce(component, first) AS kept",
            )
        )


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors for each dimension. Max-abs scaling comes first to avoid overflow."""
    dimensions = embeddings.value_lengths().to_numpy()
    groups = []
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = to_matrix(embeddings.take(rows)).astype(np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        groups.append((rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    return groups


def _compute_lsh_keys(embeddings: pa.Array, lsh: StableHashing) -> pa.Array:
    keys = np.zeros((len(embeddings), lsh.tables), np.int64)
    for rows, unit_vectors in _unit_vectors_by_dimension(embeddings):
        keys[rows] = lsh.keys(unit_vectors)
    return to_arrow(keys)


def _assign_tiles(keyed: DataFrame, n_cells: int, work: Workspace) -> DataFrame:
    """Replicate each vector to its tiles (block pairs), with its keys up to and including the tile's hash table.

    Small buckets are grouped into one cell and therefore share a tile.
    """
    entries = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    entries = entries.withColumn(
        "cell", F.col("table").cast("long") * n_cells + F.pmod("key", F.lit(n_cells))
    )
    block_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
    )
    entries = join_lookup(
        entries, work.store(block_counts.where("blocks > 1")), "cell", "left"
    ).fillna({"blocks": 1})
    replicated = entries.selectExpr(
        "*",
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return replicated.selectExpr(
        "struct(cell, least(block, other) AS first, greatest(block, other) AS second) AS tile",
        "CAST(sign(block - other) AS int) AS side",
        "slice(keys, 1, table + 1) AS keys",
        "id",
        "copies",
        "embedding",
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link similar vectors across sides -1 and 1, or within side 0, if they collide only on their last key."""
    tile = tile.sort_by("id")
    sides = tile["side"].to_numpy()
    keys = to_matrix(tile["keys"]).T
    pairs = []
    for rows, unit_vectors in _unit_vectors_by_dimension(
        tile["embedding"].combine_chunks()
    ):
        left_mask = sides[rows] <= 0
        right_mask = sides[rows] >= 0
        left, right = np.nonzero(
            unit_vectors[left_mask] @ unit_vectors[right_mask].T >= threshold
        )
        left = rows[left_mask][left]
        right = rows[right_mask][right]
        pair_mask = (keys[-1][left] == keys[-1][right]) & (
            (left < right) | (sides[left] != 0)
        )
        for earlier_keys in keys[:-1]:
            left, right = left[pair_mask], right[pair_mask]
            pair_mask = earlier_keys[left] != earlier_keys[right]
        pairs.append((left[pair_mask], right[pair_mask]))
    return summarise_links(
        tile["id"].to_numpy(),
        tile["copies"].to_numpy(),
        *map(np.concatenate, zip(*pairs))
    )

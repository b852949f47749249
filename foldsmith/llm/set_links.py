"""Build verified links between sets from their signatures, without enumerating the pairs in each bucket.

Sets that share signatures are grouped, and groups are split into blocks that fit in a task. For each tile (a pair
of blocks), one matrix product gives the exact Jaccard similarities, and one row is emitted per linked set. A set
that shares enough signatures with a larger group probes that group. All probes of a group are packed into shared
blocks, so that a large group is not shuffled once per small neighbouring group.

For a very large group of near-duplicates, the number of tiles would still be quadratic. Each of its blocks is
therefore first compared with a small sample of core members. Sets connected to the same core member are in the same
component regardless of their other links, so further comparisons between them are skipped.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.llm.arrays import changes, segment_ids, runs
from foldsmith.llm.components import LINK_SUMMARY_SCHEMA, summarise_links
from foldsmith.llm.workspace import (
    Workspace,
    join_lookup,
    is_broadcastable,
    salted_join,
    shuffle_partitions,
)

BLOCK_SETS = 256
BLOCK_TOKENS = 1 << 19
CORE_SHARE = 16
MATRIX_COLUMNS = 4096

# Most tiles have only two or three sets, so small tiles are batched into one matrix of about this many sets.
TILE_BATCH_SETS = 32


def link_similar_sets(
    signatures: DataFrame,
    with_tokens: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    workspace: Workspace,
    every_link: bool = False,
) -> DataFrame:
    """Link the sets in ``signatures(id, size, copies, keys, needed)`` with Jaccard similarity >= ``threshold``.

    Two sets are guaranteed to be compared if their number of shared ``keys`` is at least ``needed`` for both.
    ``with_tokens`` adds each set's contents as a ``tokens`` column to a DataFrame with an ``id`` column.

    The result ``(id, root, links)`` preserves the connected components of the full similarity graph. With
    ``every_link``, no comparison is skipped and ``links`` sums to each set's number of matches.
    """
    postings = _shared_postings(signatures, workspace)
    members = _assign_groups(postings, workspace)
    if members.isEmpty():
        return signatures.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA)
    sets = workspace.store(
        with_tokens(members.select("id", "copies")).select("id", "copies", "tokens")
    )

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        assignments = workspace.store(assignments)
        joined = (
            sets.join(F.broadcast(assignments), "id")
            if is_broadcastable(assignments)
            else salted_join(assignments, sets, "id")
        )
        tiles = joined.repartition(shuffle_partitions(assignments.sparkSession), "tile")
        sorted_tiles = tiles.withColumn(
            "tile", F.xxhash64("tile")
        ).sortWithinPartitions("tile", "id")
        return workspace.store(
            sorted_tiles.mapInArrow(
                partial(_verify_tiles, threshold), LINK_SUMMARY_SCHEMA
            )
        )

    block_members = _assign_blocks(
        members.withColumn("group", _group(F.col("leader"), False)), workspace
    )
    large_groups = block_members.where("blocks > 1")
    if every_link or large_groups.isEmpty():
        return verify_candidates(_assign_tiles(block_members, postings, workspace))

    core = large_groups.where(
        (_draw(F.col("blocks") * CORE_SHARE) == 0) | (F.col("id") == F.col("leader"))
    )
    replicated_core = core.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile = F.struct("leader", "block").alias("tile")
    initial_links = verify_candidates(
        large_groups.unionByName(replicated_core)
        .select("id", tile, F.lit(0).alias("side"))
        .distinct()
    )
    block_members = _assign_blocks(
        _reassign_groups(members, initial_links, core, workspace), workspace
    )
    return initial_links.unionByName(
        verify_candidates(_assign_tiles(block_members, postings, workspace))
    )


def _shared_postings(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per set and shared key. Keys with identical posting lists are merged and counted in ``weight``."""
    postings = signatures.select("id", F.explode("keys").alias("key"))
    buckets = postings.groupBy("key").agg(
        F.count("*").alias("count"),
        F.min("id").alias("hub"),
        F.bit_xor(F.xxhash64("id")).alias("sets"),
    )
    grouped_buckets = buckets.where("count > 1").groupBy("hub", "count", "sets")
    buckets = workspace.store(
        grouped_buckets.agg(
            F.min("key").alias("key"), F.count("*").alias("weight")
        ).drop("sets")
    )
    postings_with_metadata = signatures.select(
        "id", "size", "copies", "needed", F.explode("keys").alias("key")
    )
    return workspace.store(join_lookup(postings_with_metadata, buckets, "key"))


def _assign_groups(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign a group ``leader`` to each set that shares enough keys to have a match.

    Each set selects the hub (minimum id) of its largest bucket, among the hubs it shares enough keys with. Each hub
    is then remapped to the best hub selected by any set it was eligible for, which merges fragments of one cluster.
    """
    metadata_cols = ["id", "size", "copies", "needed"]
    by_hub = postings.repartition("id").groupBy(*metadata_cols, "hub")
    by_hub = by_hub.agg(F.sum("weight").alias("weight"), F.max("count").alias("count"))
    totals = by_hub.groupBy(*metadata_cols).agg(
        F.expr(
            "max(struct(IF(weight >= needed, count, 0) AS count, weight, hub)) AS pick"
        ),
        F.expr("collect_list(IF(weight >= needed, hub, NULL)) AS hubs"),
        F.sum("weight").alias("shared"),
    )
    selected_hubs = workspace.store(
        totals.where("shared >= needed").select(
            "id", "size", "copies", "pick.*", "hubs"
        )
    )
    leader_candidates = selected_hubs.select(
        F.struct("count", "hub").alias("pick"), F.explode("hubs").alias("hub")
    )
    hub_to_leader = workspace.store(
        leader_candidates.groupBy("hub")
        .agg(F.max("pick")["hub"].alias("leader"))
        .where("leader != hub")
    )
    return join_lookup(selected_hubs, hub_to_leader, "hub", "left").selectExpr(
        "id", "size", "copies", "coalesce(leader, hub) AS leader"
    )


def _group(label: Column, connected: bool) -> Column:
    return F.struct(label.alias("label"), F.lit(connected).alias("connected"))


def _draw(choices: Column) -> Column:
    return F.pmod(F.xxhash64("id"), choices)


def _blocks() -> Column:
    """Return an aggregate expression for the number of blocks a group needs."""
    clamped_size = F.least(
        F.greatest("size", F.lit(BLOCK_TOKENS // BLOCK_SETS)), F.lit(BLOCK_TOKENS)
    )
    return F.ceil(F.sum(clamped_size) / BLOCK_TOKENS)


def _assign_blocks(members: DataFrame, workspace: Workspace) -> DataFrame:
    large_groups = workspace.store(
        members.groupBy("group").agg(_blocks().alias("blocks")).where("blocks > 1")
    )
    with_block_counts = join_lookup(members, large_groups, "group", "left").fillna(
        {"blocks": 1}
    )
    return workspace.store(
        with_block_counts.withColumn("block", _draw(F.col("blocks")))
    )


def _reassign_groups(
    members: DataFrame, initial_links: DataFrame, core: DataFrame, workspace: Workspace
) -> DataFrame:
    """Move sets connected to a core member into that member's connected group; others stay in their leader's group."""
    root_anchors = (
        initial_links.join(core.select("id"), "id")
        .groupBy("root")
        .agg(F.min("id").alias("anchor"))
    )
    anchors = (
        join_lookup(initial_links, workspace.store(root_anchors), "root")
        .groupBy("id")
        .agg(F.min("anchor").alias("anchor"))
    )
    group = F.when(F.col("anchor").isNull(), _group(F.col("leader"), False)).otherwise(
        _group(F.col("anchor"), True)
    )
    return workspace.store(
        members.join(anchors, "id", "left").withColumn("group", group)
    )


def _find_candidate_groups(
    block_members: DataFrame, postings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Pair each set with every ``group`` that ranks above its own and contains enough of its keys."""
    ranked_postings = join_lookup(
        postings,
        block_members.select("id", F.struct("blocks", "group").alias("rank")),
        "id",
    )
    key_groups = ranked_postings.select("key", F.col("rank").alias("host")).distinct()
    above_min_rank = F.col("host") > F.min("host").over(Window.partitionBy("key"))
    target_groups = workspace.store(
        key_groups.withColumn("visited", above_min_rank)
        .where("visited")
        .drop("visited")
    )
    overlaps = (
        join_lookup(ranked_postings, target_groups, "key")
        .where("host > rank")
        .groupBy("id", "size", "needed", "host")
        .sum("weight")
    )
    return workspace.store(
        overlaps.where("`sum(weight)` >= needed").select("id", "size", "host.*")
    )


def _assign_tiles(
    block_members: DataFrame, postings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``(id, tile, side)`` assignments.

    A group's blocks are paired with its probe blocks (counted in ``guest_blocks`` and numbered from -1 down) and,
    unless the group is already connected, with each other.
    """
    candidates = _find_candidate_groups(block_members, postings, workspace)
    probe_block_counts = workspace.store(
        candidates.groupBy("group").agg(_blocks().alias("guest_blocks"))
    )
    probes = join_lookup(candidates, probe_block_counts, "group").withColumn(
        "block", -1 - _draw(F.col("guest_blocks"))
    )
    probes = probes.selectExpr(
        "id", "group", "block", "0L AS lowest", "blocks - 1 AS highest"
    )
    targets = join_lookup(
        block_members, probe_block_counts, "group", "left"
    ).selectExpr(
        "id",
        "group",
        "block",
        "-coalesce(guest_blocks, 0) AS lowest",
        "IF(group.connected, 0, blocks) - 1 AS highest",
    )
    block_ranges = probes.unionByName(targets).where("lowest <= highest")
    return block_ranges.selectExpr(
        "*", "explode(sequence(lowest, highest)) AS other"
    ).selectExpr(
        "id",
        "struct(group, least(block, other) AS first, greatest(block, other) AS second) AS tile",
        "CAST(sign(block - other) AS int) AS side",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``tile`` so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(changes(batch["tile"].to_numpy()))
        split_points = starts[changes(starts // TILE_BATCH_SETS)].tolist()
        yield from (batch[start:end] for start, end in pairwise(split_points))
        pending = [batch[split_points[-1] :]]
    yield from pending


def _verify_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        yield from _verify_tile_batch(batch, threshold).to_batches()


def _verify_tile_batch(batch: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    """Link similar sets across sides -1 and 1 of each tile. A block compared with itself has all sets on side 0."""
    tokens = batch["tokens"]
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    sizes = tokens.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(
        tokens.flatten().to_numpy(), segment_ids(sizes), len(sizes)
    )
    is_similar = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    is_similar &= (sides[:, None] == -sides) & (tiles[:, None] == tiles)
    return summarise_links(
        batch["id"].to_numpy(),
        batch["copies"].to_numpy(),
        *np.nonzero(np.triu(is_similar, 1))
    )


def _intersection_sizes(
    tokens: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute intersection sizes between different sets from the incidence matrix of tokens occurring at least twice."""
    order = np.argsort(tokens)
    _, counts = runs(changes(tokens[order]))
    set_ids = set_ids[order[np.repeat(counts > 1, counts)]]
    columns = segment_ids(counts[counts > 1])
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    for start, length in zip(*runs(changes(columns // MATRIX_COLUMNS))):
        chunk = slice(start, start + length)
        incidence = np.zeros(
            (num_sets, columns[chunk][-1] % MATRIX_COLUMNS + 1), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] % MATRIX_COLUMNS] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps

"""Oversampling of minority classes by interpolating between nearest neighbours (SMOTE, Chawla et al. 2002).

These are deliberately functions rather than pipeline stages: a fitted pipeline would resample test rows too.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import (
    column,
    number_at,
    quoted,
    unpack_array_sql,
    vector_column,
)
from foldsmith.functions.draws import TRAINING_SEED, uniform
from foldsmith.operators.neighbours import nearest_neighbours
from foldsmith.operators.ordering import shuffled_rank
from foldsmith.operators.profile import class_sizes
from foldsmith.runtime import materialise
from foldsmith.stage import Roles

BROADCAST_BYTES = 64 * 1024 * 1024
PARTITION_BYTES = 128 * 1024 * 1024
DRAWS_PER_PAIR = 64
PROVENANCE_COLUMNS = ("sample_id", "source_id", "neighbour_id", "gap")


class OversamplingTarget(NamedTuple):
    """A group's original row count (``size``) and the number of synthetic rows to generate (``needed``)."""

    size: int
    needed: int


def compute_oversampling_targets(
    class_counts: dict,
) -> dict[object, OversamplingTarget]:
    """Return the oversampling target for each class smaller than the majority class."""
    majority_size = max(class_counts.values(), default=0)
    return {
        label: OversamplingTarget(size, majority_size - size)
        for label, size in class_counts.items()
        if size < majority_size
    }


@dataclass(frozen=True)
class Smote:
    """SMOTE oversampler that generates each synthetic row as ``source + gap * (neighbour - source)``.

    The source is a random row of the class, the neighbour is sampled from its ``neighbours`` nearest rows in that
    class, and the gap is uniform in [0, 1). Unless ``exact`` is set, large classes use approximate search: at any
    size, over 90% of the neighbours lie within ``tolerance`` times the distance to the true k-th neighbour.
    """

    neighbours: int = 5
    exact: bool = False
    seed: int = TRAINING_SEED
    tolerance: float = 1.1

    def grow(
        self,
        rows: DataFrame,
        plans: Sequence[OversamplingTarget],
        n_features: int,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Generate synthetic rows ``(group, *PROVENANCE_COLUMNS, x)`` for several groups in one job; ids start at 1.

        ``rows`` has ``group`` (an index into ``plans``), ``id`` and an array ``x`` of length ``n_features``. If
        ``position`` is present, it is used for distances. ``passthrough_columns`` are copied from the source row.
        """
        if invalid_sizes := [
            plan.size for plan in plans if plan.size <= self.neighbours
        ]:
            raise InvalidDataError(
                f"A class of {invalid_sizes[0]} rows is too small: SMOTE needs {self.neighbours + 1}"
            )
        points = materialise(
            shuffled_rank(rows, "id", self.seed, ["group"]).withColumnRenamed(
                "_rank", "number"
            )
        )
        search_points = (
            points
            if "position" in rows.columns
            else points.withColumnRenamed("x", "position")
        )
        group_sizes = {group: plan.size for group, plan in enumerate(plans)}
        knn_edges = nearest_neighbours(
            search_points,
            group_sizes,
            self.neighbours,
            None if self.exact else self.tolerance,
        )

        draws = self._draws(rows, plans, n_features)
        join_hint = F.broadcast
        if (
            sum(group_sizes.values()) * 8 * (n_features + 4 * self.neighbours)
            <= BROADCAST_BYTES
        ):
            pairs = draws.selectExpr(
                "group", "number", "slot", "array(struct(sample_id, gap)) AS draws"
            )
        else:
            pairs = self._by_pair(draws, plans)
            join_hint = lambda frame: frame
        source_rows = points.selectExpr(
            "group", "number", "id AS source_id", "x AS source", *passthrough_columns
        )
        neighbour_rows = points.selectExpr(
            "group", "number AS neighbour", "id AS neighbour_id", "x AS partner"
        )
        return (
            pairs.join(join_hint(knn_edges), ["group", "number", "slot"])
            .join(join_hint(source_rows), ["group", "number"])
            .join(join_hint(neighbour_rows), ["group", "neighbour"])
            .selectExpr("* EXCEPT (draws)", "inline(draws)")
            .withColumn(
                "x", F.expr("zip_with(source, partner, (s, p) -> s + gap * (p - s))")
            )
            .select("group", *PROVENANCE_COLUMNS, "x", *passthrough_columns)
        )

    def _by_pair(
        self, draws: DataFrame, plans: Sequence[OversamplingTarget]
    ) -> DataFrame:
        """Group draws by (source, neighbour) pair, so that joins do not shuffle the features for every draw.

        A heavily oversampled class is split into chunks with an expected ``DRAWS_PER_PAIR`` draws per pair.
        """
        chunk_size = number_at(
            (plan.size * self.neighbours * DRAWS_PER_PAIR for plan in plans), "group"
        )
        keys = ("group", "number", "slot", "stretch")
        # Repartition first: a pair's draws span all partitions, so map-side aggregation would not shrink the shuffle.
        pairs = (
            draws.withColumn("stretch", F.floor(F.col("sample_id") / chunk_size))
            .repartition(*keys)
            .groupBy(*keys)
        )
        return pairs.agg(
            F.expr("sort_array(collect_list(struct(sample_id, gap))) AS draws")
        ).drop("stretch")

    def _draws(
        self, rows: DataFrame, plans: Sequence[OversamplingTarget], n_features: int
    ) -> DataFrame:
        spark = rows.sparkSession
        group_end_ids = list(accumulate(plan.needed for plan in plans))
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            group_end_ids[-1] * n_features * 8 // PARTITION_BYTES,
        )
        group_sql = " + ".join(f"int(id > {end_id})" for end_id in group_end_ids)
        sample_id = F.col("sample_id")
        group_size = number_at((plan.size for plan in plans), "group")
        return (
            spark.range(1, group_end_ids[-1] + 1, numPartitions=n_partitions)
            .selectExpr("id AS sample_id", f"{group_sql} AS group")
            .withColumns(
                {
                    "number": F.floor(
                        uniform(self.seed, "source", sample_id) * group_size
                    ),
                    "slot": F.floor(
                        uniform(self.seed, "slot", sample_id) * self.neighbours
                    ).cast("int"),
                    "gap": uniform(self.seed, "gap", sample_id),
                }
            )
        )

    def synthetic_rows(self, frame: DataFrame, roles: Roles) -> DataFrame:
        """Generate the rows that bring every class up to the majority class size, with provenance columns.

        Features must be numeric and have no missing values.
        """
        features = roles.features(frame)
        target = column(roles.target)
        class_counts = class_sizes(frame, roles.target)
        if len(class_counts) < 2:
            raise InvalidDataError(
                f"Balancing needs at least two classes in {roles.target!r}"
            )
        plans = compute_oversampling_targets(class_counts) or {
            min(class_counts): OversamplingTarget(min(class_counts.values()), 0)
        }
        labels = F.lit(list(plans)).cast(
            f"array<{frame.schema[roles.target].dataType.simpleString()}>"
        )
        minority_rows = frame.where(target.isin(list(plans))).select(
            (F.array_position(labels, target) - 1).cast("int").alias("group"),
            column(roles.id).cast("bigint").alias("id"),
            vector_column(features).alias("x"),
        )
        synthetic = self.grow(
            minority_rows, list(plans.values()), len(features)
        ).withColumn("group", labels[F.col("group")])
        return synthetic.selectExpr(
            *PROVENANCE_COLUMNS,
            f"group AS {quoted(roles.target)}",
            *unpack_array_sql("x", features),
        )

    def balanced(self, frame: DataFrame, roles: Roles) -> DataFrame:
        """Union the original and generated rows, flagged by ``synthetic``. Originals use their id as ``sample_id``."""
        original = frame.selectExpr(
            "false AS synthetic",
            f"bigint({quoted(roles.id)}) AS sample_id",
            "bigint(NULL) AS source_id",
            "bigint(NULL) AS neighbour_id",
            "double(NULL) AS gap",
            quoted(roles.target),
            *(
                f"double({quoted(name)}) AS {quoted(name)}"
                for name in roles.features(frame)
            ),
        )
        return original.union(
            self.synthetic_rows(frame, roles).selectExpr("true AS synthetic", "*")
        )

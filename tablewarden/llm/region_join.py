"""Recursive Voronoi similarity join for regions that are too large, or too numerous, for one task.

A *member* is a row of ``region``, ``doc_id``, ``label``, ``weight`` and ``shingles``. Members of a region that
have the same label are already known to be connected, and need not be compared.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm import voronoi
from tablewarden.llm.runtime import (
    map_tuples,
    materialize_and_free_shuffle,
    compute_partition_count,
)
from tablewarden.operators.combine import lookup_join, union_all
from tablewarden.operators.graphs import connected_components
from tablewarden.workspace import drop_scratch_tables

# A member's weight is its shingle count plus this overhead, which also bounds regions of very short documents.
MEMBER_WEIGHT = 32
TASK_WEIGHT = 2_000_000
ASSIGNMENT_BATCH_SIZE = 256
TILES_PER_CORE = 2

_CELL_SCHEMA = "region long, doc_id long, label long, weight long, shingles binary, before long, cell int"


class RegionJoin:
    """A single run of the similarity join. No task loads a region whose weight is much above ``limit``.

    If ``transitive``, it finds only enough links to preserve the connected components; otherwise it finds all links.
    ``scratch`` lists the scratch tables that the results depend on. The caller is responsible for dropping them.
    """

    def __init__(self, threshold: Fraction, limit: int, *, transitive: bool):
        self.threshold = threshold
        self.limit = limit
        self.transitive = transitive
        self.scratch: list[DataFrame] = []

    def links(self, shingle_sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the links (``doc_id``, ``label``) of regions that fit in a task, and of oversized regions if any.

        ``shingle_sets`` has ``region``, ``doc_id``, ``n_shingles`` and ``shingles``. If ``transitive``, the links in
        the first result already point directly to the lowest id of each component.
        """
        members = shingle_sets.withColumns(
            {"label": F.col("doc_id"), "weight": F.col("n_shingles") + MEMBER_WEIGHT}
        )
        regions = self._kept(
            members.groupBy("region").agg(F.sum("weight").alias("total"))
        )
        fits_in_task = F.col("total") <= self.limit
        small_weight, large_weight = regions.agg(
            _total_if(fits_in_task), _total_if(~fits_in_task)
        ).first()
        return (
            self._joined_in_tasks(
                _filter_to_regions(members, regions.where(fits_in_task)), small_weight
            ),
            (
                self._links_of_large(
                    _filter_to_regions(members, regions.where(~fits_in_task)),
                    large_weight,
                )
                if large_weight
                else None
            ),
        )

    def _links_of_large(self, members: DataFrame, remaining_weight: int) -> DataFrame:
        """Find links in oversized regions, splitting level by level until each fits in a task or stops shrinking."""
        links, previous_tables = [], ()
        fits_in_task = F.col("total") <= self.limit
        shrank = F.col("shrank")
        conditions = (fits_in_task, ~fits_in_task & ~shrank, ~fits_in_task & shrank)
        while remaining_weight:
            cells = materialize_and_free_shuffle(self._split(members, remaining_weight))
            drop_scratch_tables(*previous_tables)
            regions = materialize_and_free_shuffle(_find_unresolved_cells(cells))
            small_members, dense_members, members = (
                _filter_to_regions(cells, regions.where(condition))
                for condition in conditions
            )
            small_weight, dense_weight, remaining_weight = regions.agg(
                *map(_total_if, conditions)
            ).first()
            level_links = [
                cells.select("doc_id", "label"),
                self._joined_in_tasks(small_members, small_weight),
            ]
            if dense_weight and self.transitive:
                dense_members = self._merged_within_lanes(dense_members, dense_weight)
                level_links.append(dense_members.select("doc_id", "label"))
            if dense_weight:
                level_links += self._joined_in_sweeps(
                    self._tiled(dense_members), dense_weight
                )
            links.append(
                self._kept(
                    union_all(level_links).where(F.col("doc_id") != F.col("label"))
                )
            )
            previous_tables = (cells, regions)
        drop_scratch_tables(*previous_tables)
        return union_all(links)

    def _split(self, members: DataFrame, total_weight: int) -> DataFrame:
        """Salt each region into buckets (``lane``), replicate its pivots to each, and assign members to cells."""
        num_buckets = F.ceil(F.col("total") / self.limit)
        sample_hash = F.xxhash64("region", "doc_id")
        pivot_groups = members.groupBy(
            "region", "total", F.pmod(sample_hash, F.lit(voronoi.PIVOTS))
        )
        pivots = pivot_groups.agg(
            F.min_by(
                F.struct("doc_id", "label", "weight", "shingles"), sample_hash
            ).alias("pivot")
        )
        pivots = pivots.select(
            "region",
            "total",
            "pivot.*",
            F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lane"),
        )
        salted_members = members.withColumns(
            {
                "lane": F.pmod(F.xxhash64("doc_id"), num_buckets),
                "is_member": F.lit(True),
            }
        )
        sorted_df = (
            salted_members.unionByName(pivots.withColumn("is_member", F.lit(False)))
            .repartition(
                compute_partition_count(
                    members.sparkSession, total_weight, TASK_WEIGHT
                ),
                "region",
                "lane",
            )
            .sortWithinPartitions("region", "lane", "is_member", "doc_id")
            .select(
                "region",
                "total",
                "lane",
                "is_member",
                "doc_id",
                "label",
                "weight",
                "shingles",
            )
        )
        assignments = map_tuples(
            sorted_df,
            partial(
                _assign_to_cells, threshold=self.threshold, transitive=self.transitive
            ),
            _CELL_SCHEMA,
        )
        return assignments.withColumns(
            {"parent": F.col("region"), "region": F.xxhash64("region", "cell")}
        )

    def _merged_within_lanes(self, members: DataFrame, total_weight: int) -> DataFrame:
        """Relabel dense regions using the links found within hash buckets.

        This runs in linear time and leaves few members outside the largest component.
        """
        bucket = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("total") / self.limit))
        links = self._joined_in_tasks(
            members.withColumn("region", F.xxhash64("region", bucket)), total_weight
        )
        components = connected_components(
            links.union(members.select("doc_id", "label")).toDF("a", "b")
        )
        self.scratch.append(components)
        return lookup_join(members, components, {"doc_id": "node"}).withColumn(
            "label", F.col("component")
        )

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Bucket the regions that pivots cannot split, and create one region (a tile) per pair of buckets.

        The region's largest known component (``core``) is paired only with the other members, never with itself.
        """
        component_weights = members.groupBy("region", "label").agg(
            F.sum("weight").alias("weight")
        )
        largest_components = component_weights.groupBy("region").agg(
            F.max(F.struct("weight", "label")).alias("core")
        )
        num_other_buckets = F.ceil(
            (F.col("total") - F.col("core.weight")) * 2 / self.limit
        )
        num_core_buckets = F.ceil(F.col("core.weight") * 2 / self.limit)
        in_core = F.col("label") == F.col("core.label")
        doc_hash = F.xxhash64("doc_id")
        bucket = F.when(
            in_core, num_other_buckets + F.pmod(doc_hash, num_core_buckets)
        ).otherwise(F.pmod(doc_hash, num_other_buckets))
        partner_buckets = F.sequence(
            F.lit(0),
            num_other_buckets + F.when(in_core, 0).otherwise(num_core_buckets) - 1,
        )
        unresolved_members = lookup_join(
            members, largest_components, ["region"], "inner"
        ).where(num_other_buckets > 0)
        paired_members = unresolved_members.withColumn(
            "partner", F.explode(partner_buckets)
        )
        return paired_members.withColumn(
            "region",
            F.xxhash64(
                "region", F.least(bucket, "partner"), F.greatest(bucket, "partner")
            ),
        )

    def _joined_in_sweeps(
        self, tiles: DataFrame, untiled_weight: int
    ) -> list[DataFrame]:
        """Join tiles in multiple passes.

        Tiles grow quadratically with region size, so each pass shuffles only about one copy of the members.
        """
        tiled_weight = tiles.agg(F.sum("weight")).first()[0] or 0
        parallelism = tiles.sparkSession.sparkContext.defaultParallelism
        num_passes = math.ceil(
            tiled_weight
            / max(untiled_weight, TILES_PER_CORE * parallelism * self.limit)
        )
        tile_batches = (
            tiles.where(F.pmod("region", F.lit(num_passes)) == pass_index)
            for pass_index in range(num_passes)
        )
        return [
            self._kept(self._joined_in_tasks(batch, tiled_weight // num_passes))
            for batch in tile_batches
        ]

    def _joined_in_tasks(
        self, members: DataFrame, total_weight: int | None
    ) -> DataFrame:
        num_partitions = compute_partition_count(
            members.sparkSession, total_weight, TASK_WEIGHT
        )
        partitioned_df = members.select(
            "region", "doc_id", "label", "shingles"
        ).repartition(num_partitions, "region")
        partitioned_df = partitioned_df.sortWithinPartitions("region", "doc_id")
        join_partition = partial(
            _join_regions, threshold=self.threshold, transitive=self.transitive
        )
        return map_tuples(partitioned_df, join_partition, "doc_id long, label long")

    def _kept(self, rows: DataFrame) -> DataFrame:
        self.scratch.append(materialize_and_free_shuffle(rows))
        return self.scratch[-1]


def _total_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("total")))


def _filter_to_regions(members: DataFrame, regions: DataFrame) -> DataFrame:
    members = members.select("region", "doc_id", "label", "weight", "shingles")
    return lookup_join(members, regions.select("region", "total"), ["region"], "inner")


def _find_unresolved_cells(cells: DataFrame) -> DataFrame:
    """Return the cells with more than one known component, flagging whether their split made enough progress."""
    regions = cells.groupBy("parent", "before", "region").agg(
        F.sum("weight").alias("total"), (F.min("label") != F.max("label")).alias("open")
    )
    replication_factor = F.sum("total").over(Window.partitionBy("parent")) / F.col(
        "before"
    )
    shrank = (
        F.col("total") / F.col("before") * replication_factor
        <= voronoi.SPLIT_PROGRESS_RATIO
    )
    return regions.select("region", "total", "open", shrank.alias("shrank")).where(
        "open"
    )


def _assign_to_cells(
    rows: Iterator[tuple], threshold: Fraction, transitive: bool
) -> Iterator[tuple]:
    """Yield each member once per cell it belongs to. If ``transitive``, a member linked to a pivot takes its label."""
    pivots: list[tuple] = []
    for (region, region_weight, _, is_member), group in groupby(
        rows, itemgetter(0, 1, 2, 3)
    ):
        group = (row[4:] for row in group)
        if not is_member:
            pivots = list(group)
            continue
        num_pivots = len(pivots)
        for members in batched(group, ASSIGNMENT_BATCH_SIZE):
            shingle_sets = voronoi.Sets.of(
                [shingles for *_, shingles in (*pivots, *members)]
            )
            distances, is_linked = map(
                np.array,
                zip(
                    *(
                        shingle_sets.compare(pivot, threshold)
                        for pivot in range(num_pivots)
                    )
                ),
            )
            pivot_labels = np.array([doc_id for doc_id, *_ in pivots])
            for neighbors in is_linked[:, :num_pivots]:
                voronoi.merge_components(pivot_labels, neighbors)
            membership = voronoi.compute_cell_membership(
                distances[
                    voronoi.select_separated_pivots(
                        distances[:, :num_pivots], threshold
                    ),
                    num_pivots:,
                ],
                threshold,
            )
            for (doc_id, label, weight, shingles), link_mask, cell_mask in zip(
                members, is_linked[:, num_pivots:].T, membership.T
            ):
                label = (
                    int(pivot_labels[link_mask].min())
                    if transitive and link_mask.any()
                    else label
                )
                for cell in np.flatnonzero(cell_mask).tolist():
                    yield region, doc_id, label, weight, shingles, region_weight, cell


def _join_regions(
    rows: Iterator[tuple], threshold: Fraction, transitive: bool
) -> Iterator[tuple]:
    """Yield each region's links or, if ``transitive``, link each member to the lowest label in its local component."""
    for _, group in groupby(rows, itemgetter(0)):
        members = {doc_id: (label, shingles) for _, doc_id, label, shingles in group}
        if len(members) < 2:
            continue
        doc_ids, (initial_labels, packed_shingles) = list(members), zip(
            *members.values()
        )
        labels = np.array(initial_labels)
        for index, neighbors in voronoi.find_region_links(
            voronoi.Sets.of(packed_shingles), labels, threshold
        ):
            if transitive:
                voronoi.merge_components(labels, neighbors)
            else:
                yield from (
                    (doc_ids[index], doc_ids[neighbor])
                    for neighbor in neighbors
                    if neighbor != index
                )
        yield from (
            link for link in zip(doc_ids, labels.tolist()) if link[0] != link[1]
        )

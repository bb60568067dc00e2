"""PageRank over the co-star graph, without enumerating the pairs in large casts.

Small casts are expanded into ordinary edges. For large casts, stars who appear in exactly the same
ones form a *star group* (the `circle` column). Each group propagates the sum of its stars' values,
and groups that share a film are linked. A cast of a million stars thus needs a million rows, not a trillion.

Large casts are bucketed into size classes and processed largest first, so that many medium casts can't
fragment a huge one into single-star groups. Two stars count as neighbours once, in the first class they share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.runtime import broadcast_if_small, materialise, shuffle_partitions

DAMPING = 0.85
ITERATIONS = 20
SMALL_CAST_THRESHOLD = 256
COSTARS_PER_PART = 8192
CIRCLES_PER_PART = 512

# Ratio between the cast size limits of consecutive size classes.
CLASS_RATIO = 16

_ITERATIONS_PER_CHECKPOINT = 5


def _exclude_linked_pairs(
    pairs: DataFrame, layers: Sequence[_StarGroupLayer]
) -> DataFrame:
    """Drop the (star_id, costar_id) pairs that are already neighbours in any of `layers`."""
    for layer in layers:
        pairs = materialise(pairs)
        linked_pairs = (
            pairs.select("star_id", "costar_id")
            .join(layer.members, "star_id")
            .join(layer.members.toDF("costar_id", "linked_circle"), "costar_id")
            .join(layer.links, ["circle", "linked_circle"], "left_semi")
        )
        pairs = pairs.join(linked_pairs, ["star_id", "costar_id"], "left_anti")
    return pairs


def _pair_star_groups(casts: DataFrame) -> DataFrame:
    """Pair star groups that share a film. The self-join is tiled so that one task doesn't expand a whole large film."""
    casts = materialise(casts)
    part_counts = casts.groupBy("films_id").agg(
        F.ceil(F.count("*") / CIRCLES_PER_PART).alias("parts")
    )
    left = (
        casts.join(
            broadcast_if_small(part_counts.filter("parts > 1")), "films_id", "left"
        )
        .fillna(1, ["parts"])
        .withColumn("own", F.pmod(F.xxhash64("circle"), F.col("parts")))
        .selectExpr(
            "films_id",
            "circle",
            "star_id",
            "own",
            "explode(sequence(0, parts - 1)) AS other",
        )
    )
    right = left.toDF("films_id", "linked_circle", "costar_id", "other", "own")
    # Each tile has a small input but a large join output, so AQE must not coalesce these partitions.
    tile_key = ["films_id", "own", "other"]
    return (
        left.repartition(shuffle_partitions(casts.sparkSession), *tile_key)
        .join(right, tile_key)
        .drop(*tile_key)
        .distinct()
    )


class _StarGroupLayer:
    """Group-level edges for one size class of large casts, excluding those already in `larger_layers`."""

    def __init__(
        self,
        credits: DataFrame,
        size_class: int,
        larger_layers: Sequence[_StarGroupLayer],
    ) -> None:
        by_star = credits.filter(F.col("size_class") >= size_class).groupBy("star_id")
        group_hash = F.unhex(
            F.sha2(F.sort_array(F.collect_list("films_id")).cast("string"), 256)
        )
        star_groups = by_star.agg(
            group_hash.alias("circle"), F.min("size_class").alias("smallest")
        )
        self.members = materialise(
            star_groups.filter(F.col("smallest") == size_class).drop("smallest")
        )

        # Stars in a group also share the same films in all larger classes, so any one can represent the group there.
        casts = (
            credits.filter(F.col("size_class") == size_class)
            .join(self.members, "star_id")
            .groupBy("films_id", "circle")
            .agg(F.min("star_id").alias("star_id"))
        )
        self.links = broadcast_if_small(
            _exclude_linked_pairs(_pair_star_groups(casts), larger_layers).select(
                "circle", "linked_circle"
            )
        )

    def pass_on(self, values: DataFrame) -> DataFrame:
        member_values = self.members.join(values, "star_id")
        group_totals = member_values.groupBy(
            F.col("circle").alias("linked_circle")
        ).agg(F.sum("value").alias("total"), F.count("*").alias("stars"))
        neighbour_totals = (
            group_totals.join(self.links, "linked_circle")
            .selectExpr(
                "circle", "total", "stars", "int(circle = linked_circle) AS itself"
            )
            .groupBy("circle")
            .agg(*(F.sum(name).alias(name) for name in ("total", "stars", "itself")))
        )
        messages = member_values.join(broadcast_if_small(neighbour_totals), "circle")
        return messages.selectExpr(
            "star_id", "total - itself * value AS total", "stars - itself AS costars"
        )


class _AdjacencyLayer:
    """Edges from small casts, stored as an adjacency list per star. Lists of high-degree stars are split into parts."""

    def __init__(
        self, credits: DataFrame, larger_layers: Sequence[_StarGroupLayer]
    ) -> None:
        pairs = (
            credits.groupBy("films_id")
            .agg(F.collect_list("star_id").alias("cast"))
            .select("cast", F.explode("cast").alias("star_id"))
            .select(
                "star_id",
                F.explode(F.array_remove("cast", F.col("star_id"))).alias("costar_id"),
            )
            .distinct()
        )
        edges = materialise(_exclude_linked_pairs(pairs, larger_layers))
        part_counts = edges.groupBy("star_id").agg(
            F.ceil(F.count("*") / COSTARS_PER_PART).alias("parts")
        )
        high_degree_stars = broadcast_if_small(part_counts.filter("parts > 1"))
        part = F.pmod(F.xxhash64("costar_id"), F.coalesce("parts", F.lit(1)))
        grouped_edges = edges.join(high_degree_stars, "star_id", "left").groupBy(
            "star_id", part.alias("part")
        )
        self.members = materialise(
            grouped_edges.agg(F.collect_list("costar_id").alias("costar_ids"))
        )
        self._busy = None if high_degree_stars.isEmpty() else high_degree_stars

    def pass_on(self, values: DataFrame) -> DataFrame:
        # Without high-degree stars, the join reuses the previous iteration's partitioning by star_id.
        join_key = ["star_id"]
        if self._busy is not None:
            exploded_parts = F.expr("explode(sequence(0, coalesce(parts, 1) - 1))")
            values = values.join(self._busy, join_key, "left").withColumn(
                "part", exploded_parts
            )
            join_key = [*join_key, "part"]
        messages = self.members.join(values.hint("merge"), join_key)
        return messages.selectExpr(
            "explode(costar_ids) AS star_id", "value AS total", "1L AS costars"
        )


class CostarGraph:
    """Undirected graph linking stars who share a film, built from distinct (films_id, star_id) rows."""

    def __init__(
        self, credits: DataFrame, small_cast_threshold: int = SMALL_CAST_THRESHOLD
    ) -> None:
        credits = materialise(credits)
        cast_sizes = (
            credits.groupBy("films_id")
            .count()
            .filter(F.col("count") > small_cast_threshold)
        )
        size_class = F.floor(
            F.log(float(CLASS_RATIO), F.col("count") / small_cast_threshold)
        )
        large_casts = broadcast_if_small(
            cast_sizes.select("films_id", size_class.alias("size_class"))
        )

        self.circles: list[_StarGroupLayer] = []
        for (class_id,) in sorted(
            large_casts.select("size_class").distinct().collect(), reverse=True
        ):
            self.circles.append(
                _StarGroupLayer(
                    credits.join(large_casts, "films_id"), class_id, self.circles
                )
            )
        self._layers = [
            _AdjacencyLayer(
                credits.join(large_casts, "films_id", "left_anti"), self.circles
            ),
            *self.circles,
        ]

    def stars(self) -> DataFrame:
        """Return the `star_id` of every star with at least one neighbour."""
        return reduce(
            DataFrame.union, (layer.members.select("star_id") for layer in self._layers)
        ).distinct()

    def sum_over_neighbours(self, values: DataFrame) -> DataFrame:
        """Given (star_id, value) for all stars, return each star's neighbour sum (`total`) and degree (`costars`)."""
        messages = reduce(
            DataFrame.union, (layer.pass_on(values) for layer in self._layers)
        )
        return messages.groupBy("star_id").agg(
            F.sum("total").alias("total"), F.sum("costars").alias("costars")
        )

    def page_rank(
        self, iterations: int = ITERATIONS, damping: float = DAMPING
    ) -> DataFrame:
        """Return (star_id, costars, centrality) after exactly `iterations` PageRank steps from uniform ranks."""
        degrees = materialise(
            self.sum_over_neighbours(self.stars().withColumn("value", F.lit(0.0)))
        )
        initial_rank = 1 / max(degrees.count(), 1)
        contribution = (F.col("centrality") / F.col("costars")).alias("value")
        centrality = ((1 - damping) * initial_rank + damping * F.col("total")).alias(
            "centrality"
        )
        # With star groups, each iteration reads the previous one several times, so truncate the lineage after each.
        checkpoint_interval = 1 if self.circles else _ITERATIONS_PER_CHECKPOINT

        ranks = degrees.select(
            "star_id", "costars", F.lit(initial_rank).alias("centrality")
        )
        for iteration in range(iterations):
            if iteration and iteration % checkpoint_interval == 0:
                ranks = materialise(ranks)
            ranks = self.sum_over_neighbours(
                ranks.select("star_id", contribution)
            ).select("star_id", "costars", centrality)
        return ranks

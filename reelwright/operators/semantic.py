"""Semantic plot search: exact with a full scan, or approximate with an inverted-file (IVF) index."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators import clustering
from reelwright.operators.blocks import matrix_to_list_array, to_matrix, normalize_rows
from reelwright.operators.encoders import Encoder, load_encoder
from reelwright.operators.matching import find_top_k_matches
from reelwright.operators.search import PLOT_FIELD, explode_conditions
from reelwright.runtime import materialise, scratch_table
from reelwright.sources.store import StoredSet

DESCRIPTION_KEY = ["search_id", "pos"]

# Each task clusters one shard of a region, so this bounds task memory regardless of region size.
SHARD_ROWS = 8192

# Lower bound on the default probe count, which is otherwise the average number of cells per region.
MIN_PROBES = 20

_CELL_TRAINING_BITS = 12
_CELL_KMEANS_ITERATIONS = 4
_UNSETTLED_REGIONS = 0.25
_CLUSTERED_SCHEMA = (
    "bucket bigint, id bigint, embedding array<float>, region int, centre array<float>"
)


def embed_plot_descriptions(searches: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the plot conditions of each search, dropping those with a zero embedding."""
    descriptions = (
        explode_conditions(searches)
        .filter(F.col("field") == PLOT_FIELD)
        .select(*DESCRIPTION_KEY, "text")
    )
    return encoder.encode(descriptions, "text").filter("embedding_norm > 0")


def find_nearest_plots(descriptions: DataFrame, plots: DataFrame, k: int) -> DataFrame:
    """Return (search_id, pos, rank, id, score) for the top `k` embedded plots per description by cosine similarity."""
    matches = find_top_k_matches(
        descriptions, DESCRIPTION_KEY, plots, k, queries_are_items=True
    )
    return matches.select(*DESCRIPTION_KEY, "rank", "id", "score")


def _cluster_into_cells(shard: pa.Table) -> pa.Table:
    """Cluster a shard's N plots into about sqrt(N) cells and sort by cell. Only a cell's first row holds its centroid."""
    shard = shard.sort_by("id")
    points = normalize_rows(to_matrix(shard["embedding"].combine_chunks()))
    cell_ids, centroids = clustering.cluster_block(
        points, math.isqrt(len(points)), _CELL_KMEANS_ITERATIONS
    )
    shard = shard.take(np.argsort(cell_ids, kind="stable"))
    cell_ids = np.sort(cell_ids)
    buckets = shard["shard"].to_numpy() << _CELL_TRAINING_BITS | cell_ids
    centroid_indices = pa.array(cell_ids, mask=np.diff(cell_ids, prepend=-1) == 0)
    bucketed = shard.select(["id", "embedding", "region"]).add_column(
        0, "bucket", [buckets]
    )
    return bucketed.append_column(
        "centre",
        matrix_to_list_array(centroids.astype(np.float32)).take(centroid_indices),
    )


@dataclass(frozen=True)
class PlotIndex:
    """Two-level IVF index of plot embeddings. A search reads the cell centroids of a few regions, then a few cells.

    Only the `regions` centroids, about the cube root of the film count, are sent to tasks. `cells` stays distributed.
    """

    encoder: Encoder
    regions: np.ndarray
    cells: DataFrame
    plots: DataFrame
    probes: int

    @classmethod
    def fit(cls, films: DataFrame, encoder: Encoder) -> PlotIndex:
        """Cluster all films of (id, plot_summary) into regions, and all regions side by side into cells."""
        points = materialise(
            encoder.encode(films, PLOT_FIELD).select(
                "id", F.col("embedding").cast("array<float>")
            )
        )
        num_points = points.count()
        regions = clustering.fit_clusters(
            points, round(num_points ** (1 / 3)), encoder.dimension, _UNSETTLED_REGIONS
        ).means
        assigned = clustering.with_nearest_centres(points, regions, 1).withColumn(
            "region", F.get("centres", 0)
        )
        shard_counts = F.broadcast(
            assigned.groupBy("region").agg(
                F.ceil(F.count("*") / SHARD_ROWS).alias("shards")
            )
        )
        shard_id = F.shiftleft(F.col("region").cast("long"), 32) + F.pmod(
            F.hash("id"), "shards"
        )
        shards = (
            assigned.join(shard_counts, "region")
            .select(shard_id.alias("shard"), "id", "embedding", "region")
            .groupBy("shard")
        )
        clustered = scratch_table(
            shards.applyInArrow(_cluster_into_cells, _CLUSTERED_SCHEMA)
        )

        cells = (
            clustered.dropna(subset="centre")
            .select("region", "bucket", "centre")
            .toDF("bucket", "id", "embedding")
        )
        probes = max(MIN_PROBES, cells.count() // len(regions))
        return cls(
            encoder,
            regions,
            cells,
            clustered.select("bucket", "id", "embedding"),
            probes,
        )

    @classmethod
    def load(cls, stored: StoredSet, encoder: Encoder | None = None) -> PlotIndex:
        """Load the current version of the index from `stored`. `encoder` is only required for a custom encoder."""
        version = stored.current()
        regions = clustering.centres_to_matrix(version.read("regions"))
        probes = version.properties["probes"]
        return cls(
            load_encoder(version, encoder),
            regions,
            version.read("cells"),
            version.read("plots"),
            probes,
        )

    def save(self, target: StoredSet) -> None:
        """Replace the index at `target`. Each cell's rows are contiguous, so scans can skip the other cells."""
        encoder_settings, encoder_tables = self.encoder.stored_form()
        regions = clustering.centres_to_dataframe(self.plots.sparkSession, self.regions)
        with target.replacing() as version:
            version.write(
                {
                    "regions": regions,
                    "cells": self.cells,
                    "plots": self.plots,
                    **encoder_tables,
                }
            )
            version.properties.update(encoder=encoder_settings, probes=self.probes)

    def route(self, searches: DataFrame, probes: int | None = None) -> DataFrame:
        """Embed each plot description and add `buckets`, the `probes` nearest cells within its nearest regions."""
        descriptions = embed_plot_descriptions(searches, self.encoder)
        with_regions = materialise(
            clustering.with_nearest_centres(
                descriptions, self.regions, math.isqrt(len(self.regions)) + 2
            )
        )
        cells = find_top_k_matches(
            with_regions.withColumnRenamed("centres", "buckets"),
            DESCRIPTION_KEY,
            self.cells,
            probes or self.probes,
        )
        return with_regions.join(
            cells.groupBy(DESCRIPTION_KEY).agg(F.collect_list("id").alias("buckets")),
            DESCRIPTION_KEY,
        )

    def search(
        self, searches: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Run `find_nearest_plots` on only the cells selected by `route`."""
        return find_nearest_plots(
            self.route(searches, max(k, probes or self.probes)), self.plots, k
        )

"""Jobs based on plot embeddings. Each accepts an `encoder`; the default uses the lexicon's word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.lists import split_list
from reelwright.operators.clustering import (
    assign_clusters,
    centres_to_dataframe,
    fit_clusters,
)
from reelwright.operators.encoders import EMBEDDING_SIZE, Encoder, TransformerEncoder
from reelwright.operators.search import PLOT_FIELD
from reelwright.operators.semantic import (
    PlotIndex,
    find_nearest_plots,
    embed_plot_descriptions,
)
from reelwright.operators.tagging import LabelModel
from reelwright.plans.inputs import read_cleaned_plots, load_lexicon_encoder
from reelwright.runtime import materialise, resolve_output_dir
from reelwright.sources.store import StoredSet, StoredTable
from reelwright.sources.tables import read_table

__all__ = [
    "embed_plots",
    "embed_plots_pretrained",
    "semantic_plot_search",
    "build_plot_index",
    "approx_semantic_search",
    "plot_clusters",
    "suggest_genres",
]


def embed_plots(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Compute a plot embedding for every film in the normalised catalogue."""
    plots = read_table(spark, data_dir, "films", spread=True).select(
        "films_id", PLOT_FIELD
    )
    embeddings = (encoder or load_lexicon_encoder(spark, data_dir)).encode(
        plots, PLOT_FIELD
    )
    return embeddings.withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    ).drop("embedding_norm")


def embed_plots_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str, dimension: int = EMBEDDING_SIZE
) -> DataFrame:
    """Embed every plot with the pretrained sentence transformer in `model_dir`, in batches of 32."""
    return embed_plots(spark, data_dir, TransformerEncoder(model_dir, dimension))


def semantic_plot_search(
    spark: SparkSession, data_dir: str, k: int = 5, encoder: Encoder | None = None
) -> DataFrame:
    """Find the `k` films with the highest cosine similarity to each saved plot query."""
    encoder = encoder or load_lexicon_encoder(spark, data_dir)
    query_embeddings = embed_plot_descriptions(
        read_table(spark, data_dir, "searches"), encoder
    )
    plot_embeddings = encoder.encode(read_cleaned_plots(spark, data_dir), PLOT_FIELD)
    return find_nearest_plots(query_embeddings, plot_embeddings, k).withColumnRenamed(
        "id", "movie_id"
    )


def load_or_build_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    encoder: Encoder | None = None,
    rebuild: bool = False,
) -> PlotIndex:
    """Load the plot index from `out_dir`, building it first if it is missing or `rebuild` is set."""
    index_tables = StoredSet(spark, f"{resolve_output_dir(spark, out_dir)}/plot_index")
    if rebuild or not index_tables.exists():
        encoder = encoder or load_lexicon_encoder(spark, data_dir)
        PlotIndex.fit(read_cleaned_plots(spark, data_dir), encoder).save(index_tables)
    return PlotIndex.load(index_tables, encoder)


def build_plot_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write the plot embedding index, replacing any existing one, and return the film count per cell."""
    plots = load_or_build_index(spark, data_dir, out_dir, encoder, rebuild=True).plots
    return plots.groupBy("bucket").count().toDF("cell", "film_count")


def approx_semantic_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    probes: int | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run the saved plot queries against the stored index, scanning only the `probes` nearest cells per query."""
    index = load_or_build_index(spark, data_dir, out_dir, encoder)
    return index.search(
        read_table(spark, data_dir, "searches"), k, probes
    ).withColumnRenamed("id", "movie_id")


def plot_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    themes: int = 24,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Group films into `themes` clusters by plot embedding, and write the cluster centroids."""
    encoder = encoder or load_lexicon_encoder(spark, data_dir)
    embeddings = materialise(
        encoder.encode(read_cleaned_plots(spark, data_dir), PLOT_FIELD).filter(
            "embedding_norm > 0"
        )
    )
    clustering = fit_clusters(embeddings, themes, encoder.dimension)
    StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/plot_centres").replace(
        centres_to_dataframe(spark, clustering.means)
    )
    return assign_clusters(embeddings, clustering).withColumnRenamed("id", "movie_id")


def suggest_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: int = 2023,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Train a genre classifier on the plots of older films, save it, and predict a genre for the rest.

    This allows films without genres to be kept instead of dropped during cleaning. Newer films
    that have genres are flagged `labelled` and serve as a holdout set for measuring accuracy.
    """
    encoder = encoder or load_lexicon_encoder(spark, data_dir)
    films = (
        read_table(spark, data_dir, "movies", spread=True)
        .filter(F.col(PLOT_FIELD) != "")
        .withColumn(
            "labels", F.array_distinct(F.array_remove(split_list(F.col("genres")), ""))
        )
        .withColumn("labelled", F.size("labels") > 0)
    )
    is_training_row = F.coalesce(
        F.col("labelled") & (F.col("year") < train_before), F.lit(False)
    )
    fitted_model = LabelModel.fit(films.filter(is_training_row), PLOT_FIELD, encoder)
    model = LabelModel(
        StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/genre_model").replace(
            fitted_model.table
        )
    )
    predictions = model.predict(
        films.filter(~is_training_row).select("movie_id", "labelled", PLOT_FIELD),
        PLOT_FIELD,
        encoder,
    )
    return predictions.withColumnRenamed("label", "suggested_genre")

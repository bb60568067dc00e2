"""Check that each job with a reference SQL query returns the same rows as that query does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwright.plans import (
    backups,
    backups_sql,
    cleaning,
    cleaning_sql,
    clouds,
    clouds_sql,
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    lexical_sql,
    modelling,
    modelling_sql,
    plots,
    plots_sql,
    refresh,
    refresh_sql,
    reports,
    reports_sql,
)
from reelwright.streaming import backfills, backfills_sql
from tests.helpers import assert_same_rows, collect_dicts, run_sql

REFERENCE_SQL = {
    ingest.crawl_scope_filter: ingest_sql.RECORDS_IN_SCOPE,
    ingest.conform_records: ingest_sql.CONFORMED_RECORDS,
    ingest.validate_records: ingest_sql.RECORD_VALIDATION_ERRORS,
    ingest.recover_vote_counts: ingest_sql.RECOVERED_VOTES,
    ingest.load_scraped_records: ingest_sql.STAGING_AFTER_LOAD,
    ingest.upsert_ratings_and_votes: ingest_sql.STAGING_AFTER_UPSERT,
    ingest.export_workbooks: ingest_sql.EXPORTED_FILMS,
    ingest.database_round_trip: ingest_sql.COMPLETE_MOVIES,
    cleaning.null_profile: cleaning_sql.NULL_COUNTS,
    cleaning.whitespace_audit: cleaning_sql.PADDED_MOVIES,
    cleaning.duplicate_key_report: cleaning_sql.DUPLICATE_KEYS,
    cleaning.title_collisions_ignore_case: cleaning_sql.TITLE_COLLISIONS,
    cleaning.orphan_report: cleaning_sql.ORPHANED_LINKS,
    cleaning.add_minutes_column: cleaning_sql.STRICT_AND_LENIENT_MINUTES,
    cleaning.cleaning_impact: cleaning_sql.CLEANING_COUNTS,
    cleaning.clean_movies: cleaning_sql.CLEANED_MOVIES,
    modelling.build_film_model: modelling_sql.MODEL_SIZES,
    modelling.scalar_dimensions: modelling_sql.SCALAR_MEMBERS,
    modelling.list_dimensions: modelling_sql.LIST_MEMBERS,
    modelling.extend_star_dimension: modelling_sql.EXTENDED_STARS,
    modelling.star_dimension_ignore_case: modelling_sql.STARS_IGNORING_CASE,
    modelling.genre_flags: modelling_sql.GENRE_FLAGS,
    modelling.denormalise_films: modelling_sql.DENORMALISED_FILMS,
    modelling.film_preview: modelling_sql.FIRST_FILMS,
    refresh.refresh_catalogue: refresh_sql.REFRESHED_CATALOGUE,
    backups.first_planned_backup: backups_sql.BACKED_UP_TABLES,
    backups.scheduled_backups: backups_sql.PLANNED_BACKUPS,
    dashboard.facet_options: dashboard_sql.FACET_OPTIONS,
    dashboard.facet_filter_films: dashboard_sql.SELECTED_FILMS,
    dashboard.star_year_filter: dashboard_sql.FILMS_BY_STARS,
    dashboard.key_metrics: dashboard_sql.KEY_METRICS,
    dashboard.yearly_trend: dashboard_sql.YEARLY_TREND,
    dashboard.top_mpaa: dashboard_sql.TOP_MPAA,
    dashboard.duration_by_mpaa: dashboard_sql.MINUTES_BY_MPAA,
    dashboard.duration_bands: dashboard_sql.DURATION_BUCKETS,
    dashboard.top_directors_by_votes: dashboard_sql.TOP_DIRECTORS,
    dashboard.top_titles_by_votes: dashboard_sql.TOP_TITLES,
    dashboard.top_stars: dashboard_sql.TOP_STARS,
    dashboard.top_genres: dashboard_sql.TOP_GENRES,
    dashboard.top_genres_by_rating: dashboard_sql.BEST_RATED_GENRES,
    dashboard.facet_summary_table: dashboard_sql.FACET_SUMMARY,
    reports.rating_histogram: reports_sql.RATING_HISTOGRAM,
    reports.duration_histogram: reports_sql.DURATION_HISTOGRAM,
    reports.genre_report: reports_sql.GENRE_METRICS,
    reports.star_popularity: reports_sql.STAR_POPULARITY,
    reports.star_centrality: reports_sql.COSTAR_PAGE_RANK,
    clouds.plot_word_frequencies: clouds_sql.PLOT_WORDS,
    clouds.plot_collocations: clouds_sql.PLOT_PHRASES,
    clouds.plot_word_cloud: clouds_sql.PLOT_CLOUD,
    clouds.plot_word_cloud_by_filter: clouds_sql.PLOT_CLOUDS,
    clouds.director_word_cloud: clouds_sql.DIRECTOR_CLOUDS,
    plots.semantic_plot_search: plots_sql.NEAREST_PLOTS,
    backfills.stream_ingest_records: backfills_sql.INGESTED_RECORDS,
    backfills.stream_new_titles: backfills_sql.NEW_TITLES,
    backfills.stream_yearly_trend: backfills_sql.TITLES_BY_YEAR,
    backfills.stream_daily_missing_values: backfills_sql.MISSING_VALUES_BY_DAY,
    backfills.stream_recommendations: lexical_sql.SAVED_SEARCH_RESULTS,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def catalogue(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(request, spark, catalogue):
    """Yield a future for each selected job. Jobs run concurrently because a single job leaves most cores idle."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda job=job: collect_dicts(job(spark, catalogue)))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(catalogue, running, job):
    assert_same_rows(running[job].result(), run_sql(catalogue, REFERENCE_SQL[job]))

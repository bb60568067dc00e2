"""Input table schemas and film field definitions."""

# The ten film fields and their data types in the staging table.
FILM_FIELDS = {
    "title": "string",
    "year": "int",
    "duration": "string",
    "mpaa": "string",
    "genres": "string",
    "rating": "decimal(3,1)",
    "director": "string",
    "stars": "string",
    "plot_summary": "string",
    "votes": "bigint",
}

TEXT_FIELDS = tuple(
    name for name, data_type in FILM_FIELDS.items() if data_type == "string"
)

TABLE_SCHEMAS = {
    "movies": "movie_id bigint, "
    + ", ".join(f"{name} {data_type}" for name, data_type in FILM_FIELDS.items()),
    "scraped_records": (
        "record_id bigint, scraped_at timestamp_ntz, title string, year string, duration string, mpaa string, "
        "genres string, rating double, director string, stars string, plot_summary string, votes string, "
        "title_type string, release_date date, languages array<string>"
    ),
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "workbooks": "workbook_id bigint, file_name string, content binary",
    "films": (
        "films_id bigint, title string, year int, duration string, rating double, plot_summary string, "
        "votes bigint, minutes string"
    ),
    "films_genres": "films_genres_id bigint, films_id bigint, genre_id bigint",
    "films_stars": "films_stars_id bigint, films_id bigint, star_id bigint",
    "genre_names": "genre_id bigint, genre string",
    "star_names": "star_id bigint, star string",
    "lexicon": "word string, is_stop boolean, vector array<float>",
    "searches": "search_id bigint, saved_at timestamp_ntz, conditions array<struct<field: string, text: string>>",
    "dashboard_filters": "filter_id bigint, years array<string>, mpaas array<string>, genres array<string>",
    "relevance_labels": "label_id bigint, search_id bigint, films_id bigint, grade int",
}

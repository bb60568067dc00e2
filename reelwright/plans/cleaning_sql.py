"""Reference SQL for the profiling and cleaning jobs."""

from reelwright.plans.shared_sql import CLEANED, FIELDS, cleaning_sql

NULL_COUNTS = "SELECT {} FROM movies".format(
    ", ".join(
        f"count(*) - count({name}) AS {name}_nulls" for name in FIELDS.split(", ")
    )
)

PADDED_MOVIES = """
SELECT * FROM movies
WHERE title <> trim(title, ' ') OR director <> trim(director, ' ') OR stars <> trim(stars, ' ')
    OR genres <> trim(genres, ' ') OR plot_summary <> trim(plot_summary, ' ')
"""

DUPLICATE_KEYS = """
SELECT key_name, key_value, count(*) AS row_count
FROM (
    SELECT 'scraped_records.record_id' AS key_name, record_id::VARCHAR AS key_value FROM scraped_records
    UNION ALL SELECT 'scraped_records.title', title FROM scraped_records
    UNION ALL SELECT 'movies.title', title FROM movies
    UNION ALL SELECT 'films.films_id', films_id::VARCHAR FROM films
    UNION ALL SELECT 'films.title', title FROM films
    UNION ALL SELECT 'star_names.star', star FROM star_names
    UNION ALL SELECT 'genre_names.genre', genre FROM genre_names
)
GROUP BY key_name, key_value
HAVING count(*) > 1
"""

TITLE_COLLISIONS = """
SELECT lower(rtrim(spelling, ' ')) AS title_key, first(spelling ORDER BY uses DESC, spelling) AS title,
    count(*) AS spellings, sum(uses)::BIGINT AS row_count
FROM (
    SELECT title AS spelling, count(*) AS uses
    FROM (SELECT title FROM movies UNION ALL SELECT title FROM scraped_records)
    GROUP BY title
)
GROUP BY title_key
HAVING spellings > 1
"""

ORPHANED_LINKS = """
FROM (
    SELECT 'films_genres.films_id' AS foreign_key, films_genres_id AS link_id, films_id AS missing_id
    FROM films_genres ANTI JOIN films USING (films_id)
    UNION ALL
    SELECT 'films_genres.genre_id', films_genres_id, genre_id FROM films_genres ANTI JOIN genre_names USING (genre_id)
    UNION ALL
    SELECT 'films_stars.films_id', films_stars_id, films_id FROM films_stars ANTI JOIN films USING (films_id)
    UNION ALL
    SELECT 'films_stars.star_id', films_stars_id, star_id FROM films_stars ANTI JOIN star_names USING (star_id)
)
WHERE missing_id IS NOT NULL
"""

STRICT_AND_LENIENT_MINUTES = rf"""
WITH filled AS (SELECT * REPLACE ('' AS title, '' AS genres, '' AS plot_summary, 0 AS votes) FROM movies),
timed AS ({cleaning_sql("filled")})
SELECT movie_id, m.duration, minutes,
    CASE WHEN regexp_full_match(m.duration, '\d{{1,4}}h|\d{{1,4}}m(in)?|\d{{1,4}}h ?\d{{1,4}}m(in)?')
        THEN 60 * coalesce(try_cast(regexp_extract(m.duration, '(\d+)h', 1) AS INT), 0)
            + coalesce(try_cast(regexp_extract(m.duration, '(\d+)m', 1) AS INT), 0)
    END AS minutes_lenient
FROM movies m JOIN timed USING (movie_id)
"""

CLEANING_COUNTS = f"""
WITH {CLEANED}
UNPIVOT (
    SELECT count(*) - count(m.title) AS dropped_without_title,
        count(*) - count(m.genres) AS dropped_without_genres,
        count(*) - count(m.plot_summary) AS dropped_without_plot_summary,
        count(*) - count(m.votes) AS dropped_without_votes,
        count(*) - count(c.title) AS dropped,
        count(c.title) AS kept,
        count(c.title) FILTER (c.duration IS DISTINCT FROM m.duration) AS filled_duration,
        count(c.title) FILTER (c.director IS DISTINCT FROM m.director) AS filled_director,
        count(c.title) FILTER (c.stars IS DISTINCT FROM m.stars) AS filled_stars,
        count(c.title) FILTER (c.mpaa IS DISTINCT FROM m.mpaa) AS relabelled_mpaa,
        count(c.title) - count(minutes) AS without_minutes
    FROM movies m LEFT JOIN cleaned c USING (movie_id)
) ON COLUMNS(*) INTO NAME rule VALUE film_count
"""

CLEANED_MOVIES = f"WITH {CLEANED} SELECT *, coalesce(minutes::VARCHAR, 'Unknown') AS minutes_text FROM cleaned"

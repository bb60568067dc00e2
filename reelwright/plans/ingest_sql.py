"""Reference SQL for the ingest jobs."""

from reelwright.plans.shared_sql import (
    CLEANED,
    FIELDS,
    FIRST_RECORDS,
    IS_COMPLETE,
    TYPED_RECORDS,
)

RECORDS_IN_SCOPE = """
SELECT DISTINCT record_id, title, release_date, rating
FROM scraped_records
WHERE title_type = 'feature' AND release_date BETWEEN DATE '2013-01-01' AND DATE '2024-10-05'
    AND rating BETWEEN 6.5 AND 10 AND NOT isnan(rating) AND list_contains(languages, 'en')
"""

CONFORMED_RECORDS = f"""
WITH {TYPED_RECORDS}
SELECT record_id, nullif(title, '') AS title, year, nullif(duration, '') AS duration, nullif(mpaa, '') AS mpaa,
    nullif(genres, '') AS genres, rating, nullif(director, '') AS director, nullif(stars, '') AS stars,
    nullif(plot_summary, '') AS plot_summary, votes
FROM typed
"""

RECORD_VALIDATION_ERRORS = f"""
WITH {TYPED_RECORDS}
SELECT DISTINCT record_id, column_name, problem
FROM scraped_records r JOIN typed t USING (record_id),
    LATERAL (VALUES
        ('title', 'too_long', length(r.title) > 255),
        ('genres', 'too_long', length(r.genres) > 255),
        ('stars', 'too_long', length(r.stars) > 255),
        ('director', 'too_long', length(r.director) > 100),
        ('duration', 'too_long', length(r.duration) > 10),
        ('mpaa', 'too_long', length(r.mpaa) > 10),
        ('year', 'not_a_number', trim(r.year, ' ') <> '' AND t.year IS NULL),
        ('votes', 'not_a_number', trim(r.votes, ' ') <> '' AND t.votes IS NULL),
        ('rating', 'not_a_number', isnan(r.rating)),
        ('rating', 'out_of_range', NOT isnan(r.rating) AND abs(r.rating) >= 99.95)
    ) checks(column_name, problem, fails)
WHERE fails
"""

RECOVERED_VOTES = r"""
FROM (
    SELECT DISTINCT record_id, title, votes AS votes_text,
        try_cast(
            floor(try_cast(translate(votes, '(), KM', '') AS DECIMAL(25, 6))
                * CASE WHEN contains(votes, 'K') THEN 1000 WHEN contains(votes, 'M') THEN 1000000 ELSE 1 END)
            AS BIGINT
        ) AS votes
    FROM scraped_records r
    WHERE regexp_full_match(r.votes, ' *\(?((\d+|\d{1,3}(,\d{3})+)[KM]?|\d+\.\d+[KM])\)? *')
        AND NOT regexp_full_match(r.votes, ' *\d+ *')
)
WHERE votes IS NOT NULL
"""

STAGING_AFTER_LOAD = f"""
WITH {FIRST_RECORDS}
SELECT movie_id, NULL::BIGINT AS record_id, {FIELDS} FROM movies
UNION ALL
SELECT NULL, record_id, {FIELDS} FROM unseen
"""

STAGING_AFTER_UPSERT = f"""
WITH {TYPED_RECORDS},
latest AS (
    FROM typed WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY scraped_at DESC, record_id DESC) = 1
)
SELECT movie_id, m.title, m.year, coalesce(r.rating, m.rating) AS rating, coalesce(r.votes, m.votes) AS votes,
    CASE
        WHEN coalesce(r.rating, m.rating) IS DISTINCT FROM m.rating THEN 'updated'
        WHEN coalesce(r.votes, m.votes) IS DISTINCT FROM m.votes THEN 'updated'
        ELSE 'kept'
    END AS action
FROM movies m LEFT JOIN latest r ON m.title = r.title
UNION ALL
SELECT NULL, title, year, rating, votes, 'inserted' FROM latest ANTI JOIN movies USING (title)
"""

COMPLETE_MOVIES = f"SELECT * FROM movies WHERE {IS_COMPLETE}"

_TRIMMED = r"regexp_replace(entry, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
_IS_INVALID_CELL = r"""regexp_matches(cell, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
    OR length(regexp_replace(cell, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 32767"""

EXPORTED_FILMS = f"""
WITH {CLEANED}
SELECT nullif(COLUMNS('^(title|duration|mpaa|director|plot_summary)$'), ''), year, votes, minutes,
    rating::DOUBLE AS rating,
    coalesce(list_sort(list_distinct([{_TRIMMED} FOR entry IN string_split(nullif(genres, ''), ',')])), []) AS genres,
    coalesce([{_TRIMMED} FOR entry IN string_split(nullif(stars, ''), ',')], []) AS stars
FROM cleaned
WHERE len([cell FOR cell IN [title, duration, mpaa, genres, director, stars, plot_summary] IF {_IS_INVALID_CELL}]) = 0
"""

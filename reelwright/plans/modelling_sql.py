"""SQL equivalents of the modelling jobs. Film and bridge ids are omitted because their order is not guaranteed."""

from reelwright.plans.shared_sql import (
    CLEANED,
    FIRST_RECORDS,
    DENORMALISED,
    FILMS_WITH_ARRAYS,
    cleaning_sql,
    entries,
)

_LINKS = f"""{CLEANED},
genre_links AS (SELECT movie_id, title, unnest({entries("genres")}) AS genre FROM cleaned),
star_links AS (SELECT movie_id, title, unnest({entries("stars")}) AS star FROM cleaned)"""

MODEL_SIZES = f"""
WITH {_LINKS}
SELECT table_name, size AS row_count, size AS distinct_ids, size AS max_id, 0::BIGINT AS orphans
FROM (
    SELECT 'films' AS table_name, count(*) AS size FROM cleaned
    UNION ALL SELECT 'mpaa', count(DISTINCT mpaa) FROM cleaned
    UNION ALL SELECT 'director', count(DISTINCT director) FROM cleaned
    UNION ALL SELECT 'genres', count(DISTINCT genre) FROM genre_links
    UNION ALL SELECT 'stars', count(DISTINCT star) FROM star_links
    UNION ALL SELECT 'films_genres', count(*) FROM genre_links
    UNION ALL SELECT 'films_stars', count(*) FROM star_links
)
"""

SCALAR_MEMBERS = f"""
WITH {CLEANED}
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY name) AS member_id
FROM (SELECT 'mpaa' AS dimension, mpaa AS name FROM cleaned UNION SELECT 'director', director FROM cleaned)
"""

LIST_MEMBERS = f"""
WITH {_LINKS}
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY name) AS member_id
FROM (SELECT 'genre' AS dimension, genre AS name FROM genre_links UNION SELECT 'star', star FROM star_links)
"""

FILM_FACTS = f"""
WITH {CLEANED}
SELECT movie_id, mpaa, director, title, year, duration, rating::DOUBLE AS rating, plot_summary, votes, minutes,
    dense_rank() OVER (ORDER BY mpaa) AS mpaa_id, dense_rank() OVER (ORDER BY director) AS director_id
FROM cleaned
"""

GENRE_LINKS = f"WITH {_LINKS} SELECT title, genre, dense_rank() OVER (ORDER BY genre) AS genre_id FROM genre_links"

STAR_LINKS = f"WITH {_LINKS} SELECT title, star, dense_rank() OVER (ORDER BY star) AS star_id FROM star_links"

EXTENDED_STARS = f"""
SELECT star, star_id AS old_star_id, star_id FROM star_names
UNION ALL
SELECT star, NULL, (SELECT coalesce(max(star_id), 0) FROM star_names) + row_number() OVER (ORDER BY star)
FROM (SELECT DISTINCT unnest({entries("coalesce(stars, 'Unknown')")}) AS star FROM scraped_records)
ANTI JOIN star_names USING (star)
"""

STARS_IGNORING_CASE = f"""
WITH {_LINKS}, counted AS (SELECT *, count(*) OVER (PARTITION BY star) AS uses FROM star_links)
SELECT lower(counted.star) AS star_key, first(counted.star ORDER BY uses DESC, counted.star) AS star,
    count(DISTINCT counted.star) AS spellings, count(DISTINCT movie_id) AS film_count
FROM counted
GROUP BY star_key
"""

GENRE_FLAGS = f"""
WITH {FILMS_WITH_ARRAYS}
SELECT movie_id, [list_contains(genres, name)::INT FOR name IN names] AS flags
FROM (SELECT *, (SELECT list_sort(list_distinct(flatten(list(genres)))) FROM listed) AS names FROM listed)
"""

DENORMALISED_FILMS = f"WITH {DENORMALISED} SELECT * FROM linked"

EXTENDED_FILMS = f"""
WITH {FIRST_RECORDS}, {DENORMALISED}, crawled AS (SELECT DISTINCT * FROM firsts ANTI JOIN films USING (title))
SELECT films_id AS old_films_id, films.* EXCLUDE (films_id), genres, stars FROM films JOIN linked USING (films_id)
UNION ALL BY NAME
SELECT record_id, title, year, duration, rating::DOUBLE AS rating, plot_summary, votes,
    coalesce(minutes::VARCHAR, 'Unknown') AS minutes,
    list_aggregate(list_sort(list_distinct({entries("genres")})), 'string_agg', ', ') AS genres,
    list_aggregate(list_sort(list_distinct({entries("stars")})), 'string_agg', ', ') AS stars
FROM ({cleaning_sql("crawled")})
"""

FIRST_FILMS = """
SELECT row_number() OVER (ORDER BY films_id)::INT AS pos, films_id, title, plot_summary FROM films QUALIFY pos <= 5
"""

"""Reference SQL for the dashboard jobs."""

from reelwright.plans.shared_sql import (
    IS_COMPLETE,
    FILMS_WITH_ARRAYS,
    SELECTED,
    entries,
)

FACET_OPTIONS = f"""
WITH {FILMS_WITH_ARRAYS}
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY year, value)::INT AS pos
FROM (
    SELECT 'year' AS facet, year::VARCHAR AS value, year FROM listed WHERE year IS NOT NULL
    UNION SELECT 'mpaa', mpaa, NULL FROM listed
    UNION SELECT 'genre', unnest(genres), NULL FROM listed
)
"""

SELECTED_FILMS = f"WITH {SELECTED} SELECT filter_id, movie_id, title FROM selected"

FILMS_BY_STARS = f"""
SELECT movie_id, title, year, stars, rating FROM movies
WHERE {IS_COMPLETE} AND year BETWEEN 2016 AND 2021
    AND list_has_any({entries("stars")}, ['Velmira Tandrosk', 'Osric Pellunder'])
"""

KEY_METRICS = f"""
WITH {SELECTED}
SELECT filter_id, count(movie_id) AS total_movies, count(DISTINCT mpaa) AS unique_mpaa,
    (((200 * sum(minutes) + count(minutes)) // nullif(2 * count(minutes), 0))::BIGINT * 0.01)::DECIMAL(9, 2)
        AS mean_minutes,
    (sign(sum(rating)) * (((20 * abs(sum(rating)))::BIGINT + count(rating)) // nullif(2 * count(rating), 0)) * 0.1)
        ::DECIMAL(3, 1) AS mean_rating,
    (SELECT count(DISTINCT director) FROM listed) AS unique_directors,
    (SELECT count(DISTINCT genre) FROM (SELECT unnest(genres) AS genre FROM listed)) AS unique_genres,
    (SELECT count(DISTINCT star) FROM (SELECT unnest(stars) AS star FROM listed)) AS unique_stars
FROM (SELECT filter_id FROM dashboard_filters) LEFT JOIN selected USING (filter_id)
GROUP BY filter_id
"""

YEARLY_TREND = f"""
WITH {SELECTED}
SELECT filter_id, year, count(*) AS film_count, avg(rating) AS mean_rating
FROM selected WHERE year IS NOT NULL GROUP BY filter_id, year
"""

TOP_MPAA = f"""
WITH {SELECTED}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, mpaa)::INT AS rank,
    mpaa, count(*) AS film_count
FROM selected GROUP BY filter_id, mpaa QUALIFY rank <= 5
"""

MINUTES_BY_MPAA = f"""
WITH {SELECTED}
SELECT filter_id, mpaa, avg(minutes) AS mean_minutes,
    row_number() OVER (PARTITION BY filter_id ORDER BY round(avg(minutes), 6) DESC NULLS LAST, mpaa)::INT AS rank
FROM selected GROUP BY filter_id, mpaa
"""

DURATION_BUCKETS = f"""
WITH {SELECTED},
banded AS (
    SELECT filter_id, movie_id,
        CASE WHEN minutes < 90 THEN 'short' WHEN minutes <= 120 THEN 'middle' WHEN minutes > 120 THEN 'long' END AS band
    FROM selected
)
SELECT filter_id, band, count(movie_id) AS film_count
FROM (SELECT filter_id, unnest(['short', 'middle', 'long']) AS band FROM dashboard_filters)
LEFT JOIN banded USING (filter_id, band)
GROUP BY filter_id, band
"""

TOP_DIRECTORS = f"""
WITH {SELECTED}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY sum(votes) DESC, director)::INT AS rank,
    director, sum(votes)::BIGINT AS total_votes
FROM selected GROUP BY filter_id, director QUALIFY rank <= 10
"""

TOP_TITLES = f"""
WITH {SELECTED}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY votes DESC, title)::INT AS rank, title, votes
FROM selected QUALIFY rank <= 10
"""

TOP_STARS = f"""
WITH {FILMS_WITH_ARRAYS}
SELECT row_number() OVER (ORDER BY count(*) DESC, star)::INT AS rank, star, count(*) AS appearances
FROM (SELECT unnest(stars) AS star FROM listed) WHERE star <> 'Unknown' GROUP BY star QUALIFY rank <= 5
"""

TOP_GENRES = f"""
WITH {FILMS_WITH_ARRAYS}
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre, count(*) AS film_count
FROM (SELECT unnest(genres) AS genre FROM listed) GROUP BY genre QUALIFY rank <= 5
"""

BEST_RATED_GENRES = f"""
WITH {FILMS_WITH_ARRAYS}
SELECT row_number() OVER (ORDER BY round(avg(rating), 6) DESC NULLS LAST, genre)::INT AS rank,
    genre, avg(rating) AS mean_rating
FROM (SELECT unnest(genres) AS genre, rating FROM listed) GROUP BY genre QUALIFY rank <= 10
"""

FACET_SUMMARY = f"""
WITH {FILMS_WITH_ARRAYS}
SELECT y AS year, m AS mpaa, g AS genre, count(*) AS film_count, sum(votes)::BIGINT AS total_votes,
    avg(rating) AS mean_rating, avg(minutes) AS mean_minutes
FROM listed,
    unnest(CASE WHEN listed.year IS NULL THEN [NULL] ELSE [listed.year, NULL] END) years(y),
    unnest([listed.mpaa, NULL]) mpaas(m),
    unnest(list_append(genres, NULL)) genre_choices(g)
GROUP BY y, m, g
"""

EXACT_DISTINCT_PEOPLE = f"""
WITH {FILMS_WITH_ARRAYS}, credits AS (SELECT movie_id, year, director, unnest(stars) AS star FROM listed)
SELECT period, count(DISTINCT movie_id) AS film_count, count(DISTINCT director) AS directors,
    count(DISTINCT star) AS stars
FROM (SELECT unnest([year::VARCHAR, 'All']) AS period, * FROM credits)
WHERE period IS NOT NULL
GROUP BY period
"""

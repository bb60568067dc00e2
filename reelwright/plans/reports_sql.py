"""SQL equivalents of the report jobs."""

_FILM_METRICS = r"""figures AS (
    SELECT films_id, votes, CASE WHEN NOT isnan(rating) THEN rating END AS rating,
        CASE WHEN regexp_full_match(minutes, '\d{1,9}') THEN try_cast(minutes AS INT) END AS minutes
    FROM films
)"""

RATING_HISTOGRAM = f"""
WITH {_FILM_METRICS},
bins AS (
    SELECT b::INT AS bin, 0.5::DOUBLE * (b + 1) AS lower_edge, 0.5::DOUBLE * (b + 2) AS upper_edge
    FROM range(1, 19) t(b)
)
SELECT bin, lower_edge, upper_edge, count(films_id) AS film_count
FROM bins LEFT JOIN figures ON rating >= lower_edge AND (rating < upper_edge OR (bin = 18 AND rating = 10))
GROUP BY bin, lower_edge, upper_edge
"""

DURATION_HISTOGRAM = f"""
WITH {_FILM_METRICS}
SELECT b::INT AS bin, (15 * (b - 1))::INT AS lower_edge, CASE WHEN b < 17 THEN 15 * b END::INT AS upper_edge,
    count(films_id) AS film_count
FROM range(1, 18) t(b)
LEFT JOIN figures ON b = CASE WHEN minutes > 240 THEN 17 WHEN minutes = 240 THEN 16 ELSE minutes // 15 + 1 END
GROUP BY b
"""

GENRE_METRICS = f"""
WITH {_FILM_METRICS}
SELECT genre_id, genre, count(f.films_id) AS film_count, avg(rating) AS mean_rating, avg(minutes) AS mean_minutes,
    coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM genre_names
LEFT JOIN (SELECT DISTINCT genre_id, films_id FROM films_genres) l USING (genre_id)
LEFT JOIN figures f ON f.films_id = l.films_id
GROUP BY genre_id, genre
"""

STAR_POPULARITY = f"""
WITH {_FILM_METRICS},
credits AS (FROM (SELECT DISTINCT star_id, films_id FROM films_stars) JOIN figures USING (films_id)),
genres AS (
    SELECT star_id, string_agg(DISTINCT genre, ', ' ORDER BY genre) AS genres
    FROM credits JOIN films_genres USING (films_id) JOIN genre_names USING (genre_id)
    GROUP BY star_id
),
totals AS (
    SELECT star_id, star, count(*) AS film_count, coalesce(sum(votes), 0)::BIGINT AS total_votes,
        avg(rating) AS mean_rating
    FROM credits JOIN star_names USING (star_id)
    WHERE star <> 'Unknown'
    GROUP BY star_id, star
)
SELECT *, row_number() OVER (ORDER BY film_count DESC, total_votes DESC, star_id) AS rank
FROM totals LEFT JOIN genres USING (star_id)
"""

COSTAR_PAGE_RANK = """
WITH RECURSIVE credits AS (
    SELECT films_id, star_id FROM films_stars JOIN films USING (films_id) JOIN star_names USING (star_id)
    WHERE star NOT IN ('', 'Unknown')
),
edges AS (
    SELECT DISTINCT a.star_id, b.star_id AS costar_id
    FROM credits a JOIN credits b ON a.films_id = b.films_id AND a.star_id <> b.star_id
),
ranks AS (
    SELECT 0 AS step, star_id, count(*) AS costars, count(*) OVER () AS stars, 1 / count(*) OVER () AS centrality
    FROM edges GROUP BY star_id
    UNION ALL
    SELECT step + 1, costar_id, count(*), stars, 0.15::DOUBLE / stars + 0.85 * sum(centrality / costars)
    FROM ranks JOIN edges USING (star_id) WHERE step < 20 GROUP BY step, costar_id, stars
)
SELECT star_id, star, costars, centrality FROM ranks JOIN star_names USING (star_id) WHERE step = 20
"""

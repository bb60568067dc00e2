"""SQL equivalent of the exact plot search, using brute-force scoring of every film per query."""

from reelwright.plans.shared_sql import CLEANED, CONDITIONS, embedding

NEAREST_PLOTS = f"""
WITH {CLEANED}, {CONDITIONS},
descriptions AS (FROM conditions WHERE field = 'plot_summary'),
plots AS (
    SELECT movie_id, embedding, norm
    FROM cleaned LEFT JOIN ({embedding("cleaned", "movie_id", "plot_summary")}) USING (movie_id)
),
scores AS (
    SELECT search_id, pos, movie_id,
        coalesce(list_dot_product(asked.embedding, plots.embedding) / nullif(asked.norm * plots.norm, 0), 0) AS score
    FROM ({embedding("descriptions", "search_id, pos", "text")}) asked JOIN plots ON asked.norm > 0
)
SELECT search_id, pos,
    row_number() OVER (PARTITION BY search_id, pos ORDER BY round(score, 6) DESC, movie_id)::INT AS rank,
    movie_id, score
FROM scores
QUALIFY rank <= 5
"""

"""Reference SQL for the hybrid recommender jobs, using brute-force scoring of every film for every condition."""

from reelwright.plans.shared_sql import (
    CONDITIONS,
    DENORMALISED,
    TFIDF,
    embedding,
    tfidf_weights_sql,
)

_KEYWORDS = f"""{DENORMALISED},
texts AS (SELECT films_id AS id, title, concat_ws(' ', title, genres, stars) AS text, plot_summary FROM linked),
{TFIDF}"""

_INDEX = f"""{_KEYWORDS},
vectors AS (
    SELECT id, title, embedding, coalesce(norm, 0) AS norm, coalesce(n_terms, 0)::INT AS n_terms,
        coalesce(weight_sum, 0) AS weight_sum
    FROM texts
    LEFT JOIN ({embedding("texts", "id", "plot_summary")}) USING (id)
    LEFT JOIN (SELECT id, count(*) AS n_terms, sum(weight) AS weight_sum FROM weights GROUP BY id) USING (id)
)"""

_SAVED_SEARCHES = f"""{CONDITIONS},
valid AS (FROM conditions WHERE text IS NOT NULL AND field IN ('title', 'genres', 'stars', 'plot_summary'))"""

_DEFAULT_SEARCH = """valid AS (
    FROM (VALUES
        (0, 1, 'genres', 'Sci-Fi, Action'),
        (0, 2, 'stars', 'Velmira Tandrosk'),
        (0, 3, 'plot_summary', 'A stranded pilot repairs a damaged station in orbit')
    ) t(search_id, pos, field, text)
)"""


def _results_sql(lexical_weights: str) -> str:
    return f"""keywords AS (FROM valid WHERE field <> 'plot_summary'),
plots AS (FROM valid WHERE field = 'plot_summary'),
lexical AS (
    SELECT search_id, id, sum(asked.weight * weights.weight) AS lexical
    FROM ({tfidf_weights_sql("keywords", "search_id, pos")}) asked JOIN weights USING (term)
    GROUP BY ALL
),
semantic AS (
    SELECT search_id, id, sum(list_dot_product(asked.embedding, v.embedding) / asked.norm) AS semantic
    FROM ({embedding("plots", "search_id, pos", "text")}) asked JOIN vectors v ON asked.norm > 0 AND v.norm > 0
    GROUP BY ALL
),
scores AS (
    SELECT search_id, w, id, title, coalesce(
        (w * coalesce(lexical, 0) + (1 - w) * coalesce(semantic, 0)) / wishes
            / nullif(sqrt(w * w * sign(n_terms) + ((1 - w) * norm) ^ 2), 0),
        0
    ) AS score
    FROM (SELECT search_id, count(*) AS wishes, unnest([{lexical_weights}]) AS w FROM valid GROUP BY search_id)
    JOIN (SELECT id, title, n_terms, norm, unnest([{lexical_weights}]) AS w FROM vectors) USING (w)
    LEFT JOIN lexical USING (search_id, id)
    LEFT JOIN semantic USING (search_id, id)
),
answers AS (
    SELECT search_id, w,
        row_number() OVER (PARTITION BY search_id, w ORDER BY round(score, 6) DESC, id)::INT - 1 AS rank,
        id AS films_id, title, score
    FROM scores
    QUALIFY rank BETWEEN 1 AND 5
)"""


VECTOR_STATS = f"""
WITH {_INDEX}
SELECT id AS films_id, n_terms, weight_sum, norm AS embedding_norm, sqrt(sign(n_terms) + norm * norm) / 2 AS fused_norm
FROM vectors
"""

RECOMMENDATIONS = f"WITH {_INDEX}, {_DEFAULT_SEARCH}, {_results_sql('0.5')} SELECT * EXCLUDE (search_id, w) FROM answers"

SAVED_SEARCH_RESULTS = f"WITH {_INDEX}, {_SAVED_SEARCHES}, {_results_sql('0.5')} SELECT * EXCLUDE (w) FROM answers"

RESULTS_PER_WEIGHT = f"""
WITH {_INDEX}, {_SAVED_SEARCHES}, {_results_sql("0.25, 0.5, 0.75")}
SELECT search_id, a.w::DECIMAL(3, 2) AS lexical_weight, list(films_id ORDER BY a.rank) AS films_ids,
    count(even.rank)::INT AS shared
FROM answers a LEFT JOIN (FROM answers WHERE w = 0.5) even USING (search_id, films_id)
GROUP BY search_id, a.w
"""

KEYWORD_NEIGHBOURS = f"""
WITH {_KEYWORDS}
SELECT films_id, row_number() OVER (PARTITION BY films_id ORDER BY round(score, 6) DESC, similar_id)::INT AS rank,
    similar_id, score
FROM (
    SELECT a.id AS films_id, b.id AS similar_id, sum(a.weight * b.weight) AS score
    FROM weights a JOIN weights b ON a.term = b.term AND a.id <> b.id
    GROUP BY ALL
)
QUALIFY rank <= 5
"""

"""SQL equivalents of the keyword recommender jobs, using brute-force scoring of every film per search."""

from reelwright.plans.shared_sql import (
    CONDITIONS,
    FIRST_RECORDS,
    FILMS_WITH_ARRAYS,
    MATCHES_FILTER,
    TFIDF,
    cleaning_sql,
    entries,
    terms,
    tfidf_weights_sql,
)

_TEXT = f"""concat_ws(
    ' ', title, list_aggregate(list_sort(list_distinct({entries("genres")})), 'string_agg', ' '),
    list_aggregate({entries("stars")}, 'string_agg', ' '), director, plot_summary
)"""

_TEXTS = f"{FILMS_WITH_ARRAYS}, texts AS (SELECT movie_id AS id, title, {_TEXT} AS text FROM cleaned)"

_INDEX = f"{_TEXTS}, {TFIDF}"

_SAVED_SEARCHES = f"""{CONDITIONS},
valid AS (FROM conditions WHERE text <> '' AND field IN ('title', 'genres', 'stars', 'director', 'plot_summary'))"""

_DEFAULT_SEARCH = "valid AS (FROM (VALUES (0, 1, 'Sci-Fi, Action'), (0, 2, 'Velmira Tandrosk')) t(search_id, pos, text))"

# Requires the CTEs `texts`, `weights` (their TF-IDF weights) and `valid` (the search conditions).
SCORES = f"""asked AS ({tfidf_weights_sql("valid", "search_id, pos")}),
scores AS (
    SELECT search_id, id AS movie_id, title, coalesce(total, 0) / wishes AS score
    FROM (
        SELECT search_id, count(*) AS wishes, unnest((SELECT list(id) FROM texts)) AS id FROM valid GROUP BY search_id
    )
    JOIN texts USING (id)
    LEFT JOIN (
        SELECT search_id, id, sum(asked.weight * weights.weight) AS total
        FROM asked JOIN weights USING (term) GROUP BY ALL
    ) USING (search_id, id)
),
answers AS (
    SELECT search_id,
        row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, movie_id)::INT - 1 AS rank,
        movie_id, title, score
    FROM scores
    QUALIFY rank BETWEEN 1 AND 5
)"""

FEATURE_TERMS = f"""
WITH {_TEXTS}
SELECT id AS movie_id, text AS feature_text,
    [term FOR term IN {terms("text")} IF NOT list_contains(stops, term)] AS terms
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM lexicon WHERE is_stop) AS stops FROM texts)
"""

VOCABULARY = f"""
WITH {_INDEX}
SELECT term, row_number() OVER (ORDER BY term)::INT - 1 AS term_id, occurrences, df, idf FROM vocabulary
"""

FILM_WEIGHTS = f"WITH {_INDEX} SELECT id AS movie_id, term, weight FROM weights"

NEW_FILM_WEIGHTS = f"""
WITH {_INDEX}, {FIRST_RECORDS}, new_texts AS (SELECT record_id, {_TEXT} AS text FROM ({cleaning_sql("unseen")}))
{tfidf_weights_sql("new_texts", "record_id")}
"""

FILM_KEYWORDS = f"""
WITH {_INDEX}
SELECT id AS movie_id, row_number() OVER (PARTITION BY id ORDER BY round(weight, 6) DESC, term)::INT AS rank,
    term, weight
FROM weights QUALIFY rank <= 5
"""

CONDITION_WEIGHTS = f"WITH {_INDEX}, {_SAVED_SEARCHES} {tfidf_weights_sql('valid', 'search_id, pos, field')}"

RECOMMENDATIONS = f"WITH {_INDEX}, {_DEFAULT_SEARCH}, {SCORES} SELECT * EXCLUDE (search_id) FROM answers"

SAVED_SEARCH_RESULTS = (
    f"WITH {_INDEX}, {_SAVED_SEARCHES}, {SCORES} SELECT * FROM answers"
)

BEST_MATCHES_PER_SELECTION = f"""
WITH {_INDEX}, {_DEFAULT_SEARCH}, {SCORES}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY round(score, 6) DESC, movie_id)::INT AS rank,
    movie_id, m.title, score
FROM scores JOIN listed m USING (movie_id) JOIN dashboard_filters f ON {MATCHES_FILTER}
QUALIFY rank <= 5
"""

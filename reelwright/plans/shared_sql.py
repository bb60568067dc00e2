"""DuckDB common table expressions (CTEs) and SQL fragments shared by the SQL equivalents of several jobs."""

IS_COMPLETE = "title IS NOT NULL AND genres IS NOT NULL AND plot_summary IS NOT NULL AND votes IS NOT NULL"
FIELDS = (
    "title, year, duration, mpaa, genres, rating, director, stars, plot_summary, votes"
)


def entries(column: str) -> str:
    """Return a SQL expression that splits a comma-separated string and trims spaces from each element."""
    return f"[trim(entry, ' ') FOR entry IN string_split({column}, ',')]"


def terms(text_col: str) -> str:
    """Return a SQL expression that tokenises `text_col` into lowercase search terms, including stop words."""
    return rf"regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def cleaning_sql(table: str) -> str:
    """Return a query that applies the cleaning rules to a staging table."""
    return rf"""
    SELECT * REPLACE (
            coalesce(duration, 'Unknown') AS duration,
            coalesce(director, 'Unknown') AS director,
            coalesce(stars, 'Unknown') AS stars,
            CASE WHEN mpaa IS NULL OR mpaa IN ('Unknown', 'Unrated') THEN 'Not Rated' ELSE mpaa END AS mpaa
        ),
        CASE
            WHEN regexp_full_match(duration, '\d{{1,4}}h \d{{1,4}}min')
                THEN 60 * try_cast(split_part(duration, 'h', 1) AS INT)
                    + try_cast(regexp_extract(duration, ' (\d+)', 1) AS INT)
            WHEN regexp_full_match(duration, '\d{{1,4}}min') THEN try_cast(replace(duration, 'min', '') AS INT)
            WHEN regexp_matches(duration, '^\d{{1,4}}h') AND NOT contains(duration, 'min')
                THEN 60 * try_cast(split_part(duration, 'h', 1) AS INT)
        END AS minutes
    FROM {table}
    WHERE {IS_COMPLETE}"""


def tfidf_weights_sql(table: str, key_cols: str) -> str:
    """Return a query for the L2-normalised TF-IDF weights of the `text` column. Requires the `vocabulary` CTE."""
    return f"""
    SELECT {key_cols}, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key_cols})) AS weight
    FROM (
        SELECT {key_cols}, term, count(*) * idf AS raw
        FROM (SELECT {key_cols}, unnest({terms("text")}) AS term FROM {table}) JOIN vocabulary USING (term)
        GROUP BY {key_cols}, term, idf
    )"""


def embedding(table: str, key_cols: str, text_col: str) -> str:
    """Return a query for each text's mean word vector and its L2 norm, omitting texts with no in-vocabulary term."""
    return f"""
    SELECT {key_cols}, list(mean ORDER BY place) AS embedding, sqrt(sum(mean * mean)) AS norm
    FROM (
        SELECT {key_cols}, place, avg(number::DOUBLE) AS mean
        FROM (SELECT {key_cols}, unnest({terms(text_col)}) AS word FROM {table})
        JOIN (
            SELECT word, unnest(vector) AS number, generate_subscripts(vector, 1) AS place
            FROM lexicon WHERE NOT is_stop
        ) USING (word)
        GROUP BY {key_cols}, place
    )
    GROUP BY {key_cols}"""


STOP_WORDS = "(SELECT word FROM lexicon WHERE is_stop)"

CLEANED = f"cleaned AS ({cleaning_sql('movies')})"

FILMS_WITH_ARRAYS = f"""{CLEANED},
listed AS (
    SELECT * REPLACE (list_sort(list_distinct({entries("genres")})) AS genres, {entries("stars")} AS stars) FROM cleaned
)"""

MATCHES_FILTER = """(list_contains(f.years, 'All') OR list_contains(f.years, m.year::VARCHAR))
    AND (list_contains(f.mpaas, 'All') OR list_contains(f.mpaas, m.mpaa))
    AND (list_contains(f.genres, 'All') OR list_has_any(f.genres, m.genres))"""

SELECTED = f"{FILMS_WITH_ARRAYS}, selected AS (SELECT f.filter_id, m.* FROM listed m JOIN dashboard_filters f ON {MATCHES_FILTER})"

TYPED_RECORDS = r"""typed AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_full_match(year, ' *\d+ *') THEN try_cast(year AS INT) END AS year,
        CASE WHEN regexp_full_match(votes, ' *\d+ *') THEN try_cast(votes AS BIGINT) END AS votes,
        try_cast(round(try_cast(rating::VARCHAR AS DECIMAL(38, 20)), 1) AS DECIMAL(3, 1)) AS rating
    )
    FROM scraped_records
)"""

FIRST_RECORDS = f"""{TYPED_RECORDS},
firsts AS (FROM typed WHERE title IS NOT NULL QUALIFY record_id = min(record_id) OVER (PARTITION BY title)),
unseen AS (FROM firsts ANTI JOIN movies USING (title))"""

CONDITIONS = r"""conditions AS (
    SELECT search_id, pos::INT AS pos, item.text,
        lower(replace(regexp_replace(item.field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_')) AS field
    FROM (SELECT search_id, unnest(conditions) AS item, generate_subscripts(conditions, 1) AS pos FROM searches)
)"""

# Requires a `texts(id, text)` CTE.
TFIDF = f"""vocabulary AS (
    SELECT term, count(*) AS occurrences, count(DISTINCT id) AS df,
        ln((1 + (SELECT count(*) FROM texts)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM (SELECT id, unnest({terms("text")}) AS term FROM texts)
    WHERE term NOT IN {STOP_WORDS}
    GROUP BY term
    ORDER BY occurrences DESC, term
    LIMIT 5000
),
weights AS ({tfidf_weights_sql("texts", "id")})"""

DENORMALISED = """linked AS (
    SELECT films_id, title,
        (SELECT string_agg(DISTINCT genre, ', ' ORDER BY genre)
            FROM films_genres l JOIN genre_names USING (genre_id) WHERE l.films_id = f.films_id) AS genres,
        (SELECT string_agg(DISTINCT star, ', ' ORDER BY star)
            FROM films_stars l JOIN star_names USING (star_id) WHERE l.films_id = f.films_id) AS stars,
        plot_summary
    FROM films f
)"""

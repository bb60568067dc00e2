"""Reference SQL for the word cloud jobs."""

from reelwright.plans.shared_sql import CLEANED, SELECTED, STOP_WORDS, terms


def _words(text_expr: str) -> str:
    tokens = rf"regexp_extract_all({text_expr}, '[\pL\pN_][\pL\pN_'']*')"
    without_possessives = f"[regexp_replace(raw, '''[sS]$', '') FOR raw IN {tokens}]"
    return rf"[bare FOR bare IN {without_possessives} IF NOT regexp_full_match(bare, '\p{{Nd}}+')]"


def _merged(counts_table: str) -> str:
    return f"""
    SELECT c.*, coalesce(s.term, c.term) AS merged
    FROM {counts_table} c LEFT JOIN {counts_table} s ON s.cloud = c.cloud AND s.term || 's' = c.term AND NOT suffix(c.term, 'ss')"""


def _log_likelihood(k: str, n: str, p: str) -> str:
    return f"(({k}) * ln(greatest({p}, 1e-10)) + ({n} - ({k})) * ln(greatest(1 - {p}, 1e-10)))"


# Requires a preceding `texts(cloud, text)` CTE.
CLOUDS = f"""split AS (SELECT cloud, {_words("lower(text)")} AS found FROM texts),
steps AS (
    FROM (SELECT cloud, unnest(found) AS word, unnest(found[2:]) AS following FROM split)
    WHERE word NOT IN {STOP_WORDS}
),
raw_words AS (SELECT cloud, word AS term, count(*) AS uses FROM steps GROUP BY ALL),
raw_pairs AS (
    SELECT cloud, word || ' ' || following AS term, count(*) AS uses
    FROM steps WHERE following IS NOT NULL AND following NOT IN {STOP_WORDS} GROUP BY ALL
),
words AS (
    SELECT *, sum(uses) OVER (PARTITION BY cloud, merged)::BIGINT AS total,
        sum(uses) OVER (PARTITION BY cloud)::BIGINT AS n
    FROM ({_merged("raw_words")})
),
pairs AS (SELECT cloud, merged AS phrase, sum(uses)::BIGINT AS c FROM ({_merged("raw_pairs")}) GROUP BY ALL),
phrases AS (
    SELECT *, CASE WHEN a = n OR b = n THEN 0 ELSE 2 * (
        {_log_likelihood("c", "a", "c / a")} + {_log_likelihood("b - c", "n - a", "(b - c) / nullif(n - a, 0)")}
        - {_log_likelihood("c", "a", "b / n")} - {_log_likelihood("b - c", "n - a", "b / n")}
    ) END AS score
    FROM (
        SELECT p.*, x.total AS a, y.total AS b, x.n, [x.merged, y.merged] AS parts
        FROM pairs p
        JOIN words x ON x.cloud = p.cloud AND x.term = split_part(phrase, ' ', 1)
        JOIN words y ON y.cloud = p.cloud AND y.term = split_part(phrase, ' ', 2)
    )
    WHERE score > 30
),
clouds AS (
    SELECT *, frequency / max(frequency) OVER (PARTITION BY cloud) AS weight
    FROM (
        SELECT cloud, term, sum(uses)::BIGINT AS frequency
        FROM (
            SELECT cloud, merged AS term, uses FROM words
            UNION ALL SELECT cloud, phrase, c FROM phrases
            UNION ALL SELECT cloud, unnest(parts), -c FROM phrases
        )
        GROUP BY ALL
    )
    WHERE frequency > 0
    QUALIFY row_number() OVER (PARTITION BY cloud ORDER BY frequency DESC, term) <= 200
)"""

_PLOTS = f"{CLEANED}, texts AS (SELECT 0 AS cloud, plot_summary AS text FROM cleaned)"

PLOT_WORDS = f"""
WITH {_PLOTS},
spelled AS (FROM (SELECT unnest({_words("text")}) AS word FROM texts) WHERE lower(word) NOT IN {STOP_WORDS}),
merged AS (
    SELECT CASE
        WHEN regexp_matches(lower(word), '[^s]s$') AND lower(word[:-2]) IN (SELECT lower(word) FROM spelled)
            THEN word[:-2]
        ELSE word
    END AS spelling
    FROM spelled
),
counted AS (
    SELECT lower(spelling) AS term, first(spelling ORDER BY uses DESC, spelling) AS display,
        sum(uses)::BIGINT AS frequency
    FROM (SELECT spelling, count(*) AS uses FROM merged GROUP BY spelling)
    GROUP BY term
)
SELECT *, frequency / max(frequency) OVER () AS weight FROM counted ORDER BY frequency DESC, term LIMIT 200
"""

PLOT_PHRASES = (
    f"WITH {_PLOTS}, {CLOUDS} SELECT phrase, c AS frequency, score FROM phrases"
)

PLOT_CLOUD = f"WITH {_PLOTS}, {CLOUDS} SELECT term, frequency, weight FROM clouds"

PLOT_CLOUDS = f"""
WITH {SELECTED}, texts AS (SELECT filter_id AS cloud, plot_summary AS text FROM selected), {CLOUDS}
SELECT cloud AS filter_id, term, frequency, weight FROM clouds
"""

DIRECTOR_CLOUDS = f"""
WITH {SELECTED}, texts AS (SELECT filter_id AS cloud, director AS text FROM selected), {CLOUDS}
SELECT cloud AS filter_id, term, frequency, weight FROM clouds
"""

EXACT_PLOT_TERMS = f"""
WITH {_PLOTS}
SELECT term, count(*) AS occurrences
FROM (SELECT unnest({terms("text")}) AS term FROM texts) WHERE term NOT IN {STOP_WORDS} GROUP BY term
"""

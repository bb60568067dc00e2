"""Reference SQL that computes the backup jobs' expected output from the source tables."""

BACKED_UP_TABLES = """
SELECT *, 'Movies_Full_20241101_0000' AS backup_name, 'FULL' AS backup_type, 'Success' AS status
FROM (
    SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
    UNION ALL SELECT 'films', count(*) FROM films
    UNION ALL SELECT 'films_genres', count(*) FROM films_genres
    UNION ALL SELECT 'genre_names', count(*) FROM genre_names
    UNION ALL SELECT 'films_stars', count(*) FROM films_stars
    UNION ALL SELECT 'star_names', count(*) FROM star_names
)
"""

PLANNED_BACKUPS = """
WITH days AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) AS midnight
),
due AS (
    SELECT 'FULL' AS backup_type, 'Full' AS tag, midnight AS taken, NULL AS base, 60 AS keep_days
    FROM days WHERE day(midnight) = 1
    UNION ALL
    SELECT 'DIFFERENTIAL', 'Diff', midnight + INTERVAL 1 HOUR, date_trunc('month', midnight), 14
    FROM days WHERE isodow(midnight) = 7
)
SELECT 'Movies_' || tag || strftime(taken, '_%Y%m%d_%H%M') AS backup_name, backup_type,
    strftime(base, 'Movies_Full_%Y%m%d_%H%M') AS base_name,
    (SELECT count(*) FROM scraped_records WHERE scraped_at < taken AND (base IS NULL OR scraped_at >= base))
        AS row_count,
    DATE '2025-01-01' - taken::DATE < keep_days AS kept
FROM due
"""

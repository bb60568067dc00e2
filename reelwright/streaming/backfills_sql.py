"""Batch SQL for the expected output of each stream once all input has been processed."""

from reelwright.plans.shared_sql import FIELDS, FIRST_RECORDS, TYPED_RECORDS

INGESTED_RECORDS = (
    f"WITH {TYPED_RECORDS} SELECT record_id, scraped_at, {FIELDS} FROM typed"
)

NEW_TITLES = f"WITH {FIRST_RECORDS} SELECT record_id, {FIELDS} FROM unseen"

TITLES_BY_YEAR = f"""
WITH {FIRST_RECORDS}
SELECT year, count(*) AS film_count, avg(rating) AS mean_rating FROM firsts WHERE year IS NOT NULL GROUP BY year
"""

MISSING_VALUES_BY_DAY = """
SELECT scraped_at::DATE AS scrape_date, count(*) AS records,
    count(*) - count(nullif(title, '')) AS missing_title,
    count(*) - count(nullif(genres, '')) AS missing_genres,
    count(*) - count(nullif(plot_summary, '')) AS missing_plot_summary,
    count(*) - count(nullif(votes, '')) AS missing_votes,
    count(*) - count(*) FILTER (title <> '' AND genres <> '' AND plot_summary <> '' AND votes <> '') AS incomplete
FROM (SELECT DISTINCT * FROM scraped_records)
GROUP BY scrape_date
"""

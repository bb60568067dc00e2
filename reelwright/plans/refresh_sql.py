"""SQL equivalent of the refresh pipeline, skipping the intermediate normalised tables."""

from reelwright.plans.shared_sql import FIELDS, FIRST_RECORDS, cleaning_sql, entries

REFRESHED_CATALOGUE = f"""
WITH {FIRST_RECORDS}, staged AS (SELECT {FIELDS} FROM movies UNION ALL SELECT {FIELDS} FROM unseen)
SELECT title, mpaa, director,
    list_aggregate(list_sort(list_distinct({entries("genres")})), 'string_agg', ', ') AS genres,
    list_aggregate(list_sort(list_distinct({entries("stars")})), 'string_agg', ', ') AS stars,
    plot_summary, votes
FROM ({cleaning_sql("staged")})
"""

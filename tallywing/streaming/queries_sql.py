"""Independent DuckDB SQL reference implementations of the jobs in `queries`, run against the source tables."""

from tallywing.incremental.queries_sql import TICKETS_INCREMENTAL_MERGE_SQL
from tallywing.plans.queries_sql import (
    ALL_BIRDS_SQL,
    COUNT_BIRDS_SQL,
    VALID_DATE_EXPR,
    HASHTAGS_CTE,
)

STREAM_ALL_BIRDS_SQL = ALL_BIRDS_SQL

STREAM_COUNT_BIRDS_SQL = COUNT_BIRDS_SQL

STREAM_FIRST_SIGHTINGS_SQL = f"""
SELECT loc_id, species_code, min(seen_on) AS first_date,
       first(obs_id ORDER BY seen_on, obs_id NULLS LAST) AS first_obs_id,
       max(seen_on) AS last_date, count(*) AS num_rows
FROM (SELECT *, {VALID_DATE_EXPR} AS seen_on FROM birds WHERE valid <> 0)
WHERE loc_id IS NOT NULL AND species_code IS NOT NULL AND seen_on IS NOT NULL GROUP BY 1, 2"""

STREAM_DAILY_TICKETS_SQL = """
SELECT created_at::DATE AS ticket_day, channel, count(*) AS num_tickets FROM tickets GROUP BY 1, 2"""

STREAM_TICKET_BACKLOG_SQL = f"""
SELECT channel, status, count(*) AS num_tickets, min(created_at) AS oldest_created_at
FROM ({TICKETS_INCREMENTAL_MERGE_SQL}) GROUP BY 1, 2"""

STREAM_HASHTAG_WINDOWS_SQL = f"""
WITH {HASHTAGS_CTE}
SELECT window_start, hashtag, count(DISTINCT post_id) AS n_posts
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM uses)
GROUP BY 1, 2"""

"""Independent reference implementations of the jobs in `queries`, in DuckDB SQL over the source tables."""

from tallywing.plans.queries_sql import ALL_BIRDS_SQL, YEARLY_TOTALS_SQL, all_birds_sql

_TICKET_VERSIONS_CTE = """versions AS (
    SELECT *, NULL::BIGINT AS change_id, false AS is_deleted FROM tickets
    UNION SELECT * EXCLUDE (change_id, change_kind), change_id, change_kind = 'delete' FROM ticket_changes)"""

TICKETS_INCREMENTAL_MERGE_SQL = f"""
WITH {_TICKET_VERSIONS_CTE}
SELECT * EXCLUDE (change_id, is_deleted) FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
    AND NOT is_deleted"""

BIRDS_UPSERT_SQL = """
SELECT * FROM birds b WHERE NOT EXISTS (SELECT 1 FROM bird_updates u WHERE u.obs_id = b.obs_id)
UNION ALL
SELECT * EXCLUDE (update_id, edited_at) FROM bird_updates WHERE obs_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY edited_at DESC, update_id DESC) = 1"""

CORRECTED_MODEL = all_birds_sql(f"({BIRDS_UPSERT_SQL})")

TOP_BIRDS_INCREMENTAL_SQL = (
    f"WITH model AS MATERIALIZED ({CORRECTED_MODEL}) {YEARLY_TOTALS_SQL}"
)

ALL_BIRDS_YEAR_BACKFILL_SQL = f"""
WITH stored AS MATERIALIZED ({ALL_BIRDS_SQL}), corrected AS MATERIALIZED ({CORRECTED_MODEL})
SELECT year(obs_date) AS year, country, region, count(*) AS num_rows, sum(species_count)::BIGINT AS total_count
FROM (SELECT * FROM stored WHERE year(obs_date) IS DISTINCT FROM 2023
      UNION ALL SELECT * FROM corrected WHERE year(obs_date) = 2023)
GROUP BY 1, 2, 3"""

SITE_HISTORY_SQL = """
WITH seasons AS (
    SELECT * FROM sites WHERE loc_id IS NOT NULL AND proj_period_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loc_id, proj_period_id
                               ORDER BY nearby_feeders, population_atleast, count_area_size_sq_m_atleast) = 1),
islands AS (
    SELECT *, proj_period_id = max(proj_period_id) OVER (PARTITION BY loc_id) AS is_last,
           row_number() OVER (PARTITION BY loc_id ORDER BY proj_period_id)
           - row_number() OVER (PARTITION BY loc_id, nearby_feeders, population_atleast, count_area_size_sq_m_atleast
                                ORDER BY proj_period_id) AS island
    FROM seasons)
SELECT loc_id, min(proj_period_id) AS first_period, max(proj_period_id) AS last_period, count(*) AS num_periods,
       nearby_feeders, population_atleast, count_area_size_sq_m_atleast, bool_or(is_last) AS is_current
FROM islands GROUP BY loc_id, island, nearby_feeders, population_atleast, count_area_size_sq_m_atleast"""

TICKET_STATUS_HISTORY_SQL = f"""
WITH {_TICKET_VERSIONS_CTE},
states AS (
    SELECT id, updated_at, CASE WHEN NOT is_deleted THEN status END AS status, is_deleted,
           row_number() OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST, change_id NULLS FIRST) AS place
    FROM versions),
starts AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY place)
    QUALIFY status IS DISTINCT FROM lag(status) OVER w OR is_deleted IS DISTINCT FROM lag(is_deleted) OVER w)
SELECT id, row_number() OVER w AS period_no, status, is_deleted, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY place)"""

"""Independent DuckDB SQL reference queries over the source tables for the jobs in `queries`."""

from tallywing.incremental.queries_sql import CORRECTED_MODEL
from tallywing.plans.queries_sql import (
    COUNT_EXPR,
    MODEL_CTE,
    POPULATION_EXPR,
    VALID_DATE_EXPR,
    SITE_SIZE_LABEL_EXPR,
)
from tallywing.sources.datasets import SCHEMAS, column_types

_SITE_MATCH_COUNT = "(SELECT count(*) FROM sites s WHERE s.loc_id = b.loc_id AND s.proj_period_id = b.proj_period_id)"
_SPECIES_MATCH_COUNT = (
    "(SELECT count(*) FROM species n WHERE n.species_code = b.species_code)"
)

OBSERVATION_SCREENING_SQL = f"""
SELECT * FROM (
    SELECT sub_id, obs_id, loc_id, species_code, coalesce(valid, 0) = 0 AS not_valid,
           {_SITE_MATCH_COUNT} = 0 AS no_site, {_SPECIES_MATCH_COUNT} = 0 AS no_species,
           year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND ({VALID_DATE_EXPR}) IS NULL AS bad_date,
           how_many IS NOT NULL AND ({COUNT_EXPR}) IS NULL AS bad_count
    FROM birds b)
WHERE not_valid OR no_site OR no_species OR bad_date OR bad_count"""

SOURCE_TESTS_SQL = f"""
SELECT *, num_failures = 0 AS passed FROM (
    SELECT 'birds_key_null' AS test_name, count(*) AS num_failures FROM birds WHERE obs_id IS NULL
    UNION ALL SELECT 'sites_key_null', count(*) FROM sites WHERE loc_id IS NULL OR proj_period_id IS NULL
    UNION ALL SELECT 'species_key_null', count(*) FROM species WHERE species_code IS NULL
    UNION ALL SELECT 'tickets_created_at_null', count(*) FROM tickets WHERE created_at IS NULL
    UNION ALL SELECT 'birds_key_repeated', count(*) FROM (SELECT 1 FROM birds GROUP BY obs_id HAVING count(obs_id) > 1)
    UNION ALL SELECT 'sites_key_repeated', count(*)
        FROM (SELECT 1 FROM sites GROUP BY loc_id, proj_period_id HAVING count(loc_id || proj_period_id) > 1)
    UNION ALL SELECT 'species_key_repeated', count(*)
        FROM (SELECT 1 FROM species GROUP BY species_code HAVING count(species_code) > 1)
    UNION ALL SELECT 'birds_without_site', count(*) FROM birds b WHERE {_SITE_MATCH_COUNT} = 0
    UNION ALL SELECT 'birds_without_species', count(*) FROM birds b WHERE {_SPECIES_MATCH_COUNT} = 0)"""

CAST_AUDIT_SQL = f"""
SELECT *, count(*) AS num_rows FROM (
    SELECT 'how_many' AS source_column, how_many AS raw_value, ({COUNT_EXPR})::VARCHAR AS decoded FROM birds
    UNION ALL SELECT 'valid', valid::VARCHAR, (valid <> 0)::VARCHAR FROM birds
    UNION ALL SELECT 'subnational1_code', subnational1_code, subnational1_code[:2] || '/' || subnational1_code[-2:]
        FROM birds
    UNION ALL SELECT 'population_atleast', population_atleast, {POPULATION_EXPR} FROM sites
    UNION ALL SELECT 'count_area_size_sq_m_atleast', count_area_size_sq_m_atleast, {SITE_SIZE_LABEL_EXPR} FROM sites)
GROUP BY ALL"""

JOIN_FANOUT_AUDIT_SQL = f"""
SELECT proj_period_id, subnational1_code, count(*) AS source_rows, count(*) FILTER (factor = 0) AS dropped_rows,
       count(*) FILTER (factor > 1) AS multiplied_rows, sum(factor)::BIGINT AS model_rows,
       sum(flock)::BIGINT AS source_count, sum(flock * factor)::BIGINT AS model_count
FROM (SELECT *, {_SITE_MATCH_COUNT} * {_SPECIES_MATCH_COUNT} AS factor, coalesce({COUNT_EXPR}, 0) AS flock
      FROM birds b WHERE valid <> 0)
GROUP BY 1, 2"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
           count(*) - count({column}) AS num_nulls, count(DISTINCT {column}) AS num_distinct,
           CASE WHEN {dtype == "string"} THEN count(*) FILTER ({column}::VARCHAR = 'NA') END AS num_na,
           CASE WHEN {dtype == "string"} THEN max(length({column}::VARCHAR)) END AS max_length
    FROM {table}"""
    for table in ("birds", "sites", "species", "tickets")
    for column, dtype in column_types(SCHEMAS[table]).items()
)

CHECKLIST_CONFLICTS_SQL = """
WITH disputed AS (
    SELECT sub_id FROM birds WHERE species_code IS NOT NULL
    GROUP BY sub_id, species_code HAVING count(DISTINCT [how_many]) > 1)
SELECT * FROM (
    SELECT sub_id, count(*) AS num_rows, count(DISTINCT [loc_id, proj_period_id]) AS num_sites,
           count(DISTINCT [year, month, day]) AS num_dates,
           (SELECT count(*) FROM disputed d WHERE d.sub_id = b.sub_id) AS num_disputed
    FROM birds b WHERE sub_id IS NOT NULL GROUP BY sub_id)
WHERE num_sites > 1 OR num_dates > 1 OR num_disputed > 0"""

BIRDS_DEDUP_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY obs_id) AS num_copies FROM birds WHERE obs_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY obs_id
                           ORDER BY reviewed DESC NULLS LAST, {", ".join(column_types(SCHEMAS["birds"]))}) = 1"""

DUPLICATE_CHECKLISTS_SQL = """
WITH contents AS (
    SELECT sub_id, list_sort(list(DISTINCT (loc_id, year, month, day, species_code, how_many))) AS content
    FROM birds WHERE sub_id IS NOT NULL GROUP BY sub_id)
SELECT sub_id, min(sub_id) OVER w AS first_sub_id, count(*) OVER w AS group_size, len(content) AS num_entries
FROM contents WINDOW w AS (PARTITION BY content) QUALIFY group_size > 1"""

REFRESH_PARITY_SQL = f"""
WITH {MODEL_CTE}, corrected AS MATERIALIZED ({CORRECTED_MODEL}),
differing AS (
    SELECT DISTINCT observation_id
    FROM ((FROM model EXCEPT ALL FROM corrected) UNION ALL (FROM corrected EXCEPT ALL FROM model))),
sizes AS (
    SELECT observation_id, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM (SELECT observation_id, false AS is_new FROM model UNION ALL SELECT observation_id, true FROM corrected)
    GROUP BY 1)
SELECT d.observation_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS difference,
       old_rows, new_rows
FROM differing d JOIN sizes s ON s.observation_id IS NOT DISTINCT FROM d.observation_id"""

COUNT_OUTLIERS_SQL = f"""
WITH {MODEL_CTE},
limits AS (
    SELECT species_code, list_sort(list(species_count)) AS counts FROM model WHERE species_count IS NOT NULL GROUP BY 1)
SELECT observation_id, loc_id, obs_date, species_code, species_count, median_count, count_limit
FROM model JOIN (SELECT species_code, counts[(len(counts) + 1) // 2] AS median_count,
                        counts[(len(counts) * 99 + 99) // 100] AS count_limit FROM limits) USING (species_code)
WHERE species_count > count_limit"""

EVENT_DELAYS_SQL = """
SELECT event_day, n AS num_events, minutes[(n + 1) // 2] AS median_minutes,
       minutes[(n * 99 + 99) // 100] AS p99_minutes, minutes[n] AS max_minutes
FROM (SELECT occurred_at::DATE AS event_day, count(*) AS n,
             list_sort(list((epoch_us(stored_at) - epoch_us(occurred_at)) // 60000000)) AS minutes
      FROM app_events WHERE occurred_at IS NOT NULL GROUP BY 1)"""

_CHANGED_COLUMNS = ", ".join(
    f"max('{name}') FILTER (s.{name} IS DISTINCT FROM r.{name})"
    for name in column_types(SCHEMAS["app_events"])
    if name != "id"
)
REPLICA_RECONCILIATION_SQL = f"""
WITH ids AS (
    SELECT coalesce(s.id, r.id) AS id, count(DISTINCT s.id) AS source_rows, count(r.id) AS replica_rows,
           concat_ws('|', {_CHANGED_COLUMNS}) AS changed
    FROM app_events s FULL JOIN app_events_replica r ON s.id = r.id GROUP BY 1)
SELECT id, CASE WHEN replica_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
                WHEN changed <> '' THEN 'changed' WHEN replica_rows > 1 THEN 'repeated' END AS difference,
       replica_rows, CASE WHEN difference = 'changed' THEN changed END AS changed_columns,
       ((id::HUGEINT - (id % 1000 + 1000) % 1000) // 1000)::BIGINT AS range_no,
       (sum(source_rows) OVER (PARTITION BY range_no))::BIGINT AS range_source_rows,
       (sum(replica_rows) OVER (PARTITION BY range_no))::BIGINT AS range_replica_rows
FROM ids QUALIFY difference IS NOT NULL"""

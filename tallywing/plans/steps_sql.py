"""Independent DuckDB SQL reference queries over the source tables for the jobs in `steps`."""

from tallywing.plans.queries_sql import (
    COUNT_EXPR,
    DAILY_TICKETS_SQL,
    MODEL_CTE,
    POPULATION_EXPR,
    VALID_DATE_EXPR,
    SITE_SIZE_LABEL_EXPR,
)

_TOTALS = f"species_code, sum({COUNT_EXPR})::BIGINT AS total_count FROM birds WHERE valid <> 0 GROUP BY ALL"
_ORDER_BY_TOTAL_DESC = "ORDER BY total_count DESC NULLS LAST, species_code NULLS LAST"

TICKETS_BY_NAME_SQL = "SELECT * FROM tickets"
PUBLISHED_TICKET_COUNTS_SQL = DAILY_TICKETS_SQL
EVENTS_THROUGH_STAGING_SQL = "SELECT * FROM app_events"
RAW_SITES_SQL = "SELECT * FROM sites"
RENAMED_OBSERVATIONS_SQL = """
SELECT sub_id AS checklist_id, obs_id AS observation_id, valid AS is_valid, reviewed AS is_reviewed FROM birds"""

ACCEPTED_OBSERVATIONS_SQL = "SELECT * FROM birds WHERE valid::BOOLEAN"
OBSERVATIONS_OF_SQL = (
    f"WITH {MODEL_CTE} SELECT * FROM model WHERE bird_name = 'California Quail'"
)
OBSERVATIONS_IN_SQL = f"WITH {MODEL_CTE} SELECT * FROM model WHERE region IN ('CA', 'ON', 'NY', 'PA', 'VA')"
SMALL_FLOCKS_SQL = f"SELECT * EXCLUDE (flock) FROM (SELECT *, {COUNT_EXPR} AS flock FROM birds) WHERE flock <= 5"

OBSERVATIONS_WITH_SITES_SQL = """
SELECT b.loc_id, b.proj_period_id, b.obs_id, s.* EXCLUDE (loc_id, proj_period_id)
FROM birds b JOIN sites s ON s.loc_id = b.loc_id AND s.proj_period_id = b.proj_period_id"""
OBSERVATIONS_WITH_NAMES_SQL = """
SELECT b.species_code, b.obs_id, n.american_english_name
FROM birds b JOIN species n ON n.species_code = b.species_code"""

OBSERVATION_TOTAL_SQL = "SELECT count(*) AS num_rows FROM birds"
TICKETS_PER_CHANNEL_SQL = (
    "SELECT channel, count(*) AS num_tickets FROM tickets GROUP BY channel"
)
INDIVIDUALS_PER_SPECIES_SQL = f"SELECT {_TOTALS}"
DISTINCT_IDS_PER_SEASON_SQL = """
SELECT proj_period_id, count(DISTINCT sub_id) AS n_checklists, count(DISTINCT obs_id) AS n_observations
FROM birds GROUP BY proj_period_id"""
INDIVIDUALS_PER_TOWN_SIZE_SQL = f"""
WITH {MODEL_CTE} SELECT country, population_city, sum(species_count)::BIGINT AS total_count FROM model GROUP BY 1, 2"""
TICKETS_PER_STATUS_SQL = "SELECT channel, status, count(*) AS num_tickets FROM tickets GROUP BY channel, status"

SPECIES_RANKS_PER_SEASON_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY proj_period_id {_ORDER_BY_TOTAL_DESC}) AS species_rank
FROM (SELECT proj_period_id, {_TOTALS})"""
SEASON_TOTALS_IN_ORDER_SQL = (
    f"SELECT proj_period_id, {_TOTALS} ORDER BY 1 NULLS LAST, 3 DESC NULLS LAST"
)
BUSIEST_CHANNELS_SQL = f"{TICKETS_PER_CHANNEL_SQL} ORDER BY num_tickets DESC"
COMMONEST_SPECIES_SQL = f"SELECT {_TOTALS} {_ORDER_BY_TOTAL_DESC} LIMIT 10"
COMMONEST_SPECIES_PER_SITE_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY loc_id {_ORDER_BY_TOTAL_DESC}))::INTEGER AS species_rank
FROM (SELECT loc_id, {_TOTALS}) QUALIFY species_rank <= 5"""
ALL_SUBMISSIONS_SQL = "SELECT * FROM birds UNION ALL SELECT * EXCLUDE (update_id, edited_at) FROM bird_updates"

OBSERVATION_COUNTRIES_SQL = (
    "SELECT obs_id, subnational1_code, subnational1_code[:2] AS country FROM birds"
)
OBSERVATION_REGIONS_SQL = (
    "SELECT obs_id, subnational1_code, subnational1_code[-2:] AS region FROM birds"
)
OBSERVATION_DATES_SQL = (
    f"SELECT obs_id, year, month, day, {VALID_DATE_EXPR} AS obs_date FROM birds"
)
_ROWS_PER_PERIOD = f"count(*) AS num_rows FROM ({OBSERVATION_DATES_SQL}) GROUP BY 1"
ROWS_PER_YEAR_START_SQL = (
    f"SELECT make_date(year(obs_date), 1, 1) AS obs_year, {_ROWS_PER_PERIOD}"
)
ROWS_PER_MONTH_SQL = f"SELECT make_date(year(obs_date), month(obs_date), 1) AS obs_month, {_ROWS_PER_PERIOD}"
ROWS_PER_YEAR_SQL = f"SELECT year(obs_date) AS year, {_ROWS_PER_PERIOD}"

CLEANED_COUNTS_SQL = (
    "SELECT obs_id, how_many, TRY_CAST(how_many AS INTEGER) AS species_count FROM birds"
)
CLEANED_FLAGS_SQL = "SELECT obs_id, valid, valid::BOOLEAN AS is_accepted FROM birds"
CLEANED_POPULATION_CODES_SQL = """
SELECT loc_id, proj_period_id, population_atleast, TRY_CAST(population_atleast AS DECIMAL(18, 3)) AS population_code
FROM sites"""
TOWN_SIZE_LABELS_SQL = f"""
SELECT loc_id, proj_period_id, population_atleast, {POPULATION_EXPR} AS population_city FROM sites"""
SITE_SIZE_LABELS_SQL = f"""
SELECT loc_id, proj_period_id, count_area_size_sq_m_atleast, {SITE_SIZE_LABEL_EXPR} AS survey_site_size FROM sites"""

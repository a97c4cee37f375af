"""Independent DuckDB SQL reference implementations of the jobs in `queries`, run against the source tables."""

COUNT_EXPR = r"""
    CASE WHEN regexp_full_match(how_many, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(round(how_many::DOUBLE) AS INTEGER) END"""
POPULATION_EXPR = """
    ['a. <5,000', 'b. 5,0001 - 25,000', 'c. 25,000 - 100,000', 'd. >100,000']
    [list_position([1, 2, 3, 4], TRY_CAST(population_atleast AS DECIMAL(18, 3)))]"""
SITE_SIZE_LABEL_EXPR = """
    ['a. <1 sq. m', 'b. 1 - 100 sq. m', 'c. 100 - 375 sq. m', 'd. >375 sq. m']
    [list_position(['0.01', '1.01', '100.01', '375.01'], count_area_size_sq_m_atleast::VARCHAR)]"""
VALID_DATE_EXPR = (
    "CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END"
)


def all_birds_sql(
    birds: str = "birds",
    sites: str = "sites",
    filter_expr: str = "valid <> 0",
    count_expr: str = COUNT_EXPR,
) -> str:
    """Build the `all_birds` query from the given relations and SQL expressions."""
    return f"""
    SELECT b.sub_id AS checklist_id, b.obs_id AS observation_id, b.loc_id, b.latitude, b.longitude,
           b.subnational1_code[:2] AS country, b.subnational1_code[-2:] AS region,
           make_date(b.year, b.month, b.day) AS obs_date, b.species_code, {count_expr} AS species_count,
           b.valid AS is_valid, b.reviewed AS is_reviewed, n.american_english_name AS bird_name, s.nearby_feeders,
           {POPULATION_EXPR} AS population_city, {SITE_SIZE_LABEL_EXPR} AS survey_site_size
    FROM {birds} b
    JOIN {sites} s ON s.loc_id = b.loc_id AND s.proj_period_id = b.proj_period_id
    JOIN species n ON n.species_code = b.species_code
    WHERE {filter_expr}"""


ALL_BIRDS_SQL = all_birds_sql()
MODEL_CTE = f"model AS MATERIALIZED ({ALL_BIRDS_SQL})"
HASHTAGS_CTE = r"""uses AS (
    SELECT post_id, created_at,
           lower(unnest(regexp_extract_all(content, '(?:^|[^\p{L}\p{N}_&/])#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM posts)"""
YEARLY_TOTALS_SQL = """
    SELECT year(obs_date) AS year, bird_name, country, region, sum(species_count)::BIGINT AS species_count
    FROM model GROUP BY 1, 2, 3, 4"""

TOP_BIRDS_BY_YEAR_SQL = (
    f"WITH {MODEL_CTE} {YEARLY_TOTALS_SQL} ORDER BY 1 NULLS LAST, 5 DESC NULLS LAST"
)

DAILY_TICKETS_SQL = (
    "SELECT created_at, channel, count(*) AS num_tickets FROM tickets GROUP BY 1, 2"
)

COUNT_BIRDS_SQL = f"""
WITH {MODEL_CTE}
SELECT make_date(year(obs_date), 1, 1) AS obs_year, count(DISTINCT checklist_id) AS n_checklists,
       count(DISTINCT observation_id) AS n_observations, sum(species_count)::BIGINT AS total_species
FROM model GROUP BY 1 ORDER BY obs_year DESC NULLS LAST"""

TOP_TOOTS_SQL = f"""
WITH {HASHTAGS_CTE}
SELECT hashtag, count(DISTINCT post_id) AS count FROM uses GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

QUAIL_SQL = f"""
WITH {MODEL_CTE}
SELECT make_date(year(obs_date), month(obs_date), 1) AS obs_month, region, sum(species_count)::BIGINT AS species_count
FROM model WHERE bird_name = 'California Quail' GROUP BY 1, 2"""

TOP_STATES_SQL = f"""
WITH {MODEL_CTE}
SELECT country, region, sum(species_count)::BIGINT AS total_count
FROM model GROUP BY 1, 2 ORDER BY total_count DESC NULLS LAST, country NULLS LAST, region NULLS LAST LIMIT 10"""

REGIONAL_BIRDS_SQL = f"""
WITH {MODEL_CTE}
SELECT country, region, bird_name, sum(species_count)::BIGINT AS total_count
FROM model WHERE region IN ('CA', 'ON', 'NY', 'PA', 'VA') GROUP BY country, region, bird_name
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_count DESC NULLS LAST, country, bird_name) <= 5"""

TABLE_SEARCH_SQL = f"""
WITH {MODEL_CTE}
SELECT * FROM model
WHERE contains(lower(concat_ws(' ', checklist_id, observation_id, loc_id, country, region, species_code, bird_name,
                               nearby_feeders, population_city, survey_site_size)), 'ca')"""

HEADLINE_METRICS_SQL = f"""
WITH series AS (
    SELECT obs_year, unnest(['n_checklists', 'n_observations', 'total_species']) AS metric,
           unnest([n_checklists, n_observations, total_species]) AS metric_value
    FROM ({COUNT_BIRDS_SQL}) WHERE obs_year IS NOT NULL)
SELECT s.metric, s.obs_year, s.metric_value, l.obs_year AS latest_period, l.metric_value AS latest_value
FROM series s JOIN series l ON l.metric = s.metric AND l.obs_year = (SELECT max(obs_year) FROM series)"""

MODELS_BUILD_SQL = f"""
SELECT 'all_birds' AS model_name, count(*) AS num_rows, 16::BIGINT AS column_count, sum(species_count)::BIGINT AS total
FROM ({ALL_BIRDS_SQL})
UNION ALL SELECT 'top_birds_by_year', count(*), 5, sum(species_count)::BIGINT FROM ({TOP_BIRDS_BY_YEAR_SQL})
UNION ALL SELECT 'daily_tickets', count(*), 3, sum(num_tickets)::BIGINT FROM ({DAILY_TICKETS_SQL})"""

REPORT_BUILD_SQL = f"""
SELECT 'birds_preview' AS dataset, least(count(*), 600) AS num_rows, NULL::BIGINT AS total FROM ({ALL_BIRDS_SQL})
UNION ALL SELECT 'count_birds', count(*), sum(total_species)::BIGINT FROM ({COUNT_BIRDS_SQL})
UNION ALL SELECT 'top_toots', count(*), sum(count)::BIGINT FROM ({TOP_TOOTS_SQL})
UNION ALL SELECT 'quail', count(*), sum(species_count)::BIGINT FROM ({QUAIL_SQL})
UNION ALL SELECT 'top_states', count(*), sum(total_count)::BIGINT FROM ({TOP_STATES_SQL})
UNION ALL SELECT 'regional_birds', count(*), sum(total_count)::BIGINT FROM ({REGIONAL_BIRDS_SQL})"""

PARQUET_STAGE_LOAD_SQL = "SELECT * FROM tickets"

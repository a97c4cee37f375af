"""Independent DuckDB SQL reference implementations of the jobs in `queries`, written against the source tables.

They follow the definitions directly, using all-pairs comparisons where simplest, and are only suitable for small tables.
"""

from tallywing.plans.queries_sql import (
    MODEL_CTE,
    VALID_DATE_EXPR,
    HASHTAGS_CTE,
    YEARLY_TOTALS_SQL,
)

DATED_CTE = """dated AS (
    SELECT *, year(obs_date) AS year FROM model WHERE checklist_id IS NOT NULL AND obs_date IS NOT NULL)"""
_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)"
_CHECKLIST_SPECIES_CTE = "listed AS (SELECT DISTINCT checklist_id, species_code FROM model WHERE checklist_id IS NOT NULL)"
_SITE_DISTANCES_CTE = f"""
positions AS (
    SELECT loc_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM birds WHERE loc_id IS NOT NULL AND {_VALID_COORDINATES} GROUP BY loc_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY loc_id ORDER BY count(*) DESC, latitude, longitude) = 1),
distances AS MATERIALIZED (
    SELECT a.loc_id, b.loc_id AS neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
           ))))::BIGINT AS distance_m
    FROM positions a JOIN positions b ON a.loc_id <> b.loc_id AND b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE distance_m <= 50000)"""

CHECKLIST_SUMMARY_SQL = f"""
WITH {MODEL_CTE},
summed AS (
    SELECT *, sum(species_count) OVER (PARTITION BY checklist_id, species_code) AS individuals
    FROM model WHERE checklist_id IS NOT NULL)
SELECT checklist_id, min(loc_id) AS loc_id, min(obs_date) AS obs_date, count(DISTINCT species_code) AS n_species,
       sum(species_count)::BIGINT AS total_count,
       first(species_code ORDER BY individuals DESC NULLS LAST, species_code) AS top_species_code
FROM summed GROUP BY 1"""

SPECIES_REPORTING_RATE_SQL = f"""
WITH {MODEL_CTE}, {DATED_CTE},
areas AS (SELECT *, count(DISTINCT checklist_id) OVER (PARTITION BY year, country, region) AS n_checklists FROM dated)
SELECT year, country, region, species_code, count(DISTINCT checklist_id) AS n_reporting, n_checklists,
       n_reporting / n_checklists AS reporting_rate,
       coalesce(sum(species_count), 0) / n_checklists AS count_per_checklist
FROM areas GROUP BY year, country, region, species_code, n_checklists"""

ZERO_FILLED_COUNTS_SQL = f"""
WITH {MODEL_CTE}, {DATED_CTE},
sums AS (
    SELECT loc_id, year, checklist_id, species_code, true AS found, sum(species_count)::BIGINT AS total
    FROM dated GROUP BY ALL)
SELECT loc_id, year, checklist_id, species_code, found IS NOT NULL AS reported,
       CASE WHEN found THEN total ELSE 0 END AS species_count
FROM (SELECT DISTINCT loc_id, year, checklist_id FROM dated)
JOIN (SELECT DISTINCT loc_id, year, species_code FROM dated) USING (loc_id, year)
LEFT JOIN sums USING (loc_id, year, checklist_id, species_code)"""

SPECIES_COOCCURRENCE_SQL = f"""
WITH {MODEL_CTE}, {_CHECKLIST_SPECIES_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY species_code) AS n FROM listed)
SELECT a.species_code AS species_a, b.species_code AS species_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT checklist_id) FROM listed) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.checklist_id = b.checklist_id AND a.species_code < b.species_code
GROUP BY a.species_code, b.species_code, a.n, b.n"""

SPECIES_ITEMSETS_SQL = f"""
WITH RECURSIVE {MODEL_CTE}, {_CHECKLIST_SPECIES_CTE},
occurrences AS (
    SELECT DISTINCT []::VARCHAR[] AS codes, checklist_id FROM listed
    UNION ALL
    SELECT list_append(o.codes, l.species_code), o.checklist_id
    FROM occurrences o JOIN listed l ON l.checklist_id = o.checklist_id
    WHERE len(o.codes) = 0 OR l.species_code > o.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY o.codes, l.species_code)
            >= greatest(20, 0.03 * (SELECT count(DISTINCT checklist_id) FROM listed)))
SELECT array_to_string(codes, '|') AS species_codes, len(codes)::INTEGER AS set_size, count(*) AS n_checklists
FROM occurrences WHERE len(codes) > 0 GROUP BY codes"""

SPECIES_YEAR_OVER_YEAR_SQL = f"""
WITH {MODEL_CTE},
ranked AS (
    SELECT *, CASE WHEN species_count IS NOT NULL
                   THEN rank() OVER (PARTITION BY year, country, region ORDER BY species_count DESC NULLS LAST)
              END AS count_rank
    FROM ({YEARLY_TOTALS_SQL}) WHERE year IS NOT NULL)
SELECT r.*, p.species_count AS previous_count, p.count_rank AS previous_rank,
       (r.species_count - p.species_count) / nullif(p.species_count, 0) AS growth
FROM ranked r LEFT JOIN ranked p ON p.year = r.year - 1 AND p.bird_name IS NOT DISTINCT FROM r.bird_name
    AND p.country IS NOT DISTINCT FROM r.country AND p.region IS NOT DISTINCT FROM r.region"""

REGIONAL_DIVERSITY_SQL = f"""
WITH {MODEL_CTE},
shares AS (
    SELECT year(obs_date) AS year, country, region, sum(species_count) AS individuals,
           sum(species_count) / sum(sum(species_count)) OVER (PARTITION BY year(obs_date), country, region) AS p
    FROM model WHERE obs_date IS NOT NULL AND species_count > 0 GROUP BY year(obs_date), country, region, species_code)
SELECT year, country, region, sum(individuals)::BIGINT AS total_count, count(*) AS richness,
       0 - sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson
FROM shares GROUP BY 1, 2, 3"""

HABITAT_CUBE_SQL = f"""
WITH {MODEL_CTE}
SELECT bird_name, population_city, survey_site_size, nearby_feeders,
       grouping(population_city, survey_site_size, nearby_feeders)::INTEGER AS rolled_up,
       count(DISTINCT loc_id) AS n_sites, count(DISTINCT checklist_id) AS n_checklists,
       sum(species_count)::BIGINT AS total_count
FROM model GROUP BY bird_name, CUBE (population_city, survey_site_size, nearby_feeders)"""

SEASON_ARRIVAL_DATES_SQL = f"""
WITH {MODEL_CTE},
arrivals AS (
    SELECT year(obs_date + INTERVAL 6 MONTH) AS season, country, region, species_code, loc_id,
           min(obs_date) AS arrival, max(obs_date) AS departure
    FROM model WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT season, country, region, species_code, count(*) AS n_sites, min(arrival) AS first_arrival,
       list_sort(list(arrival))[(count(*) + 1) // 2] AS median_arrival, max(departure) AS last_seen
FROM arrivals GROUP BY 1, 2, 3, 4"""

RANGE_SHIFT_SQL = f"""
WITH {MODEL_CTE},
ranges AS (
    SELECT species_code, year, count(*) AS n_sites, avg(latitude) AS mean_latitude,
           list_sort(list(latitude))[(count(*) + 9) // 10] AS south_edge,
           list_sort(list(latitude))[(count(*) * 9 + 9) // 10] AS north_edge
    FROM (SELECT species_code, year(obs_date) AS year, loc_id, max(latitude) AS latitude
          FROM model WHERE obs_date IS NOT NULL AND {_VALID_COORDINATES} GROUP BY ALL)
    GROUP BY 1, 2)
SELECT r.*, r.mean_latitude - p.mean_latitude AS north_shift
FROM ranges r LEFT JOIN ranges p ON p.species_code = r.species_code AND p.year = r.year - 1"""

FLOCK_SIZE_QUANTILES_SQL = f"""
WITH {MODEL_CTE}
SELECT species_code, n AS num_rows, counts[1] AS min_count, counts[n] AS max_count, counts[(n + 1) // 2] AS p50,
       counts[(n * 9 + 9) // 10] AS p90, counts[(n * 99 + 99) // 100] AS p99
FROM (SELECT species_code, count(*) AS n, list_sort(list(species_count)) AS counts
      FROM model WHERE species_count IS NOT NULL GROUP BY 1)"""

SITE_RETENTION_SQL = """
WITH active AS (
    SELECT *, min(proj_period_id) OVER (PARTITION BY loc_id) AS first_period
    FROM (SELECT DISTINCT loc_id, proj_period_id FROM birds WHERE loc_id IS NOT NULL AND proj_period_id IS NOT NULL)),
cohorts AS (SELECT first_period, count(DISTINCT loc_id) AS cohort_size FROM active GROUP BY 1)
SELECT first_period, proj_period_id, count(*) AS n_sites, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (first_period) GROUP BY first_period, proj_period_id, cohort_size"""

GRID_DENSITY_SQL = f"""
WITH {MODEL_CTE}
SELECT year(obs_date) AS year, floor(latitude * 2)::INTEGER AS cell_lat, floor(longitude * 2)::INTEGER AS cell_lon,
       count(DISTINCT loc_id) AS n_sites, count(DISTINCT checklist_id) AS n_checklists,
       count(DISTINCT species_code) AS n_species, sum(species_count)::BIGINT AS total_count
FROM model WHERE obs_date IS NOT NULL AND {_VALID_COORDINATES} GROUP BY 1, 2, 3"""

NEAREST_SITES_SQL = f"""
WITH {_SITE_DISTANCES_CTE}
SELECT loc_id, (row_number() OVER (PARTITION BY loc_id ORDER BY distance_m, neighbour_id))::INTEGER AS neighbour_rank,
       neighbour_id, distance_m
FROM distances QUALIFY neighbour_rank <= 5"""

SITE_CLUSTERS_SQL = f"""
WITH RECURSIVE {_SITE_DISTANCES_CTE},
links AS MATERIALIZED (SELECT * FROM distances WHERE distance_m <= 500),
reached AS (
    SELECT loc_id, loc_id AS other FROM positions
    UNION SELECT r.loc_id, l.neighbour_id FROM reached r JOIN links l ON l.loc_id = r.other)
SELECT loc_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1"""

SIGHTING_CORROBORATION_SQL = f"""
WITH {_SITE_DISTANCES_CTE},
sightings AS (
    SELECT DISTINCT loc_id, species_code, {VALID_DATE_EXPR} AS obs_date, valid <> 0 AS accepted
    FROM birds WHERE species_code IS NOT NULL AND obs_date IS NOT NULL AND loc_id IN (SELECT loc_id FROM positions)),
witnesses AS (
    SELECT r.loc_id, r.species_code, r.obs_date, d.neighbour_id, d.distance_m
    FROM sightings r JOIN distances d ON d.loc_id = r.loc_id
    JOIN sightings w ON w.loc_id = d.neighbour_id AND w.species_code = r.species_code
    WHERE NOT r.accepted AND w.accepted AND abs(w.obs_date - r.obs_date) <= 7)
SELECT loc_id, species_code, obs_date, count(DISTINCT neighbour_id) AS n_witnesses, min(distance_m) AS nearest_m
FROM sightings LEFT JOIN witnesses USING (loc_id, species_code, obs_date) WHERE NOT accepted GROUP BY 1, 2, 3"""

HASHTAG_WEEKLY_TRENDS_SQL = f"""
WITH {HASHTAGS_CTE},
weekly AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, hashtag, count(DISTINCT post_id) AS n_posts
    FROM uses GROUP BY 1, 2),
gains AS (
    SELECT w.*, coalesce(p.n_posts, 0) AS previous_posts, w.n_posts - coalesce(p.n_posts, 0) AS gain
    FROM weekly w LEFT JOIN weekly p ON p.hashtag = w.hashtag AND p.week_start = w.week_start - 7)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, hashtag))::INTEGER AS trend_rank,
       hashtag, n_posts, previous_posts, gain
FROM gains QUALIFY trend_rank <= 5"""

HASHTAG_HEAVY_HITTERS_SQL = f"""
WITH {HASHTAGS_CTE}
SELECT * FROM (SELECT hashtag, count(DISTINCT post_id) AS n_posts FROM uses GROUP BY 1)
QUALIFY n_posts >= 0.005 * sum(n_posts) OVER ()"""

SPECIES_MENTIONS_SQL = rf"""
WITH {MODEL_CTE},
names AS (
    SELECT DISTINCT american_english_name AS bird_name, lower(trim(american_english_name, ' ')) AS phrase
    FROM species WHERE american_english_name IS NOT NULL),
containing AS MATERIALIZED (
    SELECT * FROM names JOIN (SELECT post_id, lower(content) AS text FROM posts) ON contains(text, phrase)
    WHERE phrase <> '')
SELECT bird_name,
       (SELECT count(DISTINCT post_id) FROM containing c WHERE c.bird_name = n.bird_name
        AND regexp_matches(text, '(^|[^\pL\pN])' || regexp_escape(c.phrase) || '($|[^\pL\pN])')) AS n_posts,
       (SELECT sum(species_count)::BIGINT FROM model m WHERE m.bird_name = n.bird_name) AS total_count
FROM names n"""

TOOT_THREADS_SQL = """
WITH RECURSIVE links AS (SELECT post_id, min(in_reply_to_id) AS parent FROM posts GROUP BY 1),
traced AS (
    SELECT post_id, post_id AS root_id, 0::BIGINT AS depth
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT post_id FROM links)
    UNION ALL SELECT l.post_id, t.root_id, t.depth + 1 FROM traced t JOIN links l ON l.parent = t.post_id)
SELECT post_id, root_id, depth, thread_size
FROM links LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM traced) USING (post_id)"""

TICKET_CALENDAR_SQL = """
WITH dated AS (SELECT created_at::DATE AS created_on, channel FROM tickets WHERE created_at IS NOT NULL),
calendar AS (
    SELECT channel,
           unnest((SELECT generate_series(min(created_on), max(created_on), INTERVAL 1 DAY) FROM dated))::DATE AS day
    FROM (SELECT DISTINCT channel FROM dated))
SELECT c.day AS ticket_day, c.channel, count(d.created_on) AS num_tickets,
       avg(count(d.created_on)) OVER (PARTITION BY c.channel ORDER BY c.day ROWS 6 PRECEDING) AS mean_7d
FROM calendar c LEFT JOIN dated d ON d.created_on = c.day AND d.channel IS NOT DISTINCT FROM c.channel
GROUP BY c.day, c.channel"""

TICKET_PRIOR_EVENTS_SQL = """
SELECT t.id AS ticket_id, first(e.id ORDER BY e.occurred_at DESC, e.id DESC) AS last_event_id,
       first(e.event_name ORDER BY e.occurred_at DESC, e.id DESC) AS last_event_name,
       max(e.occurred_at) AS last_event_at,
       count(*) FILTER (e.occurred_at >= t.created_at - INTERVAL 1 HOUR) AS events_last_hour
FROM tickets t LEFT JOIN app_events e ON e.user_id = t.user_id AND e.occurred_at <= t.created_at
GROUP BY t.id"""

EVENT_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM app_events WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY occurred_at, id) AS session_no FROM marked),
sessions AS (
    SELECT user_id, session_no, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
           first(event_name ORDER BY occurred_at, id) AS first_event,
           last(event_name ORDER BY occurred_at, id) AS last_event,
           count(*) AS num_events, count(*) FILTER (event_name = 'error') AS num_errors
    FROM numbered GROUP BY 1, 2)
SELECT *, (SELECT count(*) FROM tickets t WHERE t.user_id = s.user_id
           AND t.created_at BETWEEN s.started_at AND s.ended_at + INTERVAL 30 MINUTE) AS num_tickets
FROM sessions s"""

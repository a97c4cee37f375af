"""Analytics jobs that run against a single data directory. Any data they write goes to the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallywing.analytics import checklists, sites, social, species, summaries, support
from tallywing.plans.models import read_all_birds
from tallywing.session import tasks_sized_for
from tallywing.sources.datasets import read_table, read_tables
from tallywing.sources.warehouse import Warehouse


def checklist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checklist's site, date, species richness, total count and most abundant species."""
    return checklists.summarize_checklists(read_all_birds(spark, data_dir))


def species_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of checklists that report each species, per region and year."""
    return checklists.compute_reporting_rates(read_all_birds(spark, data_dir))


def zero_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the counts of species missing from a checklist but reported at its site in the same year."""
    return checklists.zero_fill_counts(read_all_birds(spark, data_dir))


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of species that co-occur on a checklist."""
    return checklists.compute_species_cooccurrence(read_all_birds(spark, data_dir))


def species_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of species reported on the same checklist."""
    with tasks_sized_for(read_table(spark, data_dir, "birds")):
        return checklists.find_frequent_itemsets(read_all_birds(spark, data_dir))


def species_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each species' regional total and rank with the previous year."""
    return species.compute_year_over_year(read_all_birds(spark, data_dir))


def regional_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness and diversity per region and year."""
    return species.compute_regional_diversity(read_all_birds(spark, data_dir))


def habitat_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of each species' counts over the site attributes, including all subtotals."""
    return species.build_habitat_cube(read_all_birds(spark, data_dir))


def season_arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival and last-seen dates per species, region and winter season."""
    return species.compute_arrival_dates(read_all_birds(spark, data_dir))


def range_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' mean latitude and range edges by year."""
    return species.compute_range_shift(read_all_birds(spark, data_dir))


def count_birds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of checklists and observations per year."""
    return summaries.approximate_yearly_counts(read_all_birds(spark, data_dir))


def site_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly site sketches and merge them to estimate distinct sites per species by month, year and all time."""
    warehouse = Warehouse.scratch(spark, "reach")
    warehouse.replace(
        "monthly_site_sketches",
        summaries.monthly_site_sketches(read_all_birds(spark, data_dir)),
    )
    return summaries.estimate_site_reach(warehouse.read("monthly_site_sketches"))


def flock_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, p50, p90 and p99 flock size per species."""
    return summaries.compute_flock_size_quantiles(read_all_birds(spark, data_dir))


def site_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site retention per season, with cohorts defined by each site's first season."""
    return sites.compute_site_retention(read_table(spark, data_dir, "birds"))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survey effort, species richness and total count per year and half-degree grid cell."""
    return sites.compute_grid_density(read_all_birds(spark, data_dir))


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's five nearest neighbours within 50 km."""
    return sites.find_nearest_sites(read_table(spark, data_dir, "birds"))


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites using single linkage with a 500 m distance threshold."""
    return sites.site_clusters(read_table(spark, data_dir, "birds"))


def sighting_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rejected sighting, count other sites with an accepted sighting of the species within 50 km and 7 days."""
    return sites.corroborate_rejections(read_table(spark, data_dir, "birds"))


def hashtag_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's top five hashtags by week-over-week increase in posts."""
    return social.find_trending_hashtags(read_table(spark, data_dir, "posts"))


def hashtag_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags that account for at least 0.5% of all hashtag uses."""
    return social.find_frequent_hashtags(read_table(spark, data_dir, "posts"))


def species_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of posts mentioning each species, along with its total observed count."""
    return social.count_species_mentions(
        *read_tables(spark, data_dir, "species", "posts"),
        read_all_birds(spark, data_dir)
    )


def toot_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the thread root of every post."""
    return social.resolve_thread_roots(read_table(spark, data_dir, "posts"))


def ticket_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ticket counts per channel, with missing days zero-filled and a seven-day rolling mean."""
    return support.count_daily_tickets(read_table(spark, data_dir, "tickets"))


def ticket_prior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its user's latest event as of the ticket's creation time."""
    return support.join_prior_events(
        *read_tables(spark, data_dir, "tickets", "app_events")
    )


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and count the errors and tickets in each session."""
    return support.sessionize_events(
        *read_tables(spark, data_dir, "app_events", "tickets")
    )

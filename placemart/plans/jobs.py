"""Runnable jobs: each takes a session and the folder of raw input tables and
returns the result as a DataFrame.

Jobs whose product is a stored table (staged tables, links, marts) write it
below the session's shared scratch folder and return the written table read
back, so the result a caller sees is what was stored.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placemart.functions.grid import hex_cell
from placemart.operators import learned_links, linkage
from placemart.plans import (certificate_history, comparables, corrections, crime, hotspots, income, intake, map_lookup,
                             neighbourhoods, price_income, price_index, property_numbers, reports, staging, summaries,
                             transactions)
from placemart.plans import crime_forecast as forecasts
from placemart.plans import price_estimates as estimates
from placemart.plans import property_groups as groups
from placemart.plans.workspace import Workspace
from placemart.session import materialise, new_scratch_folder
from placemart.sources.sinks import gather, read_mart, write_mart, write_report, write_stage
from placemart.sources.tables import preflight


log = logging.getLogger(__name__)


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_scratch_folder(spark, label)
    write_stage(df, path)
    return spark.read.parquet(path).select(*df.columns)


def _stored_kept(spark: SparkSession, df: DataFrame, keep: Column, label: str) -> DataFrame:
    """Store the rows that satisfy ``keep``; log how many were read, kept and dropped on the way."""
    seen = Observation(label)
    counted = df.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(keep).alias("kept"))
    stored = _stored(spark, counted.where(keep), label)
    log.info("%s: %d rows read, %d kept, %d dropped", label, seen.get["read"], seen.get["kept"],
             seen.get["read"] - seen.get["kept"])
    return stored


def _stored_mart(spark: SparkSession, df: DataFrame, label: str, partition_by: str, sort_by=(),
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    path = new_scratch_folder(spark, label)
    write_mart(df, path, partition_by, sort_by, finish=finish)
    return _read_back(spark, path, finish(df) if finish else df)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    types = dict(like.dtypes)
    back = read_mart(spark, path, like.columns)
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in like.columns])


# staging
def staged_sales(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Workspace(spark, root).staged_sales, "staged-sales")


def staged_certificates(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Workspace(spark, root).staged_certificates, "staged-certificates")


def staged_postcodes(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Workspace(spark, root).staged_postcodes, "staged-postcodes")


def staged_crime(spark: SparkSession, root: str) -> DataFrame:
    return _stored_kept(spark, staging.typed_crime(Workspace(spark, root).src.crime_reports), staging.located(),
                        "staged-crime")


def staged_crime_selected(spark: SparkSession, root: str,
                          types=("Shop theft", "Violent offence")) -> DataFrame:
    return staging.stage_crime(Workspace(spark, root).src.crime_reports, list(types))


def _warn_of_implausible_incomes(ws: Workspace) -> None:
    for r in income.release_plausibility(ws.survey_records).where(~F.col("plausible")).collect():  # a row per release
        log.warning("release %r: middle income %s is implausible", r["release"], r["sample_income"])


def intake_losses(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and lost per source during staging, with the reason."""
    ws = Workspace(spark, root)
    _warn_of_implausible_incomes(ws)
    src = ws.src
    losses = _stored(spark, intake.intake_losses(src.price_paid, src.energy_certs, src.postcode_dir, src.crime_reports,
                                                 src.income_cells, src.msoa_lookup), "intake-losses")
    for r in losses.collect():  # a few rows per source
        log.info("%s, %s: %d rows", r["source"], r["outcome"], r["n"])
    return losses


def staged_income(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    _warn_of_implausible_incomes(ws)
    return _stored(spark, ws.staged_income, "staged-income")


def sales_after_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction once with its valid values; all rows of contradictory ones go to a table of their own."""
    raw = Workspace(spark, root).src.price_paid
    corrected = _stored(spark, corrections.sales_after_corrections(raw), "corrected-sales")
    conflicts = corrected.where("state = 'conflict'").select("transaction_id")
    quarantine = new_scratch_folder(spark, "conflicting-sales")
    write_stage(raw.join(conflicts, "transaction_id", "left_semi"), quarantine)
    log.info("rows of conflicting transactions are set aside in %s", quarantine)
    return corrected


def key_quality(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.key_quality(ws.staged_sales, ws.staged_certificates)


def geocode_misses(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.geocode_misses(ws.staged_sales, ws.staged_postcodes)


def property_groups(spark: SparkSession, root: str) -> DataFrame:
    """Sales and certificates grouped by property, through shared addresses and property numbers."""
    src = Workspace(spark, root).src
    return groups.property_groups(staging.stage_sales(src.price_paid), staging.all_certificates(src.energy_certs))


# linkage
def exact_links(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).exact_links


def unlinked_sales(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).unlinked_sales


def fuzzy_links(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).fuzzy_links


def fuzzy_candidates(spark: SparkSession, root: str, threshold: float = linkage.DEFAULT_THRESHOLD) -> DataFrame:
    ws = Workspace(spark, root, threshold=threshold)
    return linkage.candidate_pairs(ws.unlinked_sales, ws.scored_pairs)


def sale_certificate_links(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).links


def number_first_links(spark: SparkSession, root: str) -> DataFrame:
    """The match cascade with known property numbers tried before addresses."""
    ws = Workspace(spark, root)
    links = _stored(spark, property_numbers.number_first_links(ws.links, ws.staged_certificates,
                                                               ws.src.table("sale_uprns")), "number-first-links")
    for r in links.groupBy("match_type").count().collect():  # at most four rows
        log.info("%s links: %d", r["match_type"], r["count"])
    return links


def address_link_accuracy(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return property_numbers.address_link_accuracy(ws.links, ws.staged_certificates, ws.src.table("sale_uprns"))


def learned_weight_links(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Link sales to certificates by weights learned from their addresses and stored in ``folder`` for later deliveries.

    Known property numbers only measure the result, beside that of the fixed similarity threshold."""
    ws = Workspace(spark, root)
    keys = materialise(learned_links.sale_addresses(ws.staged_sales))
    certs = materialise(ws.staged_certificates.select("lmk_key", "postcode", "addr_key", "property_type", "uprn"))
    pairs = materialise(learned_links.compared_pairs(keys, certs))
    model = learned_links.learn_weights(learned_links.pattern_counts(pairs, keys, certs))
    folder = folder or new_scratch_folder(spark, "link-weights")
    write_stage(learned_links.weight_table(spark, model), folder)
    links = _stored(spark, learned_links.best_links(keys, certs, pairs, model), "learned-links")
    typed = links.select("transaction_id", "lmk_key", F.when(F.col("lmk_key").isNull(), "unmatched").otherwise("learned").alias("match_type"),
                         F.col("probability").alias("match_score"))
    fixed = linkage.link_cascade(keys, certs, known=linkage.address_links(keys, certs))  # of the stored addresses: none is staged again
    errors = [property_numbers.link_error(found, certs, ws.src.table("sale_uprns")) for found in (typed, fixed)]
    log.info("error of learned links %s, of the fixed threshold %s; weights saved in %s", *errors, folder)
    return links


def rating_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the certificate of its home that was in force on the day."""
    ws = Workspace(spark, root)
    return certificate_history.rating_at_sale(ws.staged_sales, ws.address_links, ws.staged_certificates,
                                              staging.typed_certificates(ws.src.energy_certs))


def sale_energy_details(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return transactions.sale_energy_details(ws.links, ws.staged_certificates)


def unmatched_postcodes(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.unmatched_postcodes(ws.links, ws.sale_keys)


# enrichment and transaction mart
def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).enriched_sales


def transactions_mart(spark: SparkSession, root: str, certificate_columns: Sequence[str] = ()) -> DataFrame:
    """The transaction mart, with further certificate columns (``transactions.ENERGY_DETAILS``) on request."""
    ws = Workspace(spark, root)
    enriched = transactions.enrich_sales(ws.staged_sales, ws.address_links, ws.staged_certificates, ws.staged_postcodes,
                                         certificate_columns)
    return _stored_mart(spark, transactions.without_derived(enriched), "transactions-mart", "transfer_year", ["transaction_id"],
                        finish=transactions.finished_mart)


def map_windows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the mart for a map in ``folder``; answer one window per region, around its busiest cell."""
    folder = folder or new_scratch_folder(spark, "map")
    ws = Workspace(spark, root)
    sold = ws.staged_sales.groupBy("postcode").count().join(ws.staged_postcodes, "postcode", "left")
    cell = {"cell_r7": hex_cell("lat", "lon", 7)}
    map_lookup.store_for_map(transactions.without_derived(ws.enriched_sales).withColumns(cell), folder,
                             counts=sold.withColumns(cell).groupBy("cell_r7").agg(F.sum("count").alias("count")),
                             finish=lambda moved: transactions.finished_mart(moved.drop("cell_r7")))
    requests = map_lookup.busiest_cells(spark.read.parquet(f"{folder}/rows"))
    found = map_lookup.files_of_windows(spark, folder, requests)
    for r in found:  # one per region
        log.info("window of %s around %s: %.1f %% of the stored rows read", r["request_rgn"], r["centre"], 100 * r["share"])
    return map_lookup.answer_windows(spark, folder, found).select(
        "request_rgn", "transaction_id", "price", "transfer_date", "postcode", "property_type", "current_energy_rating",
        "total_floor_area", "lat", "lon", "cell_r7", "cell_r10")


def neighbourhood_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales, energy efficiency, incidents and incomes per middle-layer area and year."""
    ws = Workspace(spark, root)
    profile = neighbourhoods.neighbourhood_profile(ws.transactions_mart, ws.staged_crime, ws.staged_postcodes, ws.income_filled)
    return _stored_mart(spark, profile, "neighbourhoods", "year", ["msoa21"])


def price_estimates(spark: SparkSession, root: str, first_year: int = 2025, folder: str | None = None) -> DataFrame:
    """Estimate the price of each sale from ``first_year`` on with a model of all earlier sales, saved in ``folder``."""
    mart = transactions_mart(spark, root)
    model = estimates.learn(mart.where(F.col("transfer_year") < first_year))
    folder = folder or new_scratch_folder(spark, "price-model")
    model.write().overwrite().save(folder)
    later = mart.where((F.col("transfer_year") >= first_year) & (F.col("price") > price_income.MIN_PRICE))
    found = _stored(spark, estimates.estimate(model, later), "price-estimates")
    errors = estimates.median_errors(found, mart.where(F.col("transfer_year") == first_year - 1)).first()
    log.info("median error %s, of the plain guess %s; model saved in %s", errors["model"], errors["plain_guess"], folder)
    return found.select("transaction_id", "transfer_date", "price", "estimated_price")


def transactions_mart_read_back(spark: SparkSession, root: str) -> DataFrame:
    """Write the mart twice into one folder, then read it back from the folder.

    The enriched sales are gathered by year and stored once, for both writes."""
    ws = Workspace(spark, root)
    path = new_scratch_folder(spark, "transactions-mart")
    mart = transactions.transactions_mart(materialise(gather(ws.enriched_sales, "transfer_year")))
    write_mart(mart, path, "transfer_year", ["transaction_id"], gathered=True)
    write_mart(mart, path, "transfer_year", ["transaction_id"], gathered=True)
    back = _read_back(spark, path, mart)
    return back.select("transaction_id", "price", "transfer_date", "transfer_year", "match_type", "lmk_key",
                       "rgn", "cell_r9")


def match_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the match report to ``path`` as one JSON object with null fields kept, and read it back."""
    ws = Workspace(spark, root)
    report = reports.match_report(ws.transactions_mart, ws.crime_long)
    path = path or new_scratch_folder(spark, "match-report")
    write_report(report, path)
    return spark.read.schema(report.schema).json(path)


def match_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.match_rates(Workspace(spark, root).enriched_sales)


def match_rates_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.match_rates_by_type(Workspace(spark, root).enriched_sales)


def fuzzy_score_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.fuzzy_score_bands(Workspace(spark, root).enriched_sales)


def rating_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_mix(Workspace(spark, root).enriched_sales)


def price_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_stats(Workspace(spark, root).located_sales)


def price_per_floor_area(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_per_floor_area(Workspace(spark, root).enriched_sales)


def new_build_premium(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_build_premium(Workspace(spark, root).located_sales)


def certificate_before_sale_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.certificate_before_sale_share(Workspace(spark, root).enriched_sales)


def certificates_per_property(spark: SparkSession, root: str) -> DataFrame:
    return reports.certificates_per_property(Workspace(spark, root).src.energy_certs)


def repeat_sales(spark: SparkSession, root: str) -> DataFrame:
    raw = Workspace(spark, root).src.price_paid
    return reports.repeat_sales(staging.stage_sales(raw.where(F.col("record_status") == "A")))


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-sales price index per region and year from consecutive sales of one address."""
    ws = Workspace(spark, root)
    pairs = reports.repeat_sales(staging.stage_sales(ws.src.price_paid.where(F.col("record_status") == "A")))
    return price_index.repeat_sales_index(pairs, ws.staged_postcodes)


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest earlier sales of the same kind of home for every valid sale."""
    ws = Workspace(spark, root)
    corrected = corrections.sales_after_corrections(ws.src.price_paid, ["property_type"])
    return comparables.comparable_sales(materialise(comparables.placed_sales(corrected, ws.postcode_cells, price_income.MIN_PRICE)))


# grid
def postcode_cells(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).postcode_cells


def cell_parents(spark: SparkSession, root: str) -> DataFrame:
    return reports.cell_parents(Workspace(spark, root).postcode_cells)


def cell_coverage(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.cell_coverage(ws.located_sales, crime.incidents_with_cells(ws.staged_crime))


def postcode_grid_density(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.postcode_grid_density(ws.postcode_cells, ws.located_sales)


def sales_by_cell_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_cell_year(Workspace(spark, root).located_sales)


def median_price_by_cell_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_price_by_cell_approx(Workspace(spark, root).located_sales)


def rolling_price_medians(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Median prices of all twelve-month spans per area, from monthly summaries stored in ``folder``."""
    folder = folder or new_scratch_folder(spark, "price-summaries")
    sales = Workspace(spark, root).located_sales.where(F.col("price") > price_income.MIN_PRICE)
    summaries.store_price_summaries(sales, folder)
    return summaries.rolling_medians(spark, folder)


def crime_place_overlap(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Which incident types strike the same places, per year, from monthly summaries stored in ``folder``."""
    folder = folder or new_scratch_folder(spark, "place-summaries")
    summaries.store_place_summaries(Workspace(spark, root).crime_cells, folder)
    return summaries.place_overlap(spark.read.parquet(folder), F.year("month")).withColumnRenamed("span", "year")


def sale_crime_context(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.sale_crime_context(ws.located_sales, ws.crime_long)


def crime_rate_near_sales(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.crime_rate_near_sales(ws.located_sales, ws.crime_long)


# incidents
def crime_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = crime.incidents_with_cells(Workspace(spark, root).staged_crime)
    return _stored_kept(spark, cells, F.col("cell_r9").isNotNull(), "crime-cells")


def incident_delivery_coverage(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Months and cells covered per force; the total goes to ``path`` as one JSON object with null fields kept."""
    coverage = _stored(spark, crime.delivery_coverage(Workspace(spark, root).staged_crime), "incident-coverage")
    path = path or new_scratch_folder(spark, "incident-coverage-total")
    write_report(coverage.where("force is null"), path)
    log.info("total incident coverage is written to %s", path)
    return coverage


def crime_mart_long(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return _stored_mart(spark, ws.crime_long, "crime-mart-long", "year", ["month_date", "cell_r7"])


def crime_type_columns(spark: SparkSession, root: str) -> DataFrame:
    return crime.crime_type_columns(Workspace(spark, root).crime_cells)


def crime_mart_wide(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return _stored_mart(spark, crime.crime_mart_wide(ws.crime_cells), "crime-mart-wide", "year",
                        ["month_date", "cell_r7"])


def crime_summary(spark: SparkSession, root: str) -> DataFrame:
    return crime.crime_summary(Workspace(spark, root).crime_long)


def crime_distinct_cells_approx(spark: SparkSession, root: str) -> DataFrame:
    return crime.crime_distinct_cells_approx(Workspace(spark, root).crime_cells)


def crime_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return crime.crime_hotspot_cells(Workspace(spark, root).crime_long)


def hotspot_significance(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.hotspot_significance(materialise(Workspace(spark, root).crime_long.select("year", "cell_r8", "crime_count")))


def crime_forecast(spark: SparkSession, root: str, first_month: dt.date = dt.date(2025, 7, 1), folder: str | None = None) -> DataFrame:
    """Expected incidents per small area in the year from ``first_month`` on; the learned model is saved in ``folder``."""
    counts = materialise(forecasts.monthly_counts(Workspace(spark, root).staged_crime))
    model = forecasts.learn(counts, first_month)
    folder = folder or new_scratch_folder(spark, "crime-model")
    model.write().overwrite().save(folder)
    expected = _stored(spark, forecasts.forecast(model, counts, first_month), "crime-forecast")
    errors = forecasts.squared_errors(expected, counts, first_month).first()
    log.info("squared error %s, of last year's mean %s; model saved in %s", errors["model"], errors["plain_guess"], folder)
    return expected


def crime_type_shares(spark: SparkSession, root: str) -> DataFrame:
    return crime.crime_type_shares(Workspace(spark, root).staged_crime)


def crime_by_force_year(spark: SparkSession, root: str) -> DataFrame:
    return crime.crime_by_force_year(Workspace(spark, root).src.crime_reports)


def crime_by_small_area_month(spark: SparkSession, root: str) -> DataFrame:
    return crime.crime_by_small_area_month(Workspace(spark, root).staged_crime)


# survey income
def survey_sheet_choice(spark: SparkSession, root: str) -> DataFrame:
    return income.sheet_choice(Workspace(spark, root).src.income_cells)


def remapped_areas(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return income.remapped_areas(ws.survey_records, ws.src.msoa_lookup)


def income_release_plausibility(spark: SparkSession, root: str) -> DataFrame:
    return income.release_plausibility(Workspace(spark, root).survey_records)


def income_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return income.revision_changes(ws.survey_records, ws.src.msoa_lookup)


def income_summary(spark: SparkSession, root: str) -> DataFrame:
    return income.income_summary(Workspace(spark, root).staged_income)


def income_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).income_filled


def region_income_medians(spark: SparkSession, root: str) -> DataFrame:
    return income.region_income_medians(Workspace(spark, root).income_filled)


# price to income
def price_income_regional(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).price_income_regional


def price_income_national(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).price_income_national


def income_line_fit(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).income_line_fit


def price_income_projected(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).price_income_projected


def price_income_mart(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return _stored_mart(spark, ws.price_income_mart, "price-income-mart", "year", ["rgn"])


def price_income_mart_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Write the mart twice into the same folder and read it back once."""
    ws = Workspace(spark, root)
    path = new_scratch_folder(spark, "price-income-mart")
    mart = ws.price_income_mart
    write_mart(mart, path, "year", ["rgn"])
    write_mart(mart, path, "year", ["rgn"])
    back = _read_back(spark, path, mart)
    return back.select("year", "rgn", "median_price", "median_income", "n_transactions", "is_interpolated",
                       "is_projected")


def price_income_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return price_income.flag_counts(Workspace(spark, root).price_income_mart)


def price_income_summary(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.price_income_summary(ws.located_sales, ws.staged_income, ws.price_income_mart)


def capital_recent_sample(spark: SparkSession, root: str) -> DataFrame:
    return reports.capital_recent(Workspace(spark, root).price_income_mart)


def price_income_with_region_names(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return price_income.with_region_names(ws.price_income_mart, ws.src.region_codes)


def area_price_income(spark: SparkSession, root: str) -> DataFrame:
    return price_income.area_price_income(Workspace(spark, root).sales_with_income)


# checks
def preflight_inputs(spark: SparkSession, root: str) -> DataFrame:
    return preflight(spark, root)


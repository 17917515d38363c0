"""Quality reports and analytics over the staged tables and marts.

Aggregations run before joins wherever the answer allows it, so a postcode or
address holding a large share of the rows is reduced on the map side before
any shuffle or join sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placemart.functions.casts import iso_date, pct, safe_ratio
from placemart.functions.grid import parent_cell
from placemart.functions.text import strip_spaces
from placemart.operators.aggregates import spread_median
from placemart.operators.dedup import keep_first

LINKED = ("exact", "fuzzy")
MIN_PRICE = 10_000


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Global top-k: each partition keeps its own best k before the merge, then
    the k survivors are ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k").drop("_k")


def key_quality(sales: DataFrame, certs: DataFrame) -> DataFrame:
    def one(df: DataFrame, name: str) -> DataFrame:
        blank_pc = F.col("postcode").isNull() | (F.col("postcode") == "")
        blank_key = F.col("addr_key").isNull() | (F.col("addr_key") == "")
        agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(blank_pc).alias("n_null_postcode"),
                     F.count_if(blank_key).alias("n_null_addr_key"))
        return agg.select(F.lit(name).alias("table_name"), "n_rows", "n_null_postcode", "n_null_addr_key",
                          pct(F.col("n_null_postcode"), F.col("n_rows")).alias("pct_null_postcode"),
                          pct(F.col("n_null_addr_key"), F.col("n_rows")).alias("pct_null_addr_key"))
    return one(sales, "sales").unionByName(one(certs, "certificates"))


def geocode_misses(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Sale postcodes absent from the staged directory, aggregated first."""
    per_pc = (sales.where(F.col("postcode").isNotNull())
              .groupBy("postcode")
              .agg(F.count(F.lit(1)).alias("n_sales"),
                   F.min("transfer_year").alias("min_year"), F.max("transfer_year").alias("max_year")))
    return per_pc.join(postcodes.select("postcode"), "postcode", "left_anti")


def match_report(mart: DataFrame, crime_long: DataFrame | None = None) -> DataFrame:
    mt = F.col("match_type")
    base = mart.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(mt == "exact").alias("n_exact"),
        F.count_if(mt == "fuzzy").alias("n_fuzzy"),
        F.count_if(mt == "uprn").alias("n_uprn"),
        F.count_if(mt == "unmatched").alias("n_unmatched"),
        F.count_if(F.col("lat").isNotNull()).alias("n_geocoded"),
        F.count_if(F.col("cell_r9").isNotNull()).alias("n_with_cell"),
        F.min("transfer_date").alias("min_date"),
        F.max("transfer_date").alias("max_date"),
    )
    total = F.col("total_transactions")
    base = base.select(
        "total_transactions", "n_exact", "n_fuzzy", "n_uprn", "n_unmatched", "n_geocoded", "n_with_cell",
        pct(F.col("n_exact") + F.col("n_fuzzy"), total).alias("pct_matched"),
        pct(F.col("n_geocoded"), total).alias("pct_geocoded"),
        pct(F.col("n_with_cell"), total).alias("pct_with_cell"),
        "min_date", "max_date")
    if crime_long is None:
        return base.withColumns({"crime_rows": F.lit(None).cast("bigint"),
                                 "crime_total": F.lit(None).cast("bigint")})
    crime = crime_long.agg(F.count(F.lit(1)).alias("_n"), F.sum("crime_count").alias("_s")).select(
        F.when(F.col("_n") > 0, F.col("_n")).cast("bigint").alias("crime_rows"),
        F.when(F.col("_n") > 0, F.col("_s")).cast("bigint").alias("crime_total"))
    return _one_row_join(base, crime)


def match_rates(enriched: DataFrame) -> DataFrame:
    mt = F.col("match_type")
    out = enriched.groupBy("rgn", "transfer_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(mt == "exact").alias("n_exact"),
        F.count_if(mt == "fuzzy").alias("n_fuzzy"),
        F.count_if(mt == "unmatched").alias("n_unmatched"))
    return out.withColumn("pct_linked", pct(F.col("n_exact") + F.col("n_fuzzy"), F.col("n")))


def match_rates_by_type(enriched: DataFrame) -> DataFrame:
    """Link outcome per property type and tenure, with the median fuzzy score:
    shows which kinds of property the address clean-up should target."""
    mt = F.col("match_type")
    out = enriched.groupBy("property_type", "duration").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(mt == "exact").alias("n_exact"),
        F.count_if(mt == "fuzzy").alias("n_fuzzy"),
        F.count_if(mt == "unmatched").alias("n_unmatched"),
        F.median(F.when(mt == "fuzzy", F.col("match_score"))).alias("median_fuzzy_score"))
    return out.select("property_type", "duration", "n", "n_exact", "n_fuzzy", "n_unmatched",
                      pct(F.col("n_exact") + F.col("n_fuzzy"), F.col("n")).alias("pct_linked"),
                      "median_fuzzy_score")


# Lower edges of the fuzzy score bands; the last band is closed at 100.
SCORE_BAND_EDGES = (85, 90, 95)


def fuzzy_score_bands(enriched: DataFrame) -> DataFrame:
    """Number of fuzzy links per region and score band [85, 90), [90, 95), [95, 100],
    for choosing the similarity threshold."""
    score = F.col("match_score")
    band = F.lit(None).cast("int")
    for edge in SCORE_BAND_EDGES:
        band = F.when(score >= edge, F.lit(edge)).otherwise(band)
    return (enriched.where(F.col("match_type") == "fuzzy")
            .groupBy("rgn", band.alias("score_band"))
            .agg(F.count(F.lit(1)).alias("n_links"), F.min(score).alias("min_score"),
                 F.max(score).alias("max_score")))


def rating_mix(enriched: DataFrame) -> DataFrame:
    counts = (enriched.where(F.col("match_type").isin(*LINKED))
              .groupBy("rgn", "transfer_year", "current_energy_rating").agg(F.count(F.lit(1)).alias("n")))
    per_year = Window.partitionBy("rgn", "transfer_year")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_year))


def price_stats(mart: DataFrame) -> DataFrame:
    q = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = (mart.where(F.col("price") > MIN_PRICE).groupBy("rgn", "transfer_year")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.avg("price").alias("mean_price")))
    return out.select("rgn", "transfer_year", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"), "mean_price")


def cell_coverage(mart: DataFrame, incident_cells: DataFrame) -> DataFrame:
    def one(df: DataFrame, name: str) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("cell_r9").isNotNull()).alias("n_with_cell"))
        return agg.select(F.lit(name).alias("source"), "n_rows", "n_with_cell",
                          pct(F.col("n_with_cell"), F.col("n_rows")).alias("pct_with_cell"))
    return one(mart, "transactions").unionByName(one(incident_cells, "incidents"))


def cell_parents(postcode_cells: DataFrame) -> DataFrame:
    cells = postcode_cells.where(F.col("cell_r9").isNotNull()).select("cell_r9").distinct()
    return cells.withColumn("parent_r8", parent_cell(F.col("cell_r9"), 9, 8))


def postcode_grid_density(postcode_cells: DataFrame, mart: DataFrame) -> DataFrame:
    pcs = (postcode_cells.where(F.col("cell_r7").isNotNull())
           .groupBy("cell_r7").agg(F.count(F.lit(1)).alias("n_postcodes")))
    sales = (mart.where(F.col("cell_r7").isNotNull())
             .groupBy("cell_r7").agg(F.count(F.lit(1)).alias("n_sales")))
    return (pcs.join(sales, "cell_r7", "left")
            .select("cell_r7", "n_postcodes", F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales")))


def sales_by_cell_year(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("cell_r8").isNotNull()).groupBy("cell_r8", "transfer_year")
            .agg(F.count(F.lit(1)).alias("n_sales"), F.percentile("price", 0.5).alias("median_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def crime_rate_near_sales(mart: DataFrame, crime_long: DataFrame) -> DataFrame:
    """Incidents per 1,000 sales per resolution-7 cell and year, for years with incident data.

    Each side is totalled before they meet; cells without sales give no row."""
    sales = (mart.where(F.col("cell_r7").isNotNull()).groupBy("cell_r7", F.col("transfer_year").alias("year"))
             .agg(F.count(F.lit(1)).alias("n_sales")))
    incidents = crime_long.where(F.col("year").isNotNull()).groupBy("cell_r7", "year").agg(F.sum("crime_count").alias("n"))
    covered = sales.join(incidents.select("year").distinct(), "year", "left_semi")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return covered.join(incidents, ["cell_r7", "year"], "left").select(
        "cell_r7", "year", "n_sales", n.alias("n_incidents"),
        (F.lit(1000.0) * n / F.col("n_sales")).alias("incidents_per_1000_sales"))


def median_price_by_cell_approx(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per fine cell and year: rank error at most n / accuracy."""
    return (mart.where(F.col("cell_r9").isNotNull()).groupBy("cell_r9", "transfer_year")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("price", 0.5, accuracy).cast("double").alias("approx_median_price")))


def _linked(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("match_type").isin(*LINKED))


def price_per_floor_area(enriched: DataFrame) -> DataFrame:
    rows = _linked(enriched).where((F.col("price") > MIN_PRICE) & (F.col("total_floor_area") > 0))
    per_m2 = F.col("price").cast("double") / F.col("total_floor_area").cast("double")
    priced = rows.select("rgn", "transfer_year", per_m2.alias("per_m2"))
    return spread_median(priced, ["rgn", "transfer_year"], "per_m2").withColumnRenamed("median", "median_price_per_m2")


def new_build_premium(enriched: DataFrame) -> DataFrame:
    rows = enriched.where((F.col("price") > MIN_PRICE) & F.col("rgn").isNotNull())
    new, old = F.col("old_new") == "Y", F.col("old_new") == "N"
    out = rows.groupBy("rgn", "transfer_year").agg(
        F.count_if(new).alias("n_new"), F.count_if(old).alias("n_old"),
        F.percentile(F.when(new, F.col("price")), 0.5).alias("median_new"),
        F.percentile(F.when(old, F.col("price")), 0.5).alias("median_old"))
    return out.withColumn("premium", safe_ratio(F.col("median_new"), F.col("median_old")))


def certificate_before_sale_share(enriched: DataFrame) -> DataFrame:
    flag = F.col("cert_before_sale")
    out = _linked(enriched).groupBy("transfer_year").agg(
        F.count(F.lit(1)).alias("n_linked"), F.count_if(flag).alias("n_before"),
        F.count_if(~flag).alias("n_after"), F.count_if(flag.isNull()).alias("n_unknown"))
    return out.withColumn("pct_before", pct(F.col("n_before"), F.col("n_linked")))


def unmatched_postcodes(links: DataFrame, sale_keys: DataFrame, k: int = 20) -> DataFrame:
    keyed = sale_keys.select("transaction_id", "postcode").where(F.col("postcode").isNotNull())
    unmatched = (links.where(F.col("match_type") == "unmatched").select("transaction_id")
                 .join(keyed, "transaction_id").groupBy("postcode").agg(F.count(F.lit(1)).alias("n_unmatched")))
    sales = keyed.groupBy("postcode").agg(F.count(F.lit(1)).alias("n_sales"))
    ranked = top_k(unmatched.join(sales, "postcode"), [F.col("n_unmatched").desc(), F.col("postcode").asc()], k)
    return ranked.select("rank", "postcode", "n_unmatched", "n_sales")


def certificates_per_property(raw_certs: DataFrame) -> DataFrame:
    rows = raw_certs.where(F.col("UPRN").isNotNull())
    lodged = iso_date("LODGEMENT_DATE")
    rating = F.upper(strip_spaces("CURRENT_ENERGY_RATING"))
    return (rows.groupBy(F.col("UPRN").cast("bigint").alias("uprn"))
            .agg(F.countDistinct("LMK_KEY").alias("n_certificates"),
                 F.min(lodged).alias("first_lodged"), F.max(lodged).alias("last_lodged"),
                 F.countDistinct(rating).alias("n_ratings")))


def repeat_sales(staged_original: DataFrame) -> DataFrame:
    """Consecutive sales of one address (postcode, addr_key) with the price change.

    ``staged_original`` is staging applied to original ('A' status) records only.
    """
    sales = keep_first(staged_original.where(F.col("postcode").isNotNull()), ["transaction_id"],
                       [F.col("transfer_date").asc(), F.col("price").asc(),
                        F.col("postcode").asc_nulls_last(), F.col("addr_key").asc_nulls_last()])
    sales = sales.withColumn("_month", _month_index(F.col("transfer_date")))
    address = ["postcode", "addr_key"]
    # The predecessor is found inside (address, month) groups, so one address
    # with very many sales is spread over its months instead of one task.
    in_month = Window.partitionBy(*address, "_month").orderBy("transfer_date", "transaction_id")
    sale = F.struct("transfer_date", "transaction_id", "price")
    within = sales.withColumn("_prev", F.lag(sale).over(in_month))
    # The first sale of a month follows the last sale of the address's previous
    # month with sales: one row per (address, month), ordered per address.
    last = sales.groupBy(*address, "_month").agg(F.max(sale).alias("_last"))
    carry = last.select(*address, "_month",
                        F.lag("_last").over(Window.partitionBy(*address).orderBy("_month")).alias("_carry"))
    prev = (within.join(carry, [*address, "_month"], "left")
            .withColumn("_prev", F.coalesce("_prev", "_carry"))
            .where(F.col("_prev").isNotNull())
            .select("*", F.col("_prev.transaction_id").alias("prev_transaction_id"),
                    F.col("_prev.transfer_date").alias("prev_date"), F.col("_prev.price").alias("prev_price")))
    months = ((F.year("transfer_date") * 12 + F.month("transfer_date"))
              - (F.year("prev_date") * 12 + F.month("prev_date")))
    return prev.select("transaction_id", "postcode", "addr_key", "transfer_date", "price",
                       "prev_transaction_id", "prev_date", "prev_price",
                       months.cast("int").alias("months_between"),
                       safe_ratio(F.col("price").cast("double"), F.col("prev_price").cast("double")).alias("growth"))


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def sale_crime_context(mart: DataFrame, crime_long: DataFrame, window_months: int = 12) -> DataFrame:
    """Incidents in each sale's resolution-8 cell over the months before the sale month.

    Monthly cell totals are copied forward to each of the next ``window_months``
    months and summed, then joined to sales by (cell, month): no per-sale scan.
    """
    monthly = (crime_long.where(F.col("month_date").isNotNull())
               .groupBy("cell_r8", _month_index(F.col("month_date")).alias("_m"))
               .agg(F.sum("crime_count").alias("_all"),
                    F.sum(F.when(F.col("crime_type") == "Violent offence", F.col("crime_count")).otherwise(0)).alias("_violent")))
    spread = (monthly.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(window_months))))
              .groupBy("cell_r8", (F.col("_m") + F.col("_ahead")).alias("_m"))
              .agg(F.sum("_all").alias("_all"), F.sum("_violent").alias("_violent")))
    sales = mart.select("transaction_id", "transfer_date", "cell_r8",
                        _month_index(F.col("transfer_date")).alias("_m"))
    joined = sales.join(spread, ["cell_r8", "_m"], "left")
    has_cell = F.col("cell_r8").isNotNull()
    return joined.select(
        "transaction_id", "transfer_date", "cell_r8",
        F.when(has_cell, F.coalesce("_all", F.lit(0))).cast("bigint").alias("crimes_prior_12m"),
        F.when(has_cell, F.coalesce("_violent", F.lit(0))).cast("bigint").alias("violent_prior_12m"))


def price_income_summary(mart: DataFrame, staged_income: DataFrame, pim: DataFrame) -> DataFrame:
    sale_areas = mart.where(F.col("msoa21").isNotNull()).select(F.col("msoa21").alias("area")).distinct()
    income_areas = staged_income.select(F.col("msoa_code").alias("area")).distinct()
    overlap = sale_areas.join(income_areas, "area").agg(F.count(F.lit(1)).alias("n_overlap"))
    sales = mart.agg(F.countDistinct("msoa21").alias("n_sale_areas"),
                     F.min("transfer_year").alias("min_sale_year"), F.max("transfer_year").alias("max_sale_year"))
    incomes = staged_income.agg(F.countDistinct("msoa_code").alias("n_income_areas"),
                                F.min("financial_year").alias("min_income_year"),
                                F.max("financial_year").alias("max_income_year"))
    mart_stats = pim.agg(F.count(F.lit(1)).alias("mart_rows"), F.countDistinct("rgn").alias("mart_regions"))
    out = _one_row_join(_one_row_join(_one_row_join(sales, incomes), overlap), mart_stats)
    return out.select("n_sale_areas", "n_income_areas", "n_overlap", "min_income_year", "max_income_year",
                      "min_sale_year", "max_sale_year", "mart_rows", "mart_regions")


def capital_recent(pim: DataFrame, capital: str = "E12000007", k: int = 10) -> DataFrame:
    return pim.where(F.col("rgn") == capital).orderBy(F.col("year").desc()).limit(k)

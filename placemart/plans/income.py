"""Small-area income survey: sheet cells to an annual income series per area.

Each survey release arrives as a long table of sheet cells (release, sheet,
row_no, c0..c6).  Per release the job picks one sheet by priority, finds its
header row, reads the area rows below it, converts weekly values to annual
ones, maps old area codes to new boundaries, keeps the highest value per area
and year, and fills the region from the postcode directory.  All steps are
joins and aggregates over the cell table, so many releases parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placemart.functions.casts import fy_end_year, money
from placemart.functions.text import strip_whitespace
from placemart.operators.dedup import keep_first

# Sheet names in order of preference within a release.
SHEET_PRIORITY = [
    "Net annual income",
    "Net income before housing costs",
    "Net weekly income",
    "Total annual income",
    "Total weekly income",
]
HEADER_TEXT = "msoa code"
HEADER_SEARCH_ROWS = 20
WEEKS_PER_YEAR = 52
AREA_CODE = r"^[EW][0-9]{8}$"
PLAUSIBLE_INCOME = (5_000.0, 150_000.0)

STAGED_INCOME_COLUMNS = ["msoa_code", "msoa_name", "ladcd", "rgn", "net_income_mean",
                         "net_income_median", "financial_year"]
FILLED_COLUMNS = ["msoa_code", "financial_year", "net_income_mean", "net_income_median", "ladcd",
                  "rgn", "is_interpolated"]


def _cells(cells: DataFrame) -> DataFrame:
    """One row per (release, sheet, row_no); repeated copies of a sheet row collapse."""
    return cells.dropDuplicates(["release", "sheet", "row_no"])


def release_choices(cells: DataFrame) -> DataFrame:
    """Per release: fy_end, chosen sheet, weekly flag and header row (nulls when absent)."""
    priority = F.array(*[F.lit(s) for s in SHEET_PRIORITY])
    pos = F.array_position(priority, F.col("sheet"))
    rel = (cells.groupBy("release")
           .agg(F.min(F.when(pos > 0, pos)).alias("_pos"),
                F.max(F.col("sheet") == "Total weekly income").alias("_tw"),
                F.max(F.col("sheet") == "Total annual income").alias("_ta"))
           .select("release",
                   fy_end_year("release").alias("fy_end"),
                   F.when(F.col("_pos").isNotNull(), F.element_at(priority, F.col("_pos").cast("int"))).alias("sheet"),
                   "_tw", "_ta"))
    weekly = F.coalesce(F.lower("sheet").contains("weekly"), F.lit(False)) | (F.col("_tw") & ~F.col("_ta"))
    rel = rel.withColumn("is_weekly", F.coalesce(weekly, F.lit(False))).drop("_tw", "_ta")
    header = (cells.where((F.col("row_no") < HEADER_SEARCH_ROWS)
                          & (F.lower(strip_whitespace("c0")) == HEADER_TEXT))
              .groupBy("release", "sheet").agg(F.min("row_no").alias("header_row")))
    return (rel.join(header, ["release", "sheet"], "left")
            .select("release", "fy_end", (F.col("fy_end") - 1).alias("financial_year"), "sheet",
                    "is_weekly", F.col("header_row").cast("int")))


def parsed_records(cells: DataFrame) -> DataFrame:
    """Area rows below the header of each chosen sheet with a valid code and a
    positive income (annualised), whatever the release year."""
    cells = _cells(cells)
    choice = release_choices(cells).where(F.col("header_row").isNotNull())
    code = strip_whitespace("c0")
    value = money("c6")
    rows = (cells.join(choice, ["release", "sheet"], "inner")
            .where((F.col("row_no") > F.col("header_row")) & code.rlike(AREA_CODE) & value.isNotNull()))
    return rows.select(
        "release", "sheet", "row_no", "fy_end", "financial_year", "is_weekly",
        code.alias("area_code"),
        strip_whitespace("c1").alias("msoa_name"),
        F.nullif(strip_whitespace("c2"), F.lit("")).alias("la_code"),
        F.nullif(strip_whitespace("c4"), F.lit("")).alias("rgn_code"),
        F.when(F.col("is_weekly"), value * WEEKS_PER_YEAR).otherwise(value).alias("income"),
    )


def survey_records(cells: DataFrame) -> DataFrame:
    """Parsed records of releases whose year could be read."""
    return parsed_records(cells).where(F.col("fy_end").isNotNull())


def sheet_choice(cells: DataFrame) -> DataFrame:
    """One row per release with its choice and the number of records found."""
    cells = _cells(cells)
    counts = parsed_records(cells).groupBy("release").agg(F.count(F.lit(1)).alias("n_records"))
    return (release_choices(cells).join(counts, "release", "left")
            .select("release", "fy_end", "financial_year", "sheet", "is_weekly", "header_row",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")))


def remap_codes(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace old area codes by their new code where the lookup has one."""
    xwalk = lookup.select(F.col("msoa11cd").alias("area_code"), F.col("msoa21cd").alias("_new"))
    return (records.join(xwalk, "area_code", "left")
            .withColumn("msoa_code", F.coalesce("_new", "area_code")))


def remapped_areas(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records whose old code maps to a different new code."""
    out = remap_codes(records, lookup).where(F.col("_new").isNotNull() & (F.col("_new") != F.col("area_code")))
    return (out.select("release", F.col("area_code").alias("old_code"), F.col("_new").alias("new_code"),
                       "financial_year")
            .dropDuplicates(["release", "old_code"]))


def revision_changes(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Areas whose highest income differs between first and revised releases of one financial year."""
    revised = F.lower("release").contains("revised")
    both = (remap_codes(records, lookup).groupBy("msoa_code", F.col("financial_year").cast("int").alias("financial_year"))
            .agg(F.max(F.when(~revised, F.col("income"))).alias("first_income"),
                 F.max(F.when(revised, F.col("income"))).alias("revised_income"))
            .where("first_income <> revised_income"))
    change = F.col("revised_income") - F.col("first_income")
    return both.select("*", change.alias("change"), (F.lit(100.0) * change / F.col("first_income")).alias("pct_change"))


def area_dimension(postcodes: DataFrame) -> DataFrame:
    """Smallest authority and region code per middle-layer area of the postcode directory."""
    return (postcodes.where(F.col("msoa21").isNotNull())
            .groupBy("msoa21").agg(F.min("ladcd").alias("_ladcd"), F.min("rgn").alias("_rgn")))


def stage_income(records: DataFrame, lookup: DataFrame, postcodes: DataFrame) -> DataFrame:
    """One annual income per (area, financial year) on new boundaries with region filled."""
    remapped = remap_codes(records, lookup)
    best = keep_first(remapped, ["msoa_code", "financial_year"],
                      [F.col("income").desc(), F.col("release").asc(), F.col("sheet").asc(), F.col("row_no").asc()])
    dim = area_dimension(postcodes)
    enriched = best.join(dim, best["msoa_code"] == dim["msoa21"], "left")
    return enriched.select(
        "msoa_code", "msoa_name",
        F.coalesce("_ladcd", "la_code").alias("ladcd"),
        F.coalesce("_rgn", "rgn_code").alias("rgn"),
        F.col("income").alias("net_income_mean"),
        F.col("income").alias("net_income_median"),
        F.col("financial_year").cast("int").alias("financial_year"),
    )


def release_plausibility(records: DataFrame) -> DataFrame:
    """Per release: the lower-middle income (1-based position max(1, n div 2) of
    the sorted values) and whether it lies strictly inside 5,000..150,000.

    A release holds one row per area, a bounded number, so ranking inside it is cheap.
    """
    w = Window.partitionBy("release").orderBy(F.col("income").asc(), F.col("row_no").asc())
    ranked = (records.withColumn("_pos", F.row_number().over(w))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("release"))))
    lo, hi = PLAUSIBLE_INCOME
    pick = ranked.where(F.col("_pos") == F.greatest(F.lit(1), F.floor(F.col("n") / 2)))
    return pick.select("release", "fy_end", F.col("n").cast("bigint"), F.col("income").alias("sample_income"),
                       ((F.col("income") > lo) & (F.col("income") < hi)).alias("plausible"))


def income_summary(staged: DataFrame) -> DataFrame:
    """Rows and rows without region per year, with whole-table totals on each row."""
    per_year = (staged.groupBy("financial_year")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("rgn").isNull()).alias("n_null_rgn")))
    everything = Window.partitionBy()
    return per_year.select(
        "financial_year", "n_rows", "n_null_rgn",
        F.sum("n_rows").over(everything).cast("bigint").alias("total_rows"),
        F.min("financial_year").over(everything).alias("min_year"),
        F.max("financial_year").over(everything).alias("max_year"),
    )


def fill_income_gaps(staged: DataFrame) -> DataFrame:
    """Known rows plus straight-line values for the missing years between two
    known years of the same area; nothing before the first or after the last."""
    w = Window.partitionBy("msoa_code").orderBy("financial_year")
    known = staged.select("msoa_code", "financial_year", "net_income_mean", "net_income_median",
                          "ladcd", "rgn")
    nxt = (known.withColumn("_y2", F.lead("financial_year").over(w))
           .withColumn("_mean2", F.lead("net_income_mean").over(w))
           .withColumn("_med2", F.lead("net_income_median").over(w)))
    gaps = nxt.where(F.col("_y2") - F.col("financial_year") > 1)
    filled = gaps.withColumn("_y", F.explode(F.sequence(F.col("financial_year") + 1, F.col("_y2") - 1)))
    frac = (F.col("_y") - F.col("financial_year")) / (F.col("_y2") - F.col("financial_year"))
    filled = filled.select(
        "msoa_code", F.col("_y").cast("int").alias("financial_year"),
        (F.col("net_income_mean") + (F.col("_mean2") - F.col("net_income_mean")) * frac).alias("net_income_mean"),
        (F.col("net_income_median") + (F.col("_med2") - F.col("net_income_median")) * frac).alias("net_income_median"),
        "ladcd", "rgn", F.lit(True).alias("is_interpolated"),
    )
    return known.withColumn("is_interpolated", F.lit(False)).unionByName(filled).select(*FILLED_COLUMNS)


def region_income_medians(filled: DataFrame) -> DataFrame:
    return (filled.groupBy("rgn", "financial_year")
            .agg(F.count(F.lit(1)).alias("n_areas"),
                 F.percentile("net_income_median", 0.5).alias("median_income"),
                 F.avg(F.col("is_interpolated").cast("double")).alias("share_interpolated")))

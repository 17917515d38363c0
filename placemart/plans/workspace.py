"""Lazily built derived tables of one source folder.

A ``Workspace`` names each intermediate table once (staged sales, links, the
transaction mart, incident cells, ...) so every report builds on the same
definitions.  Properties return lazy DataFrames; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from placemart.operators import linkage
from placemart.operators.blocking import DEFAULT_CHUNK_ROWS
from placemart.plans import crime, income, price_income, staging, transactions
from placemart.session import materialise
from placemart.sources.tables import SourceTables


class Workspace:
    def __init__(self, spark: SparkSession, root: str, threshold: float = linkage.DEFAULT_THRESHOLD,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS):
        self.spark = spark
        self.root = root
        self.src = SourceTables(spark, root)
        self.threshold = threshold
        self.chunk_rows = chunk_rows

    # staging
    @cached_property
    def staged_sales(self) -> DataFrame:
        return staging.stage_sales(self.src.price_paid)

    @cached_property
    def staged_certificates(self) -> DataFrame:
        return staging.stage_certificates(self.src.energy_certs)

    @cached_property
    def staged_postcodes(self) -> DataFrame:
        return staging.stage_postcodes(self.src.postcode_dir)

    @cached_property
    def staged_crime(self) -> DataFrame:
        return staging.stage_crime(self.src.crime_reports)

    # linkage
    @cached_property
    def sale_keys(self) -> DataFrame:
        return linkage.left_keys(self.staged_sales)

    @cached_property
    def exact_links(self) -> DataFrame:
        return linkage.exact_links(self.sale_keys, self.staged_certificates)

    @cached_property
    def unlinked_sales(self) -> DataFrame:
        return linkage.unlinked(self.sale_keys, self.exact_links)

    @cached_property
    def scored_pairs(self) -> DataFrame:
        return linkage.scored_address_pairs(self.unlinked_sales, self.staged_certificates,
                                            self.threshold, self.chunk_rows)

    @cached_property
    def fuzzy_links(self) -> DataFrame:
        return linkage.fuzzy_best(self.unlinked_sales, self.scored_pairs)

    @cached_property
    def address_links(self) -> DataFrame:
        return materialise(linkage.address_links(self.staged_sales, self.staged_certificates, self.threshold, self.chunk_rows))

    @cached_property
    def links(self) -> DataFrame:
        return materialise(linkage.link_cascade(self.sale_keys, self.staged_certificates, known=self.address_links))

    # enrichment and grid
    @cached_property
    def enriched_sales(self) -> DataFrame:
        return transactions.enrich_sales(self.staged_sales, self.address_links, self.staged_certificates,
                                         self.staged_postcodes)

    @cached_property
    def transactions_mart(self) -> DataFrame:
        """Not stored here: a report computes only the columns it reads, from the stored links."""
        return transactions.transactions_mart(self.enriched_sales)

    @cached_property
    def located_sales(self) -> DataFrame:
        """Sales with their place, for reports that use no certificate value."""
        return transactions.locate_sales(self.staged_sales, self.staged_postcodes)

    @cached_property
    def postcode_cells(self) -> DataFrame:
        return transactions.with_cells(self.staged_postcodes).select(
            "postcode", "lat", "lon", "cell_r7", "cell_r8", "cell_r9", "cell_r10")

    # incidents
    @cached_property
    def crime_cells(self) -> DataFrame:
        return crime.crime_cells(self.staged_crime)

    @cached_property
    def crime_long(self) -> DataFrame:
        return crime.crime_mart_long(self.crime_cells)

    # survey income
    @cached_property
    def survey_records(self) -> DataFrame:
        return income.survey_records(self.src.income_cells)

    @cached_property
    def staged_income(self) -> DataFrame:
        return income.stage_income(self.survey_records, self.src.msoa_lookup, self.staged_postcodes)

    @cached_property
    def income_filled(self) -> DataFrame:
        return income.fill_income_gaps(self.staged_income)

    # price to income
    @cached_property
    def sales_with_income(self) -> DataFrame:
        return price_income.sales_with_income(self.located_sales, self.income_filled)

    @cached_property
    def price_income_regional(self) -> DataFrame:
        return materialise(price_income.regional(self.sales_with_income))  # a row per region and year

    @cached_property
    def price_income_national(self) -> DataFrame:
        return materialise(price_income.national(self.sales_with_income))

    @cached_property
    def income_line_fit(self) -> DataFrame:
        return price_income.line_fit(self.price_income_regional.unionByName(self.price_income_national))

    @cached_property
    def price_income_projected(self) -> DataFrame:
        return price_income.projected(self.income_line_fit,
                                      price_income.projected_price_stats(self.located_sales))

    @cached_property
    def price_income_mart(self) -> DataFrame:
        return price_income.price_income_mart(self.price_income_regional, self.price_income_national,
                                              self.price_income_projected)

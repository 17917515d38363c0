"""Raw input tables of one source folder and pre-flight checks on them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from placemart.sources.delivery import read_delivered_csv

# Columns each job reads from the raw tables.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "price_paid": (
        "transaction_id", "price", "transfer_date", "postcode", "property_type", "old_new",
        "duration", "paon", "saon", "street", "locality", "town_city", "district", "county",
        "sale_category", "record_status",
    ),
    "energy_certs": (
        "LMK_KEY", "ADDRESS1", "ADDRESS2", "ADDRESS3", "POSTCODE", "UPRN", "POSTTOWN",
        "INSPECTION_DATE", "LODGEMENT_DATE", "CURRENT_ENERGY_RATING", "POTENTIAL_ENERGY_RATING",
        "CURRENT_ENERGY_EFFICIENCY", "POTENTIAL_ENERGY_EFFICIENCY", "ENVIRONMENT_IMPACT_CURRENT",
        "NUMBER_HABITABLE_ROOMS", "NUMBER_HEATED_ROOMS", "EXTENSION_COUNT", "FLAT_STOREY_COUNT",
        "REPORT_TYPE", "TOTAL_FLOOR_AREA", "CO2_EMISSIONS_CURRENT", "CO2_EMISS_CURR_PER_FLOOR_AREA",
        "ENERGY_CONSUMPTION_CURRENT", "HEATING_COST_CURRENT", "LIGHTING_COST_CURRENT",
        "HOT_WATER_COST_CURRENT", "PROPERTY_TYPE", "BUILT_FORM", "TRANSACTION_TYPE",
        "MAINS_GAS_FLAG", "FLOOR_LEVEL", "FLAT_TOP_STOREY", "MAIN_FUEL", "WALLS_DESCRIPTION",
        "ROOF_DESCRIPTION", "MAINHEAT_DESCRIPTION", "TENURE", "CONSTRUCTION_AGE_BAND",
    ),
    "postcode_dir": ("pcds", "lat", "long", "oa21", "lsoa21", "msoa21", "oslaua", "rgn", "ctry", "imd"),
    "crime_reports": (
        "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
        "lsoa_code", "lsoa_name", "crime_type", "last_outcome_category", "context",
    ),
    "income_cells": ("release", "sheet", "row_no", "c0", "c1", "c2", "c3", "c4", "c5", "c6"),
    "msoa_lookup": ("msoa11cd", "msoa21cd"),
    "region_codes": ("rgn", "rgn_name", "ctry"),
}


class MissingInputError(RuntimeError):
    """A required input table or column is absent."""


def require_columns(df: DataFrame, columns, table: str = "table") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"{table} lacks required column(s): {', '.join(missing)}")
    return df


@dataclass
class SourceTables:
    """Raw tables of one folder, read lazily and once per object.

    A table is ``<root>/<name>.parquet`` or, as delivered, a folder ``<name>.csv``
    of text files at any depth: header-less for sales, with a header line in each
    for others.  Such files are parsed on first use.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            try:
                df = self.spark.read.parquet(self.path(name))
            except AnalysisException as missing:
                try:
                    df = self._delivered(name, f"{self.root.rstrip('/')}/{name}.csv")
                except (AnalysisException, FileNotFoundError):
                    raise MissingInputError(f"input table {name} not found at {self.path(name)}") from missing
            self._cache[name] = df
        return self._cache[name]

    def _delivered(self, name: str, folder: str) -> DataFrame:
        return read_delivered_csv(self.spark, folder, REQUIRED_COLUMNS[name] if name == "price_paid" else None)

    def __getattr__(self, name: str) -> DataFrame:
        if name in REQUIRED_COLUMNS:
            return self.table(name)
        raise AttributeError(name)


def preflight(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """Check every required table and column; raise on the first problem.

    Returns one row per table with its column count when all checks pass.
    Only schemas are read, no data.
    """
    src = SourceTables(spark, root)
    rows = []
    for name in tables or REQUIRED_COLUMNS:
        df = src.table(name)
        require_columns(df, REQUIRED_COLUMNS[name], name)
        rows.append((name, src.path(name), len(df.columns), len(REQUIRED_COLUMNS[name]), "ok"))
    return spark.createDataFrame(
        rows, "table_name string, path string, n_columns int, n_required int, status string"
    )

"""Staging: raw text tables to typed, cleaned tables ready for linking and marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemart.functions.casts import iso_date, month_start, strict, to_double, to_float, to_whole
from placemart.functions.text import (address_key, blank_to_null, clean_text, normalise_postcode,
                                      strip_spaces)
from placemart.operators.dedup import latest_per_key

# Source column order of the header-less sales file.
SALES_SOURCE_COLUMNS = [
    "transaction_id", "price", "transfer_date", "postcode", "property_type", "old_new", "duration",
    "paon", "saon", "street", "locality", "town_city", "district", "county", "sale_category",
    "record_status",
]

STAGED_SALES_COLUMNS = [
    "transaction_id", "price", "transfer_date", "transfer_year", "transfer_month", "postcode",
    "property_type", "old_new", "duration", "paon", "saon", "street", "town_city", "district",
    "county", "sale_category", "addr_key",
]

_CERT_SMALLINT = [
    "current_energy_efficiency", "potential_energy_efficiency", "environment_impact_current",
    "number_habitable_rooms", "number_heated_rooms", "extension_count", "flat_storey_count",
    "report_type",
]
_CERT_FLOAT = [
    "total_floor_area", "co2_emissions_current", "co2_emiss_curr_per_floor_area",
    "energy_consumption_current", "heating_cost_current", "lighting_cost_current",
    "hot_water_cost_current",
]
_CERT_TEXT = [
    "posttown", "current_energy_rating", "potential_energy_rating", "property_type", "built_form", "transaction_type",
    "mains_gas_flag", "floor_level", "flat_top_storey", "main_fuel", "walls_description",
    "roof_description", "mainheat_description", "tenure", "construction_age_band",
]
STAGED_CERT_COLUMNS = [
    "lmk_key", "address1", "address2", "address3", "postcode", "addr_key", "uprn", "posttown",
    "inspection_date", "lodgement_date", "current_energy_rating", "potential_energy_rating",
    "current_energy_efficiency", "potential_energy_efficiency", "environment_impact_current",
    "number_habitable_rooms", "number_heated_rooms", "extension_count", "flat_storey_count",
    "report_type", "total_floor_area", "co2_emissions_current", "co2_emiss_curr_per_floor_area",
    "energy_consumption_current", "heating_cost_current", "lighting_cost_current",
    "hot_water_cost_current", "property_type", "built_form", "transaction_type", "mains_gas_flag",
    "floor_level", "flat_top_storey", "main_fuel", "walls_description", "roof_description",
    "mainheat_description", "tenure", "construction_age_band",
]

STAGED_POSTCODE_COLUMNS = ["postcode", "lat", "lon", "oa21", "lsoa21", "msoa21", "ladcd", "rgn",
                           "ctry", "imd_rank"]

STAGED_CRIME_COLUMNS = ["crime_id", "month", "year", "force", "longitude", "latitude", "location",
                        "lsoa_code", "lsoa_name", "crime_type", "last_outcome", "context"]


def typed_sales(raw: DataFrame) -> DataFrame:
    """All given sale rows, typed and cleaned, with an address key and their record status.

    A price or date that does not read as one fails the job.
    """
    saon = blank_to_null(clean_text("saon"))
    paon, street = clean_text("paon"), clean_text("street")
    date = strict("transfer_date", "date")
    return raw.select(
        F.col("transaction_id"),
        strict("price", "int").alias("price"),
        date.alias("transfer_date"),
        F.year(date).alias("transfer_year"),
        F.month(date).alias("transfer_month"),
        normalise_postcode("postcode").alias("postcode"),
        clean_text("property_type").alias("property_type"),
        clean_text("old_new").alias("old_new"),
        clean_text("duration").alias("duration"),
        paon.alias("paon"),
        saon.alias("saon"),
        street.alias("street"),
        clean_text("town_city").alias("town_city"),
        clean_text("district").alias("district"),
        clean_text("county").alias("county"),
        clean_text("sale_category").alias("sale_category"),
        address_key(saon, paon, street).alias("addr_key"),
        "record_status",
    )


def stage_sales(raw: DataFrame) -> DataFrame:
    """Standard-category, not-deleted sales.

    A null record status is dropped like a delete; copies and change rows stay.
    """
    kept = raw.where((F.col("sale_category") == "A") & (F.col("record_status") != "D"))
    return typed_sales(kept).select(*STAGED_SALES_COLUMNS)


def all_certificates(raw: DataFrame) -> DataFrame:
    """All certificate rows with tolerant casts and cleaned text, those without a postcode included."""
    address1, address2 = clean_text("ADDRESS1"), clean_text("ADDRESS2")
    cols = [
        F.col("LMK_KEY").alias("lmk_key"),
        address1.alias("address1"),
        address2.alias("address2"),
        clean_text("ADDRESS3").alias("address3"),
        normalise_postcode("POSTCODE").alias("postcode"),
        address_key(address1, address2).alias("addr_key"),
        F.col("UPRN").cast("bigint").alias("uprn"),
        iso_date("INSPECTION_DATE").alias("inspection_date"),
        iso_date("LODGEMENT_DATE").alias("lodgement_date"),
    ]
    cols += [clean_text(c.upper()).alias(c) for c in _CERT_TEXT]
    cols += [to_whole(c.upper(), "smallint").alias(c) for c in _CERT_SMALLINT]
    cols += [to_float(c.upper()).alias(c) for c in _CERT_FLOAT]
    return raw.select(*cols).select(*STAGED_CERT_COLUMNS)


def typed_certificates(raw: DataFrame) -> DataFrame:
    """Certificates with a postcode, before de-duplication."""
    return all_certificates(raw).where(F.col("postcode") != "")


def stage_certificates(raw: DataFrame) -> DataFrame:
    """Latest certificate per (postcode, addr_key): latest lodgement date, null
    dates last, ties to the smallest lmk_key; exact copies collapse into one."""
    return latest_per_key(typed_certificates(raw), ["postcode", "addr_key"], "lodgement_date", "lmk_key")


def stage_postcodes(raw: DataFrame) -> DataFrame:
    """Postcode directory rows with a numeric, non-zero latitude; not de-duplicated."""
    lat = to_double("lat")
    return raw.where(lat.isNotNull() & (lat != 0.0)).select(
        normalise_postcode("pcds").alias("postcode"),
        lat.alias("lat"),
        to_double("long").alias("lon"),
        "oa21", "lsoa21", "msoa21",
        F.col("oslaua").alias("ladcd"),
        "rgn", "ctry",
        to_whole("imd", "int").alias("imd_rank"),
    )


def typed_crime(raw: DataFrame) -> DataFrame:
    """Incident rows typed and trimmed, before the coordinate filter."""
    month = month_start("month")
    crime_id = F.when(strip_spaces("crime_id") != "", F.col("crime_id"))
    return raw.select(
        crime_id.alias("crime_id"),
        month.alias("month"),
        F.year(month).alias("year"),
        F.col("reported_by").alias("force"),
        to_double("longitude").alias("longitude"),
        to_double("latitude").alias("latitude"),
        strip_spaces("location").alias("location"),
        strip_spaces("lsoa_code").alias("lsoa_code"),
        strip_spaces("lsoa_name").alias("lsoa_name"),
        strip_spaces("crime_type").alias("crime_type"),
        strip_spaces("last_outcome_category").alias("last_outcome"),
        strip_spaces("context").alias("context"),
    )


def located() -> Column:
    """Both coordinates of a typed incident read as numbers."""
    return F.col("longitude").isNotNull() & F.col("latitude").isNotNull()


def stage_crime(raw: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Incidents whose two coordinates both read as numbers; optionally only the
    listed (trimmed, exact) incident types.  An empty list keeps no rows."""
    staged = typed_crime(raw).where(located())
    if types is not None:
        staged = staged.where(F.col("crime_type").isin(list(types)) if types else F.lit(False))
    return staged

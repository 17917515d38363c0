"""Sales enriched with their certificate link, certificate attributes, postcode
geography and grid cells: the transaction mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.functions.grid import cell_columns
from placemart.functions.text import address_key
from placemart.operators import linkage
from placemart.session import materialise

ENRICHED_COLUMNS = [
    "transaction_id", "price", "transfer_date", "transfer_year", "transfer_month", "postcode",
    "property_type", "old_new", "duration", "paon", "saon", "street", "town_city", "district",
    "county", "addr_key", "lmk_key", "match_type", "match_score", "current_energy_rating",
    "potential_energy_rating", "current_energy_efficiency", "total_floor_area",
    "number_habitable_rooms", "cert_property_type", "built_form", "construction_age_band",
    "tenure", "main_fuel", "co2_emissions_current", "lodgement_date", "cert_before_sale", "lat",
    "lon", "oa21", "lsoa21", "msoa21", "ladcd", "rgn", "ctry", "imd_rank",
]
MART_COLUMNS = ENRICHED_COLUMNS + ["cell_r7", "cell_r8", "cell_r9", "cell_r10"]

_CERTIFICATE_VALUES = [
    "current_energy_rating", "potential_energy_rating", "current_energy_efficiency", "total_floor_area",
    "number_habitable_rooms", "property_type", "built_form", "construction_age_band", "tenure", "main_fuel",
    "co2_emissions_current", "lodgement_date",
]
#: What the mart needs of certificates.
CERTIFICATE_COLUMNS = ["lmk_key", "postcode", "addr_key", *_CERTIFICATE_VALUES]

#: Certificate values that the mart leaves out unless asked for.
ENERGY_DETAILS = [
    "inspection_date", "potential_energy_efficiency", "number_heated_rooms", "floor_level",
    "co2_emiss_curr_per_floor_area", "energy_consumption_current", "mains_gas_flag", "report_type",
    "heating_cost_current", "lighting_cost_current", "hot_water_cost_current", "walls_description",
    "roof_description", "mainheat_description",
]

_GEO = ["lat", "lon", "oa21", "lsoa21", "msoa21", "ladcd", "rgn", "ctry", "imd_rank"]


def certificate_before_sale(lodged, sold):
    """Three-valued flag: null when the certificate date is null, else lodged <= sold
    (false when the sale date is null)."""
    return F.when(lodged.isNotNull(), F.coalesce(lodged <= sold, F.lit(False)))


def enrich_sales(sales: DataFrame, links: DataFrame, certs: DataFrame, postcodes: DataFrame,
                 certificate_columns: Sequence[str] = ()) -> DataFrame:
    """One row per staged sale (copies kept) with link, certificate and geography.

    ``links`` are those of the sales' addresses (``linkage.address_links``).
    ``certificate_columns`` names further columns of the certificates, such as
    those of ``ENERGY_DETAILS``, to put behind the standard ones.

    Link, certificate and geography are put together per address, so that the
    wide sales move once, to meet their address.  A transaction whose rows
    differ in their address has one link all the same, that of
    ``linkage.left_keys``; such rows are few and joined apart.
    """
    cert_cols = certs.select("postcode", "addr_key", *_CERTIFICATE_VALUES, *certificate_columns).withColumnsRenamed(
        {"addr_key": "cert_key", "property_type": "cert_property_type"})
    geo = postcodes.select("postcode", *_GEO)
    described = links.join(cert_cols, ["postcode", "cert_key"], "left")
    address = ["postcode", "addr_key"]

    # Hashes find the transactions with several addresses without moving their text.
    seen = sales.select(F.xxhash64("transaction_id").alias("_id"), F.xxhash64(*address).alias("_address"))
    several = materialise(seen.groupBy("_id").agg(F.min("_address").alias("a"), F.max("_address").alias("b")).where("a <> b").select("_id"))
    parts = [sales]
    if not several.isEmpty():
        its_id = F.xxhash64("transaction_id") == F.col("_id")
        parts = [sales.join(several, its_id, "left_anti"), sales.join(several, its_id, "left_semi")]
    out = parts[0].join(described.join(geo, "postcode", "left"), address, "left")
    for rest in parts[1:]:
        by_id = linkage.left_keys(rest).join(described, address, "left").drop(*address)
        out = out.unionByName(rest.join(by_id, "transaction_id", "left").join(geo, "postcode", "left"))
    return out.withColumns({
        "match_type": F.coalesce("match_type", F.lit("unmatched")),
        "cert_before_sale": certificate_before_sale(F.col("lodgement_date"), F.col("transfer_date")),
    }).select(*ENRICHED_COLUMNS, *certificate_columns)


def with_cells(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add grid cells at resolutions 7..10 from the row's coordinates."""
    return df.withColumns(cell_columns(lat, lon))


def locate_sales(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Staged sales with postcode geography and cells: the mart's rows without certificate values.

    A sale has one link and a certificate key one row, so links add no rows;
    reports on prices and places read this table and need no linkage."""
    return with_cells(sales.join(postcodes.select("postcode", *_GEO), "postcode", "left"))


def transactions_mart(enriched: DataFrame) -> DataFrame:
    """The enriched sales with cells; columns beyond the standard ones come last."""
    return with_cells(enriched).select(*MART_COLUMNS, *[c for c in enriched.columns if c not in ENRICHED_COLUMNS])


def without_derived(enriched: DataFrame) -> DataFrame:
    """The enriched sales without what ``finished_mart`` derives from their other columns, to move less."""
    return enriched.drop("transfer_month", "addr_key", "cert_before_sale")


def finished_mart(moved: DataFrame) -> DataFrame:
    """The transaction mart from ``without_derived`` sales."""
    return transactions_mart(moved.withColumns({
        "transfer_month": F.month("transfer_date"), "addr_key": address_key("saon", "paon", "street"),
        "cert_before_sale": certificate_before_sale(F.col("lodgement_date"), F.col("transfer_date"))}))


def sale_energy_details(links: DataFrame, certs: DataFrame) -> DataFrame:
    """Running costs, consumption and building descriptions of each sale with a certificate."""
    linked = links.where(F.col("lmk_key").isNotNull()).select("transaction_id", "lmk_key")
    return linked.join(certs.select("lmk_key", *ENERGY_DETAILS), "lmk_key").select("transaction_id", "lmk_key", *ENERGY_DETAILS)

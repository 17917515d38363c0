"""The certificate in force at a sale, on rows made up here."""

import datetime as dt

from placemart.plans.certificate_history import rating_at_sale


def test_links_of_addresses_lead_to_the_certificate_of_the_day(spark):
    """A transaction whose rows differ in their address has one link, that of the first address."""
    day = lambda year: dt.date(year, 1, 1)
    sales = spark.createDataFrame(
        [("moved", day(2020), 1, "AB1 2CD", "9 LOW ROAD"), ("moved", day(2022), 1, "ZZ1 1ZZ", "5 MILL LANE"), ("early", day(2010), 1, "AB1 2CD", "9 LOW ROAD"),
         ("open", day(2022), 1, "ZZ1 1ZZ", "5 MILL LANE"), ("no postcode", day(2022), 1, None, "9 LOW ROAD")],
        "transaction_id string, transfer_date date, price int, postcode string, addr_key string")
    links = spark.createDataFrame([("AB1 2CD", "9 LOW ROAD", "new"), ("ZZ1 1ZZ", "5 MILL LANE", None)], "postcode string, addr_key string, lmk_key string")
    history = spark.createDataFrame(
        [("old", "AB1 2CD", "FLAT 9", 7, day(2015), "D", 60, 50.0), ("new", "AB1 2CD", "9 LOW ROAD", 7, day(2021), "B", 85, 51.0)],
        "lmk_key string, postcode string, addr_key string, uprn long, lodgement_date date, current_energy_rating string, "
        "current_energy_efficiency int, total_floor_area double")
    found = rating_at_sale(sales, links, history.where("lmk_key = 'new'"), history)
    got = {(r["transaction_id"], r["transfer_date"].year): (r["lmk_key"], r["lmk_key_at_sale"], r["rating_at_sale"]) for r in found.collect()}
    assert got == {("moved", 2020): ("new", "old", "D"), ("moved", 2022): ("new", "new", "B"), ("early", 2010): ("new", None, None),
                   ("open", 2022): (None, None, None), ("no postcode", 2022): (None, None, None)}

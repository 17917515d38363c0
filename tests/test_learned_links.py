"""Learned link weights on addresses made up here, half of which are written differently on the certificate."""

import random
from types import SimpleNamespace

from placemart.operators import learned_links as learned
from placemart.plans import jobs


def test_links_follow_numbers_and_names(spark):
    random.seed(12)
    sales, certs, right = [], [], {}
    for i in range(1500):
        postcode, number = f"P{i % 60}", i // 60 + 1
        street = random.choice(["ELM ROAD", "MILL LANE"]) if i % 2 else "HIGH STREET"
        flat = i % 3 == 0
        key = f"FLAT {number} {random.choice(['OAK', 'ASH', 'BAY'])} HOUSE {street}" if flat else f"{number} {street}"
        written = key.replace("STREET", "ST").replace("HOUSE", "HOUS") if i % 4 < 2 else key
        sales.append((f"s{i}", postcode, key, street, "F" if flat else "T"))
        if i % 5:
            certs.append((f"c{i:04}", postcode, written + random.choice(["", " LOCALITY"]), "FLAT" if flat else "HOUSE"))
            right[f"s{i}"] = f"c{i:04}"
    sales += [("elsewhere", "P999", "1 HIGH STREET", "HIGH STREET", "T"), ("nowhere", None, "1 HIGH STREET", None, "O"),
              ("bare", "P1", "", None, "O"), ("s1", "P1", "1 ZZZ ROW", "ZZZ ROW", "T")]
    sold = spark.createDataFrame(sales, "transaction_id string, postcode string, addr_key string, street string, property_type string")
    certified = spark.createDataFrame(certs, "lmk_key string, postcode string, addr_key string, property_type string")
    keys = learned.sale_addresses(sold)
    pairs = learned.compared_pairs(keys, certified)
    model = learned.learn_weights(learned.pattern_counts(pairs, keys, certified))
    again = learned.stored_weights(learned.weight_table(spark, model))
    assert again == model
    links = {r[0]: (r[1], r[2]) for r in learned.best_links(keys, certified, pairs, again).collect()}
    assert len(links) == 1503 and all(0 <= p <= 1 and (key is None) == (p < 0.5) for key, p in links.values())
    assert links["elsewhere"] == links["nowhere"] == (None, 0.0) and links["bare"][0] is None
    assert sum(links[s][0] == right.get(s) for s in links) >= 0.97 * len(links)


def test_without_any_pair(spark):
    sold = spark.createDataFrame([("a", "P1", "1 X", "X", "T")], "transaction_id string, postcode string, addr_key string, street string, property_type string")
    none = spark.createDataFrame([], "lmk_key string, postcode string, addr_key string, property_type string")
    pairs = learned.compared_pairs(sold, none)
    model = learned.learn_weights(learned.pattern_counts(pairs, sold, none))
    assert [tuple(r) for r in learned.best_links(sold, none, pairs, model).collect()] == [("a", None, 0.0)]


def test_the_fixed_threshold_is_measured_on_the_stored_addresses(spark, monkeypatch, tmp_path, caplog):
    """Both errors come from the same sale addresses and certificates; neither is staged again."""
    homes = [(f"{i}", f"P{i % 9}", f"{i} HIGH STREET") for i in range(90)]
    sold = spark.createDataFrame([(f"s{i}", p, key, "HIGH STREET", "T") for i, p, key in homes],
                                 "transaction_id string, postcode string, addr_key string, street string, property_type string")
    certs = spark.createDataFrame([(f"c{i}", p, key, "HOUSE", int(i)) for i, p, key in homes],
                                  "lmk_key string, postcode string, addr_key string, property_type string, uprn long")
    numbers = spark.createDataFrame([(f"s{i}", int(i)) for i, *_ in homes], "transaction_id string, uprn long")
    tables = SimpleNamespace(staged_sales=sold, staged_certificates=certs, src=SimpleNamespace(table=lambda name: numbers))
    monkeypatch.setattr(jobs, "Workspace", lambda spark, root: tables)
    with caplog.at_level("INFO", logger=jobs.__name__):
        links = jobs.learned_weight_links(spark, "", str(tmp_path / "weights"))
    assert {tuple(r) for r in links.select("transaction_id", "lmk_key").collect()} == {(f"s{i}", f"c{i}") for i, *_ in homes}
    assert "error of learned links 0.0, of the fixed threshold 0.0" in caplog.text

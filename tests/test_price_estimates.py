"""Price estimates on sales made up here, whose prices follow a known rule with noise."""

import math
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from placemart.plans import price_estimates

SCHEMA = ("transaction_id string, price int, transfer_year int, property_type string, old_new string, duration string, rgn string, "
          "ladcd string, msoa21 string, current_energy_rating string, built_form string, total_floor_area float")


def test_estimates_follow_the_market_and_ignore_own_prices(spark, tmp_path):
    random.seed(6)
    rows = []
    for i in range(4000):
        year, kind, region = random.randrange(2018, 2026), random.choice("DST"), random.choice(["R1", "R2", None])
        area = random.choice([None, random.uniform(40, 200)])
        log_price = 12 + 0.05 * (year - 2018) + {"D": 0.6, "S": 0.2, "T": 0.0}[kind] + (region == "R1") * 0.5
        log_price += 0.8 * math.log((area or 90) / 90) + random.gauss(0, 0.1)
        rows.append((str(i), int(math.exp(log_price)), year, kind, "N", "F", region, "L", f"M{i % 7}", None, "", area))
    mart = spark.createDataFrame(rows, SCHEMA)
    model = price_estimates.learn(mart.where("transfer_year < 2025"))
    model.write().save(str(tmp_path / "model"))
    later = mart.where("transfer_year = 2025")
    errors = price_estimates.median_errors(price_estimates.estimate(model, later), mart.where("transfer_year = 2024")).first()
    assert errors["model"] < 0.15 < errors["plain_guess"]
    unseen = spark.createDataFrame([("a", 1, 2025, "X", "Y", None, "new", None, "new", "Z", None, None),
                                    ("b", 9, 2025, "X", "Y", None, "new", None, "new", "Z", None, None)], SCHEMA)
    one, two = price_estimates.estimate(PipelineModel.load(str(tmp_path / "model")), unseen).select("estimated_price").collect()
    assert one == two and one[0] > 0
    assert price_estimates.estimate(model, later.where(F.lit(False))).count() == 0

"""A mart that is written again into its folder."""

from placemart.plans import jobs
from placemart.sources import sinks
from tests.conftest import data_dir


def test_mart_written_twice_is_gathered_once(spark, monkeypatch):
    calls, gather = [], sinks.gather
    for module in (sinks, jobs):
        monkeypatch.setattr(module, "gather", lambda *a: calls.append(a[1]) or gather(*a))
    assert jobs.transactions_mart_read_back(spark, data_dir("sf0.001")).count() > 0
    assert calls == ["transfer_year"]

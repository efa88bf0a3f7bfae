"""Landed pages are parsed once, and decoders read the store of their records like the pages."""

from oracle import data_dir
from syncframe.sources import decoders
from syncframe.sources.landing import landed_records, store_records
from syncframe.sources.tables import read_table


def test_decoders_read_the_store_like_the_pages(spark, tmp_path):
    pages = read_table(spark, data_dir("odd"), "landed_pages")
    store = store_records(pages, str(tmp_path / "records"))
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    for decode in (decoders.decode_bills, decoders.decode_payments, decoders.vendor_records, decoders.travel_user_records, decoders.department_records):
        assert rows(decode(store)) == rows(decode(pages)) != []
    plan = decoders.vendor_records(store)._jdf.queryExecution().executedPlan().toString()
    assert "parse_json" not in plan.lower() and "PartitionFilters: [isnotnull(endpoint" in plan


def test_a_body_is_parsed_once(spark):
    records = landed_records(read_table(spark, data_dir("odd"), "landed_pages"))
    records.collect()
    plan = records._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1

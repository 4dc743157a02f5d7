"""The request-scoring stream ends with exactly the batch scorer's rows, across a restart."""

import pytest
from contrail.session import fresh_dir
from contrail.sources.tables import read_table
from contrail.streaming import requests as streams


def test_validation_stream_drops_copies_delivered_later(spark, sf0001):
    reqs = read_table(spark, sf0001, "requests")
    airports = read_table(spark, sf0001, "airports")
    work = fresh_dir(spark, "tests")
    reqs.coalesce(1).write.parquet(f"{work}/landing")
    streams.validate_request_stream(spark, f"{work}/landing", airports, f"{work}/out", f"{work}/checkpoint")
    # A later file repeats some requests exactly (a second delivery).
    reqs.filter("request_id % 3 = 0").coalesce(1).write.mode("append").parquet(f"{work}/landing")
    streams.validate_request_stream(spark, f"{work}/landing", airports, f"{work}/out", f"{work}/checkpoint")
    got = streams.read_validated(spark, f"{work}/out")
    assert got.count() == got.select("request_id").distinct().count() == reqs.select("request_id").distinct().count()

"""Polling as a stream. The endpoints are local files made up for the test."""

import time

from tradeflow import jobs
from tradeflow.sources.polling import MISSED, poll_stream


def test_a_restart_skips_no_poll_and_repeats_none(spark, scratch):
    with open(f"{scratch}/reply.json", "w") as file:
        file.write('[{"tid": 1}]')
    feeds = {"bitfinex": f"file://{scratch}/reply.json", "poloniex": f"file://{scratch}/missing.json"}

    def run(seconds):
        polls = poll_stream(spark, feeds, every_seconds=1)
        query = polls.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp").trigger(processingTime="1 second").start()
        time.sleep(seconds)
        query.stop()

    run(8)
    time.sleep(2)
    run(8)
    rows = spark.read.parquet(f"{scratch}/out").orderBy("fetched_at").collect()
    for feed in feeds:
        own = [r for r in rows if r.feed == feed]
        seconds = [int(r.fetched_at.timestamp()) for r in own]
        assert len(own) > 8 and seconds == list(range(seconds[0], seconds[0] + len(own)))
        assert any(r.error == MISSED for r in own)
    assert {r.body for r in rows if r.feed == "bitfinex" and not r.error} == {'[{"tid": 1}]'}
    assert all("URLError" in r.error for r in rows if r.feed == "poloniex" and r.error != MISSED)


def test_polls_land_as_objects(spark, scratch):
    with open(f"{scratch}/reply.json", "w") as file:
        file.write("[{\n}]")
    query = jobs.start_polling(spark, {"bitfinex": f"file://{scratch}/reply.json"}, f"{scratch}/landing", f"{scratch}/cp", every_seconds=1)
    time.sleep(6)
    query.stop()
    landed = spark.read.text(f"{scratch}/landing").collect()
    assert landed and {tuple(r) for r in landed} == {("[{ }]", "bitfinex")}

"""Streaming upserts equal the batch jobs, also across a stop and a restart."""

from __future__ import annotations

import tempfile

from ruralcast.plans.contracts import current_contract_rows
from ruralcast.plans.series import observations, payload_rejects
from ruralcast.sources.raw import read_raw
from ruralcast.streaming.feeds import contracts_stream, observations_stream, stream_rejects
from tests.compare import frames_match


def test_contract_stream_survives_a_restart(spark, data_dir):
    feed = read_raw(spark, str(data_dir / "sf0.001"), "credit_contracts")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = (f"{state}/checkpoint", f"{state}/table")
    pieces = feed.randomSplit([1.0] * 4, seed=17)
    for i, piece in enumerate(pieces[:2]):
        piece.write.mode("overwrite").parquet(f"{folder}/part{i}")
    # first run sees half of the files, then stops
    contracts_stream(spark, f"{folder}/part*", glob=None, paths=paths)
    for i, piece in enumerate(pieces[2:], start=2):
        piece.write.mode("overwrite").parquet(f"{folder}/part{i}")
    # the restart resumes from the checkpoint and reads only the new files
    got = contracts_stream(spark, f"{folder}/part*", glob=None, paths=paths).toPandas()
    want = current_contract_rows(feed).toPandas()[got.columns.tolist()]
    ok, why = frames_match(got, want)
    assert ok, why


def test_observation_stream_and_rejects_equal_the_batch_jobs(spark, data_dir):
    feed = read_raw(spark, str(data_dir / "sf0.001"), "series_payloads")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = (f"{state}/checkpoint", f"{state}/table")
    pieces = feed.randomSplit([1.0, 1.0, 1.0], seed=5)
    pieces[0].write.parquet(f"{folder}/part_a")
    observations_stream(spark, f"{folder}/part*", glob=None, paths=paths)
    pieces[1].write.parquet(f"{folder}/part_b")
    pieces[2].write.parquet(f"{folder}/part_c")
    got = observations_stream(spark, f"{folder}/part*", glob=None, paths=paths).toPandas()
    ok, why = frames_match(got, observations(feed).toPandas()[got.columns.tolist()])
    assert ok, why
    rej = stream_rejects(spark, paths[1]).toPandas()
    want = payload_rejects(feed).toPandas()[rej.columns.tolist()]
    ok, why = frames_match(rej, want)
    assert ok, why

"""The stream equals the batch load for a split into micro-batches and a restart."""

import os
import time

from pyspark.sql import functions as F

from helpers import packet, packets_df
from pulsegrid.jobs.common import fresh_warehouse
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.monitoring import data_completeness, vitals_summary
from pulsegrid.session import new_folder
from pulsegrid.sources.packets import read_packets
from pulsegrid.streaming import ingest as SI
from pulsegrid.streaming import tables as ST


def _land(packets, folder, n):
    packets.repartitionByRange(n, "seq").sortWithinPartitions("seq").write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    t0 = time.time() - 1000
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (t0 + i, t0 + i))
    return files


def test_stream_equals_batch(spark, data_root, tmp_path):
    packets = read_packets(spark, os.path.join(data_root, "sf0.001", "packets.parquet"))
    batch = fresh_warehouse(spark, "test-batch")
    ingest_load(packets, batch)

    staged = str(tmp_path / "staged")
    files = _land(packets, staged, 4)
    live = str(tmp_path / "live")
    os.makedirs(live)
    wh = fresh_warehouse(spark, "test-stream")
    ckpt = new_folder(spark, "test-ckpt")
    for part in (files[:2], files[2:]):  # second run restarts from the checkpoint
        for i, f in enumerate(part):
            os.link(os.path.join(staged, f), os.path.join(live, f))
            t = os.path.getmtime(os.path.join(staged, f))
            os.utime(os.path.join(live, f), (t, t))
        for q in SI.start_ingest(SI.packet_stream(spark, live, 1), wh, f"{ckpt}/in", available_now=True):
            q.awaitTermination()
        q = ST.start_fever_alert(wh, f"{ckpt}/fever", available_now=True)
        q.awaitTermination()

    def rows(w, name, cols):
        return sorted(tuple(r) for r in w.read(name).select(*cols).collect())

    # Deliver the last micro-batch again: forget its commit and restart.
    commits = os.path.join(ckpt.replace("file:", ""), "in", "samples", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    before = {t: wh.read(t).count() for t in ("samples", "readings", "health_events", "hot_vitals")}
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    for q in SI.start_ingest(SI.packet_stream(spark, live, 1), wh, f"{ckpt}/in", available_now=True):
        q.awaitTermination()
    assert str(last) in os.listdir(commits)
    assert {t: wh.read(t).count() for t in before} == before

    cols = ["seq", "sensor_id", "ts_smp", "ts_ing", "hr", "temp", "SpO2", "battery", F.concat_ws(",", "flags")]
    assert rows(wh, "samples", cols) == rows(batch, "samples", cols)
    assert rows(wh, "quarantine", ["seq", "reason"]) == rows(batch, "quarantine", ["seq", "reason"])
    assert wh.readings().count() == batch.readings().count()
    from pulsegrid.plans import episodes as E

    live_alerts = sorted(tuple(r) for r in ST.read_live_alerts(wh).collect())
    batch_alerts = sorted(tuple(r) for r in E.fever_alert(batch.readings()).collect())
    assert live_alerts == batch_alerts


def test_live_totals_equal_those_of_all_readings(spark):
    wh, ckpt = fresh_warehouse(spark, "test-totals"), new_folder(spark, "test-totals-ckpt")
    days = ("2027-04-18T10:00:00Z", "2027-04-19T11:00:00Z", "2027-04-19T12:00:00Z")
    packets = packets_df(spark, [packet(ts=t, hr=h) for t, h in zip(days * 3, (60, 61, 999, None, 64, 65, 66, "x", 68))])
    for load in ("seq <= 4", "seq > 4", "seq > 9"):  # the last one brings nothing new
        ingest_load(packets.where(load), wh)
        for name, start in (("summary", ST.start_vitals_summary), ("completeness", ST.start_data_completeness)):
            query = start(wh, f"{ckpt}/{name}", available_now=True)
            query.awaitTermination()
            # The state is the table itself, so its size sets the number of tasks.
            assert not query.lastProgress or not query.lastProgress["stateOperators"]
    for live, whole in ((ST.read_live_summary(wh), vitals_summary(wh.readings())), (ST.read_live_completeness(wh), data_completeness(wh.readings()))):
        assert live.columns == whole.columns
        assert sorted(map(tuple, live.collect())) == sorted(map(tuple, whole.collect()))

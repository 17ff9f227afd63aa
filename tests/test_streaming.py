import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tarekit.plans import layers


def _split_landing(src_dir, parts):
    """Copy the landed messages into several files ordered by broker time."""
    out = tempfile.mkdtemp(prefix="landing-")
    df = pd.read_parquet(f"{src_dir}/scale_messages.parquet").sort_values("ingest_ts")
    size = (len(df) + parts - 1) // parts
    for i in range(parts):
        df.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(out, f"part-{i:03d}.parquet"), index=False)
    return out


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keyed_state_finds_first_arrivals(spark, tmp_path, monkeypatch):
    import datetime as dt

    from tarekit.operators import clean, ingest
    from tarekit.plans import silver_table
    from tarekit.plans.jobs import BRONZE, open_warehouse
    from tarekit.schemas import BRONZE_SCHEMA
    from tarekit.streaming import jobs as streams
    from tests.conftest import messages, reading

    wh = open_warehouse(spark, str(tmp_path / "wh"))
    wh.create_layers({BRONZE: BRONZE_SCHEMA})
    hour = lambda h: dt.datetime(2024, 3, 8, h)
    reads = []
    monkeypatch.setattr(silver_table, "read_silver", lambda w, read=silver_table.read_silver: reads.append(1) or read(w))
    landed = []
    for rows, looks in [
        ([(0, 1, hour(10), "a"), (0, 2, hour(11), "b"), (0, 3, hour(12), "a")], 0),
        ([(0, 4, hour(13), "a"), (0, 5, hour(13), "c")], 0),           # a repeat and a new reading
        ([(1, 1, hour(9), "b"), (1, 2, hour(9), "d")], 1),             # b had an earlier arrival
        ([(1, 1, hour(9), "b")], 0),                                   # landed twice
    ]:
        landed += rows
        batch = messages(spark, [(p, o, t, reading(event_id=e, operator_id=f"OP-{o}")) for p, o, t, e in rows])
        wh.append(ingest.accepted(ingest.route(ingest.decode(batch))), *BRONZE)
        reads.clear()
        streams.drain([streams.start_silver(wh, str(tmp_path / "cp"))])
        assert bool(reads) == bool(looks)
        firsts = {e: min((t, p, o) for p, o, t, name in landed if name == e) for *_, e in landed}
        stored = {r["event_id"]: (r["ingest_ts"], r["kafka_partition"], r["kafka_offset"]) for r in silver_table.read_silver(wh).collect()}
        assert stored == firsts and silver_table.read_silver(wh).count() == len(firsts)
    # A replayed micro-batch is not logged again, and another writer's rows are respected.
    last = silver_table.last_upsert(wh)
    writer = next(p.name.split("=")[0] for p in (tmp_path / "wh" / "silver" / "writers").iterdir())
    rows = silver_table.read_silver(wh).withColumns({"_changed": F.lit(True), "_replaces": F.lit(False)})
    silver_table.upsert_micro_batch(wh, writer, 2, rows)
    assert silver_table.last_upsert(wh) == last
    added = messages(spark, [(2, 1, hour(8), reading(event_id="e"))])
    silver_table.upsert_silver(wh, clean.silver_readings(ingest.accepted(ingest.route(ingest.decode(added))), F.current_timestamp()))
    later = messages(spark, [(2, 2, hour(14), reading(event_id="e"))])
    wh.append(ingest.accepted(ingest.route(ingest.decode(later))), *BRONZE)
    streams.drain([streams.start_silver(wh, str(tmp_path / "cp"))])
    assert silver_table.last_upsert(wh) == last + 1
    assert [r["kafka_offset"] for r in silver_table.read_silver(wh).where("event_id = 'e'").collect()] == [1]

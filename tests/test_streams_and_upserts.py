"""Restart safety of the continuous audits and exactness of the keyed upsert."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlint.plans import latest, line_audit
from ledgerlint.plans.corpus import Corpus
from ledgerlint.sources import tables
from ledgerlint.streaming.audit_stream import AuditStream
from ledgerlint.streaming.compiler_stream import CompilerStream
from ledgerlint.sources import compiler


def _split_write(df, folder, name, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files ordered by ``order_col`` (arrival order)."""
    os.makedirs(folder, exist_ok=True)
    rows = df.orderBy(order_col).collect()
    step = (len(rows) + parts - 1) // parts
    spark = df.sparkSession
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts) if rows[i * step:(i + 1) * step]]


def _stage(files, target, upto):
    """Make the first ``upto`` chunk folders visible as single files in ``target``."""
    os.makedirs(target, exist_ok=True)
    for i, d in enumerate(files[:upto]):
        src = [f for f in os.listdir(d) if f.endswith(".parquet")][0]
        dst = f"{target}/{name_of(i)}"
        if not os.path.exists(dst):
            os.link(os.path.join(d, src), dst)


def name_of(i):
    return f"contract_sources-{i:03d}.parquet"


def test_stream_audit_restart_matches_batch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    src = tables.contract_sources(spark, folder)
    pats, weights = tables.audit_patterns(spark, folder), tables.severity_weights(spark, folder)
    work = tempfile.mkdtemp(prefix="stream-audit-")
    files = _split_write(src, f"{work}/chunks", "contract_sources", 4, "received_at")
    inbox = f"{work}/inbox"
    job = AuditStream(spark, f"{work}/out", pats, weights)
    # First run sees half the files, then stops; the restart with the same
    # checkpoint sees the rest. A replay of the last batch must change nothing.
    _stage(files, inbox, 2)
    job.run(inbox, f"{work}/ckpt", "contract_sources-*.parquet", max_files_per_trigger=1)
    _stage(files, inbox, len(files))
    job.run(inbox, f"{work}/ckpt", "contract_sources-*.parquet", max_files_per_trigger=1)
    last = job.handled.read().agg(F.max("batch_id")).first()[0]
    batch_rows = spark.read.parquet(*[f"{inbox}/{name_of(i)}" for i in range(len(files))])
    job.handle(batch_rows.where(F.lit(False)), last + 1)
    got = sorted(tuple(r) for r in job.result().collect())
    want = sorted(tuple(r) for r in line_audit.audit(Corpus(src, pats, weights)).collect())
    assert got == want
    q = sorted(tuple(r) for r in job.quarantine.read().drop("batch_id").collect())
    assert q == sorted(tuple(r) for r in Corpus(src, pats, weights).rejects.collect())


def test_stream_compiler_ingest_matches_batch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    outs = tables.compiler_outputs(spark, folder)
    srcs = tables.contract_sources(spark, folder)
    work = tempfile.mkdtemp(prefix="stream-compiler-")
    os.makedirs(f"{work}/inbox")
    rows = outs.orderBy("compiled_at").collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], outs.schema).coalesce(1).write.parquet(f"{work}/a")
    spark.createDataFrame(rows[half:], outs.schema).coalesce(1).write.parquet(f"{work}/b")
    job = CompilerStream(spark, f"{work}/out", srcs)
    for i, d in enumerate(("a", "b")):
        f = [x for x in os.listdir(f"{work}/{d}") if x.endswith(".parquet")][0]
        os.link(f"{work}/{d}/{f}", f"{work}/inbox/compiler_outputs-{i}.parquet")
        job.run(f"{work}/inbox", f"{work}/ckpt", "compiler_outputs-*.parquet")
    got = sorted(tuple(r) for r in job.result().collect())
    want = sorted(tuple(r) for r in compiler.issues(compiler.latest_runs(outs, srcs), srcs).collect())
    assert got == want


def test_latest_merge_in_two_halves(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    src = tables.contract_sources(spark, folder)
    pats, weights = tables.audit_patterns(spark, folder), tables.severity_weights(spark, folder)
    times = sorted(r.received_at for r in src.select("received_at").collect())
    cut = times[len(times) // 2]
    first = src.where(F.col("received_at") <= cut)
    second = src.where(F.col("received_at") > cut)
    # A redelivered copy of the first half arriving again with the second.
    second = second.unionByName(first.limit(5))
    state = latest.merge(None, latest.versions(Corpus(first, pats, weights)))
    state = latest.merge(state, latest.versions(Corpus(second, pats, weights)))
    got = sorted(tuple(r) for r in latest.current(state).collect())
    want = sorted(tuple(r) for r in latest.current(latest.merge(None, latest.versions(Corpus(src, pats, weights)))).collect())
    assert got == want

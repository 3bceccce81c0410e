"""Corrected digests equal those of one notification job per run and report date."""

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import sf_dir
from costlens.functions.dates import end_of_day
from costlens.operators import digest, reports
from costlens.plans import refresh
from costlens.sources.tables import UsageTables


def test_corrections_equal_separate_runs(spark, tmp_path):
    folder, first, last = sf_dir("odd"), dt.date(2024, 2, 28), dt.date(2024, 3, 1)
    t = UsageTables.load(spark, folder)
    expected, told = set(), {}
    for run in [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]:
        known = t.metering.where(F.col("inserted_at") <= F.lit(str(end_of_day(run))).cast("timestamp_ntz"))
        for day in [run - dt.timedelta(days=n) for n in (1, 0)]:
            if day < first:
                continue
            report = reports.account_report(known, t.storage, t.billing, end_of_day(day))
            for r in digest.webhook_payloads(digest.digest(digest.digest_lines(reports.report_feed(report)))).collect():
                key, text = (day, r["account_id"], r["channel"]), json.loads(r["payload"])["text"]
                if told.get(key) != text:
                    expected.add((run, *key, key in told, text))
                told[key] = text
    run = lambda: refresh.corrected_digest_outbox(spark, folder, str(first), str(last), 1, str(tmp_path))
    parsed = lambda rows: [(*tuple(r)[:5], json.loads(r["payload"])["text"]) for r in rows.collect()]
    got = parsed(run())
    assert len(got) == len(expected) and set(got) == expected
    assert any(correction for *_, correction, _ in got)
    assert len(parsed(run())) == len(got)

"""Typed loads, rejects and the file catalog against row-by-row Python statements."""

import os

import model
from support import assert_same_rows
from tickline.plans import jobs


def test_quote_load_matches_model(spark, base):
    got = jobs.quote_load(spark, base).drop("loaded_at")
    assert_same_rows([tuple(r) for r in got.collect()], model.quote_load(base))


def test_alert_load_matches_model(spark, base):
    got = jobs.alert_load(spark, base).drop("loaded_at")
    assert_same_rows([tuple(r) for r in got.collect()], model.alert_load(base))


def test_envelope_rejects_match_model(spark, base):
    got = jobs.envelope_rejects(spark, base).drop("kafka_timestamp")
    expected = [r for r in model.envelope_rejects(base) if r[4] != "not_utf8"]
    actual = [tuple(r) for r in got.collect() if r.reason != "not_utf8"]
    assert_same_rows([(t, p, o, v if reason != "null_value" else None, reason)
                      for t, p, o, v, reason in actual], expected)


def test_reject_report_counts_rejects(spark, base):
    report = jobs.raw_zone_rejects_report(spark, base).collect()
    assert sum(r.records for r in report) == len(model.envelope_rejects(base))


def test_file_catalog_lists_every_parquet_file(spark, base):
    got = {os.path.basename(r.path): r.length for r in jobs.raw_file_catalog(spark, base).collect()}
    expected = {f: os.path.getsize(f"{base}/{f}") for f in os.listdir(base) if f.endswith(".parquet")}
    assert got == expected

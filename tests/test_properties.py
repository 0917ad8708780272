"""Property checks of the parsing and rounding helpers against plain-Python statements."""

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from tickline.functions import jsontext, numbers, times

# Each example is a Spark job over a list of values, so examples are few and not shrunk.
SETTINGS = settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.generate])

texts = st.one_of(
    st.none(),
    st.from_regex(r"[0-9]{1,10}", fullmatch=True),
    st.from_regex(r"[+-]?[0-9]{0,4}\.?[0-9]{0,4}", fullmatch=True),
    st.tuples(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 1, 1)),
              st.sampled_from(["T", " "])).map(lambda p: p[0].isoformat(sep=p[1])),
    st.text(max_size=12),
)


def python_event_time(ts, date):
    if ts is not None and model.DIGITS.fullmatch(ts):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(ts))
    t = model.iso_time(ts)
    if t is not None:
        return t
    if date is not None and model.ISO_DATE.fullmatch(date):
        try:
            return dt.datetime.combine(dt.date.fromisoformat(date), dt.time())
        except ValueError:
            return None
    return None


@SETTINGS
@given(st.lists(st.tuples(texts, st.one_of(st.none(), st.dates().map(str), st.text(max_size=10))),
                min_size=50, max_size=200))
def test_event_time_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "ts STRING, d STRING")
    got = [r[0] for r in df.select(times.event_time(F.col("ts"), F.col("d"))).collect()]
    assert got == [python_event_time(ts, d) for ts, d in rows]


@SETTINGS
@given(st.lists(texts, min_size=50, max_size=200))
def test_decimal_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(numbers.decimal_text(F.col("v"))).collect()]
    assert got == [model.decimal_text(v) for v in values]


cents = st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda c: c / 100)


@SETTINGS
@given(st.lists(st.tuples(cents, cents), min_size=50, max_size=200))
def test_pct_change_rounds_half_up_on_the_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n DOUBLE, b DOUBLE")
    got = [r[0] for r in df.select(numbers.pct_change(F.col("n"), F.col("b"))).collect()]
    for (n, b), value in zip(pairs, got):
        if b == 0:
            assert value is None
            continue
        x = (n - b) / b * 100
        expected = float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert math.isclose(value, expected, abs_tol=1e-9), (n, b, x, value, expected)


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
              st.floats(allow_nan=True, allow_infinity=False), st.text(max_size=8)),
    lambda children: st.one_of(st.lists(children, max_size=3),
                               st.dictionaries(st.text(max_size=5), children, max_size=3)),
    max_leaves=8)
objects = st.dictionaries(st.text(max_size=6), json_values, max_size=4).map(json.dumps)
# Made-up payloads for the test: whole objects, cut-off objects and other JSON values.
payloads = st.one_of(
    objects,
    st.tuples(objects, st.integers(0, 40)).map(lambda p: p[0][: max(len(p[0]) - p[1], 0)]),
    json_values.map(json.dumps),
    st.text(max_size=12))


@SETTINGS
@given(st.lists(payloads, min_size=50, max_size=150))
def test_json_object_check_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(jsontext.is_json_object(F.col("t"))).collect()]
    assert got == [model.json_object(t) is not None for t in texts]


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
                min_size=50, max_size=200))
def test_iso_text_matches_python_isoformat(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t TIMESTAMP_NTZ")
    got = [r[0] for r in df.select(times.iso_text(F.col("t"))).collect()]
    assert got == [v.isoformat() for v in values]

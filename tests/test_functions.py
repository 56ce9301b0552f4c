"""Unit tests for the date, number, object key and JSON functions."""

import json
import random
from datetime import date, timedelta
from itertools import product
from urllib.parse import unquote_plus

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from foliolake.functions.dates import (
    parse_day,
    parse_instant,
    seconds_between,
    time_bucket,
    week_start,
    with_lookback,
)
from foliolake.functions.json_text import parse_json_object
from foliolake.functions.numbers import NumberFormat, parse_decimal, parse_integer
from foliolake.functions.object_keys import day_text, decode_key, snapshot_key
from tests.builders import at, frame, june


def apply(spark, column_fn, values, data_type="STRING"):
    """Apply a column function to the values and return a mapping from each input to its result."""
    values = list(values)
    results = (
        frame(spark, f"value {data_type}", [(value,) for value in values])
        .select(column_fn(col("value")))
        .toArrow()
    )
    return dict(zip(values, results.column(0).to_pylist()))


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "oops",
        "2024-3-5",
        "2024-02-30",
        "2023-02-29",
        "20240305",
        " 2024-03-05",
        "2024-03-05\n",
    ]
    invalid += ["2024-03-05T10:00", "0000-01-01", "２０２４-03-05"]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(invalid),
    }
    assert apply(spark, parse_day, expected) == expected


def test_parse_instant_accepts_only_documented_format(spark):
    invalid = [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00.000",
        "2024-03-10T02:30:00.000Z",
        "2024-03-10T25:00:00.000",
    ]
    expected = {
        "2024-03-10T02:30:00.125": at("2024-03-10T02:30:00.125"),
        **dict.fromkeys(invalid),
    }
    assert apply(spark, parse_instant, expected) == expected


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    start = expr("TIMESTAMP_NTZ '2024-03-10 01:00:00'")
    timestamps = [
        at("2024-03-10T02:29:59.999999"),
        at("2024-03-10T02:30:00"),
        at("2024-03-10T04:00:00.5"),
    ]
    seconds = apply(
        spark, lambda end: seconds_between(start, end), timestamps, "TIMESTAMP_NTZ"
    )
    assert list(seconds.values()) == [5399.999999, 5400.0, 10800.5]
    ten_minutes = timedelta(minutes=10)
    bucket_offsets = apply(
        spark,
        lambda ts: time_bucket(ts, ten_minutes) - time_bucket(start, ten_minutes),
        timestamps,
        "TIMESTAMP_NTZ",
    )
    assert list(bucket_offsets.values()) == [8, 9, 18]
    keys = apply(
        spark, lambda ts: snapshot_key(lit("IdX"), ts), timestamps[:1], "TIMESTAMP_NTZ"
    )
    assert list(keys.values()) == ["raw/dt=2024-03-10/idx_022959.parquet"]


def test_weeks_start_on_monday(spark):
    expected = {june(9): june(3), june(10): june(10), june(16): june(10)}
    assert apply(spark, week_start, expected, "DATE") == expected


def test_lookback_merges_overlapping_windows_and_stops_at_min_date():
    assert with_lookback([june(12), june(10)], 3) == [june(day) for day in range(8, 13)]
    assert with_lookback([date.min]) == [date.min]


def test_numbers_parse_only_in_specified_format(spark):
    # Maps input text to (Brazilian weight, Brazilian quantity, plain weight, plain quantity).
    expected = {
        "2.875": (2875.0, 2875, 2.875, None),
        "2,875": (2.875, None, None, None),
        "1.234,567": (1234.567, None, None, None),
        "4.380.195.841": (4380195841.0, 4380195841, None, None),
        " -42 ": (-42.0, -42, -42.0, -42),
        "9223372036854775807": (2.0**63, 2**63 - 1, 2.0**63, 2**63 - 1),
        "9223372036854775808": (2.0**63, None, 2.0**63, None),
    }
    unparseable = [
        None,
        "",
        "-",
        "n/a",
        "NaN",
        "Infinity",
        "1e3",
        "1d",
        "+1",
        "1,",
        ",5",
        "1,2,3",
        "\t1",
        "1\n",
        ". 5",
    ]
    expected.update(dict.fromkeys(unparseable, (None,) * 4))
    for position, (number_format, parse) in enumerate(
        product(NumberFormat, (parse_decimal, parse_integer))
    ):
        actual = apply(spark, lambda text: parse(text, number_format), expected)
        assert actual == {text: values[position] for text, values in expected.items()}


KEY_FRAGMENTS = st.sampled_from(
    [*"%+/=az2é", "%25", "%3D", "%c3", "%A9", "%FF", "%E2%82"]
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(KEY_FRAGMENTS).map("".join), min_size=30))
def test_decode_key_matches_unquote_plus(spark, keys):
    assert apply(spark, decode_key, keys) == {key: unquote_plus(key) for key in keys}


def test_day_text_extracts_first_dt_segment(spark):
    expected = {
        "raw/dt=2024-01-10/a.parquet": "2024-01-10",
        "raw/dt=2024-01-08=x/a.parquet": "2024-01-08",
        "raw/xdt=1/dt=2/raw/dt=3/a.parquet": "2",
        "dt=oops": "oops",
        "raw/dt=/a.parquet": "",
        "raw/misc/a.parquet": None,
    }
    assert apply(spark, day_text, expected) == expected


def test_parse_json_object_requires_single_complete_object_matching_schema(spark):
    malformed = [
        None,
        "",
        "null",
        "3",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": "1"}',
        "{'a': 1}",
    ]
    malformed += [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        '{"a": 1}]} junk',
        '{"a": 1}],"x":[1',
    ]
    malformed += ['{"a": 1}],"values":[{},{"a": 2}', '{"a": 1},{"_seal": ""}]}']
    expected = {
        ' {"a": 1, "extra": [2]}\n': {"a": 1},
        "{}": {"a": None},
        **dict.fromkeys(malformed),
    }
    assert (
        apply(spark, lambda text: parse_json_object(text, "a INT"), expected)
        == expected
    )


def test_parse_json_object_accepts_same_fuzzed_inputs_as_stdlib(spark):
    rng, payloads = random.Random(3), set()
    for _ in range(3000):
        text = '{"k": [1, {"v": "x"}], "values": [{}]}'
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            fragment = rng.choice([*'{}[],:" 1', "]}", '],"x":[', "", ""])
            text = text[:position] + fragment + text[position + rng.randint(0, 2) :]
        payloads.add(text)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    accepted = apply(
        spark, lambda text: parse_json_object(text, "a INT").isNotNull(), payloads
    )
    assert accepted == {text: is_json_object(text) for text in payloads}
    assert 100 < sum(accepted.values()) < len(payloads) - 100

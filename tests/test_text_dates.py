import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.errors import StepError
from quarry.functions import dates, text


@pytest.fixture()
def names(spark):
    # Made-up names with padding, case and non-ASCII letters.
    rows = [("Velby Park ",), (" velby.park",), ("Åsa\tNord",), ("NV",), (None,), ("a.b",)]
    return spark.createDataFrame(rows, "s STRING")


def _col(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_trims_strip_spaces_only(names):
    assert _col(names, text.trim("s")) == ["Velby Park", "velby.park", "Åsa\tNord", "NV", None, "a.b"]
    assert _col(names, text.ltrim("s"))[1] == "velby.park"
    assert _col(names, text.rtrim("s"))[0] == "Velby Park"


def test_replace_is_regex_unless_literal(names):
    assert _col(names, text.replace("s", ".", "-"))[5] == "---"
    assert _col(names, text.replace("s", ".", "-", literal=True))[5] == "a-b"


def test_substring_is_zero_based_and_rejects_negative_start(names):
    assert _col(names, text.substring("s", 0, 4))[:4] == ["Velb", " vel", "Åsa\t", "NV"]
    with pytest.raises(StepError):
        text.substring("s", -1, 2)


def test_pads_cut_long_values(names):
    assert _col(names, text.lpad("s", 4, "0"))[3] == "00NV"
    assert _col(names, text.rpad("s", 4, "."))[0] == "Velb"


def test_translate_deletes_unmatched_characters(spark):
    df = spark.createDataFrame([("banana oui",)], "s STRING")
    assert _col(df, text.translate("s", "aeiou", "AEI")) == ["bAnAnA I"]


def test_regexp_extract_gives_empty_text_without_match(names):
    assert _col(names, text.regexp_extract("s", r"^(\S+)\s+(\S+)", 1)) == ["Velby", "", "Åsa", "", None, ""]


def test_flags_are_literal_and_null_safe(names):
    assert _col(names, text.contains("s", ".")) == [False, True, False, False, None, True]
    assert _col(names, text.endswith("s", "Park")) == [False, False, False, False, None, False]


def test_chained_steps_read_previous_results(names):
    steps = [{"op": "trim"}, {"op": "lower"}, {"op": "regexp_replace", "pattern": " +", "replacement": "-"},
             {"op": "replace", "pattern": ".", "replacement": "", "literal": True}]
    assert _col(names, text.chain("s", steps))[:2] == ["velby-park", "velbypark"]


def test_string_steps_write_to_named_outputs(names):
    out = text.string_steps(names, "s", [{"op": "upper", "output": "u"}, {"op": "trim"}, {"op": "reverse", "output": "r"}])
    first = out.first()
    assert (first.s, first.u, first.r) == ("Velby Park", "VELBY PARK ", "kraP ybleV")


def test_unknown_string_step_is_rejected():
    with pytest.raises(StepError):
        text.step_column(F.col("s"), {"op": "shout"})


def test_timestamp_formats_parse_whole_text_only(spark):
    rows = [("2017-06-10 15:50:35",), ("01/15/2017 04:44:46 PM",), ("20170228:12:23:56",), ("2017-02-02T17:57:46",),
            (" 2017-06-10 15:50:35 ",), ("2017-06-10 15:50:35 extra",), ("2017-02-30 10:00:00",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "t STRING")
    got = _col(df, dates.parse_timestamp_any("t"))
    assert got[:5] == [dt.datetime(2017, 6, 10, 15, 50, 35), dt.datetime(2017, 1, 15, 16, 44, 46),
                       dt.datetime(2017, 2, 28, 12, 23, 56), dt.datetime(2017, 2, 2, 17, 57, 46),
                       dt.datetime(2017, 6, 10, 15, 50, 35)]
    assert got[5:] == [None, None, None, None]
    assert df.select(dates.parse_timestamp_any("t")).schema[0].dataType.simpleString() == "timestamp_ntz"
    normalized = df.select(dates.normalize_timestamp_text("t").alias("n"))
    again = _col(normalized, dates.normalize_timestamp_text("n"))
    assert again == _col(normalized, "n")


def test_to_date_needs_the_whole_pattern(spark):
    df = spark.createDataFrame([("2017-06-10 15:50:35",), ("06/10/2017 03:50:35 PM",), ("junk",)], "t STRING")
    assert _col(df, dates.to_date("t", "yyyy-MM-dd HH:mm:ss")) == [dt.date(2017, 6, 10), None, None]


def test_date_arithmetic_crosses_month_and_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2017, 12, 31),)], "d DATE")
    assert _col(df, dates.add_days("d", 1)) == [dt.date(2024, 2, 29), dt.date(2018, 1, 1)]
    assert _col(df, dates.subtract_days("d", 365)) == [dt.date(2023, 2, 28), dt.date(2016, 12, 31)]
    assert _col(df, dates.diff_days(F.lit(dt.date(2024, 3, 1)), "d")) == [-2, -2252]


def test_datetime_steps_run_in_order_and_reject_unknown(spark):
    df = spark.createDataFrame([("2017-06-10 15:50:35",)], "t STRING")
    out = dates.datetime_steps(df, [
        {"operation": "to_date", "column": "t", "format": "yyyy-MM-dd HH:mm:ss", "output": "d"},
        {"operation": "add_days", "column": "d", "days": 7, "output": "w"},
        {"operation": "year", "column": "w", "output": "y"},
    ]).first()
    assert (out.w, out.y) == (dt.date(2017, 6, 17), 2017)
    with pytest.raises(StepError):
        dates.datetime_steps(df, [{"operation": "tomorrow", "output": "x"}])


def test_zone_free_times_keep_an_hour_that_the_session_zone_skips(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2017-03-12 02:30:05' AS t, '03/12/2017 02:30:05 AM' AS s")
        row = df.select(
            dates.date_format("t", dates.COMPACT_FORMAT),
            dates.date_format("t", "yyyy-MM-dd'T'hh:mm:ss a"),
            dates.normalize_timestamp_text("s"),
            dates.date_format(F.lit(None).cast("timestamp_ntz"), "yyyy"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("20170312:02:30:05", "2017-03-12T02:30:05 AM", "20170312:02:30:05", None)

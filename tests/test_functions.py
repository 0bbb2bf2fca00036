"""Test the column expressions against Python's parsers. The malformed inputs are synthetic."""

from datetime import date, datetime
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leaselens.functions.addresses import format_address, network_address, parse_address
from leaselens.functions.text import folded, strip_or_blank, escape_xml_attribute
from leaselens.functions.times import (
    truncate_to_hour,
    timestamp_ntz_literal,
    parse_lease_time,
    parse_release_date,
    seconds_between,
)
from tests import row_model

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def large_lists(elements):
    return st.lists(elements, min_size=100, max_size=200)


@few_large_examples
@given(large_lists(st.integers(-5, 2**32 + 5)))
def test_format_and_parse_address_round_trip(spark, ip_nums):
    formatted = evaluate(spark, format_address("value"), ip_nums, "long")
    assert formatted == [row_model.format_ip(ip_num) for ip_num in ip_nums]
    assert evaluate(spark, parse_address("value"), formatted) == [
        n if 0 <= n < 2**32 else None for n in ip_nums
    ]


def test_parse_address_handles_padded_and_malformed_octets(spark):
    octets = [f"{value:0{width}}" for value in range(1000) for width in (1, 2, 3, 4)]
    octets += ["", "+1", "-1", " 1", "1\n", "٣"]
    inputs = (
        [f"1.2.3.{octet}" for octet in octets]
        + [f"{octet}.2.3.4" for octet in octets]
        + [None, "1.2.3", "1..2.3"]
    )
    assert evaluate(spark, parse_address("value"), inputs) == [
        row_model.parse_ip(text) for text in inputs
    ]


@pytest.mark.parametrize(
    ("length", "first"), [(24, 0xC0A80100), (16, 0xC0A80000), (8, 0xC0000000)]
)
def test_network_address_above_signed_int32_range(spark, length, first):
    assert evaluate(spark, network_address("value", length), [0xC0A801FF], "long") == [
        first
    ]


@few_large_examples
@given(large_lists(st.datetimes(min_value=datetime(1000, 1, 1))))
def test_parse_lease_time_accepts_firewall_ctime_format(spark, timestamps):
    parsed = evaluate(
        spark, parse_lease_time("value"), [ts.ctime() for ts in timestamps]
    )
    assert parsed == [ts.replace(microsecond=0) for ts in timestamps]


def test_parse_lease_time_rejects_invalid_dates_and_times(spark):
    inputs = [
        f"Mon {month} {day} {time_of_day} {year}"
        for month in ("Feb", "APR", "dec", "Foo")
        for day in ("0", "1", "01", "001", "29", "30", "31", "32")
        for time_of_day in (
            "00:00:00",
            "23:59:59",
            "24:00:00",
            "12:60:00",
            "12:00:60",
            "1:00:00",
        )
        for year in ("0000", "1900", "2000", "2023", "24")
    ]
    assert evaluate(spark, parse_lease_time("value"), inputs) == [
        row_model.lease_time(text) for text in inputs
    ]


def test_time_functions_ignore_session_time_zone_dst(spark):
    before, in_dst_gap, after = (
        timestamp_ntz_literal(datetime(2024, 3, 10, hour, 30)) for hour in (1, 2, 3)
    )
    row = (
        spark.range(1)
        .select(seconds_between(before, after), truncate_to_hour(in_dst_gap))
        .first()
    )
    assert tuple(row) == (7200, datetime(2024, 3, 10, 2))


def test_parse_release_date(spark):
    inputs = [
        "2024/01/23 13:00:00 UTC",
        "2024/02/29",
        "2023/02/29",
        "2024/1/23 ",
        " 2024/01/23",
        "unknown",
        "",
        None,
    ]
    assert (
        evaluate(spark, parse_release_date("value"), inputs)
        == [date(2024, 1, 23), date(2024, 2, 29)] + [None] * 6
    )


def test_folded_only_lowercases_and_trims_trailing_spaces(spark):
    assert evaluate(spark, folded("value"), [" CAFÉ  ", "Tab\t", None]) == [
        " café",
        "tab\t",
        None,
    ]


def test_strip_or_blank_uses_placeholder_for_null_or_empty_text(spark):
    assert evaluate(
        spark, strip_or_blank("value"), [None, "", " \t\r\n", " a b\n"]
    ) == ["blank", "blank", "blank", "a b"]


def test_escape_xml_attribute_drops_only_invalid_xml_characters(spark):
    valid_text = " a\t\r\n<>&amp;\"'%s📶\x85 "
    [escaped] = evaluate(
        spark, escape_xml_attribute("value"), ["\x00\x0b\uffff" + valid_text]
    )
    assert (
        ElementTree.fromstring(f'<entry name="{escaped}"/>').get("name") == valid_text
    )

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from roadflow.functions import clock, text
from roadflow.functions.speeds import (
    FLUID,
    HEAVY,
    VERY_HEAVY,
    classify_traffic,
    mph_to_rounded_kmh,
)
from roadflow.operators.cleaning import clean_export, label_outcomes
from tests.support import at, create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic export records, some deliberately malformed, paired with their expected outcomes.
RECORDS = [
    (("1", "21.74", "310", "0", "02/16/2022 01:05:00 PM"), "loaded"),
    (("1", "20", "300", "0", "02/16/2022 12:05:00 AM"), "loaded"),
    (("1", "0.62", "900", "0", "02/16/2022 12:05:00 PM"), "loaded"),
    ((" 002 ", "30", "12.7", "1", "02/16/2022 00:05:00 PM"), "loaded"),
    (("L-2", "NaN", "0", None, None), "bad_id"),
    (("2", "NaN", "0", None, None), "no_status"),
    (("2", "NaN", "0", "-101", None), "sensor_failed"),
    (("2", "NaN", "0", "", None), "bad_speed"),
    (("2", "30", "0.7", "0", None), "bad_travel_time"),
    (("2", "30", "100", "0", "02/30/2022 01:05:00 PM"), "bad_time"),
]


def parse_cases(parser, cases):
    return dict(
        create_df("raw string", [(raw,) for raw in cases])
        .select("raw", parser("raw"))
        .collect()
    )


def export():
    schema = (
        "id string, speed string, travel_time string, status string, data_as_of string"
    )
    return create_df(schema, [values for values, _ in RECORDS]).withColumn(
        "link_id", lit("7000552")
    )


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            text.as_integer,
            {"0017": 17, " -3 ": -3, "+4": 4, str(2**63 - 1): 2**63 - 1},
            [None, "", "1.0", "1e2", "1\n", "\t1", "１", str(2**63)],
        ),
        (
            text.as_number,
            {" 21.74 ": 21.74, ".5": 0.5, "5.": 5.0, "-1E2": -100.0},
            ["", ".", "NaN", "Infinity", "1e999", "21,74", "31 mph", "1d", "0x1p3"],
        ),
        (
            text.as_truncated_int,
            {"12.7": 12, "-0.9": 0, "2147483647.9": 2**31 - 1},
            ["2147483648", "NaN"],
        ),
        (
            text.as_iso_time,
            {
                "2022-02-17T19:30": at("2022-02-17 19:30"),
                "2021-03-14T02:30:01.250": at("2021-03-14 02:30:01.25"),
            },
            [
                "2022",
                "2022-02-17",
                "2022-02-29T10:00",
                "2022-02-17T24:00",
                "2022-02-17T19:30Z",
                "TBD",
            ],
        ),
        (
            text.as_us_time,
            {
                "03/14/2021 02:30:00 AM": at("2021-03-14 02:30"),
                "02/29/2020 11:59:59 PM": at("2020-02-29 23:59:59"),
            },
            [
                "02/29/2021 01:00:00 AM",
                "01/01/2021 13:00:00 PM",
                "01/01/2021 01:00:60 AM",
                "01/01/0000 01:00:00 AM",
            ],
        ),
        (
            text.title_case,
            {"ÉLAN-MORROW ": "Élan-Morrow ", "o'neil 2nd": "O'Neil 2Nd", "": ""},
            [None],
        ),
    ],
)
def test_text_parsers_accept_only_valid_input(reader, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert parse_cases(reader, expected) == expected


def test_json_parser_accepts_only_a_single_complete_object():
    # Synthetic malformed lines.
    malformed = [
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"}{}',
        '{"a": "1"},{}',
        '{"a": "1"}]',
        '[{"a": "1"}]',
        "",
        None,
    ]
    expected = {' {"b": [{"a": "2"}], "a": "1"} ': "1"} | dict.fromkeys(malformed)
    assert (
        parse_cases(
            lambda column: text.parse_json_object(column, "a: string").a, expected
        )
        == expected
    )


def test_clean_export_keeps_valid_records_and_uses_id_as_link_id():
    assert collect_sorted_rows(clean_export(export())) == [
        (1, 0.62, 900, at("2022-02-16 12:05")),
        (1, 20.0, 300, at("2022-02-16 00:05")),
        (1, 21.74, 310, at("2022-02-16 13:05")),
        (2, 30.0, 12, at("2022-02-16 12:05")),
    ]


def test_label_outcomes_assigns_first_match_and_preserves_input_columns():
    assert set(collect_sorted_rows(label_outcomes(export()))) == {
        (*values, "7000552", outcome) for values, outcome in RECORDS
    }


def test_timestamp_truncation_ignores_dst_and_handles_pre_epoch_times():
    timestamps_df = create_df(
        "t timestamp_ntz", [(at("2021-03-14 02:30"),), (at("1969-12-31 23:59:59.5"),)]
    )
    assert collect_sorted_rows(
        timestamps_df.select(clock.hour_start("t"), clock.period_start("t", 6))
    ) == [
        (at("1969-12-31 23:00"), at("1969-12-31 18:00")),
        (at("2021-03-14 02:00"), at("2021-03-14 00:00")),
    ]


def test_wall_time_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.wall_time(datetime(2022, 2, 17, tzinfo=UTC))


def test_classify_traffic_compares_at_six_decimal_places():
    expected = {
        9.999999: VERY_HEAVY,
        9.9999999: HEAVY,
        30.0000001: HEAVY,
        30.000001: FLUID,
        None: None,
    }
    speeds_df = create_df("speed double", [(speed,) for speed in expected])
    assert (
        dict(
            speeds_df.select(
                "speed", classify_traffic(col("speed"), lit(10.0), lit(30.0))
            ).collect()
        )
        == expected
    )


def test_kmh_conversion_rounds_half_to_even():
    speeds_df = create_df("mph double", [(kmh / 1.609344,) for kmh in (0.5, 1.5, 4.5)])
    assert collect_sorted_rows(speeds_df.select(mph_to_rounded_kmh(col("mph")))) == [
        (0.0,),
        (2.0,),
        (4.0,),
    ]

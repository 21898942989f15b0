"""Test free-form date parsing and repair of rejected records. Malformed values are synthetic."""

import re
from datetime import datetime

from spokewatch.functions.sql_checks import cleaned
from spokewatch.quality.free_dates import read_free_form_dates
from spokewatch.quality.losses import find_rejected_records
from spokewatch.quality.repair import repair_records
from tests import samples
from tests.compare import QUERIES, assert_same_rows, connect, final_plan


def test_free_form_dates_parse_month_first_without_defaulting_to_current_date(spark):
    unparseable = [
        "Feb 30",
        "10:30",
        "2019-02-30",
        "n/a",
        "9" * 40,
        "3/5-2019",
        "3 Agust 2019",
    ]
    unparseable += [
        "1/2/0000",
        "3 May 2019 24:00",
        "3 May 2019 0pm",
        "3 May 2019 17:30Z",
        "2019-13",
    ]
    expected = [
        (" 2020-02-03 ", datetime(2020, 2, 3), "standard"),
        ("3rd of May 2019, 5pm", datetime(2019, 5, 3, 17), "free_form"),
        ("Sun, 10 Mar 2024 02:30:00+01:00", datetime(2024, 3, 10, 2, 30), "free_form"),
        ("02.03.2020", datetime(2020, 2, 3), "free_form"),
        ("13-2-2020", datetime(2020, 2, 13), "free_form"),
        ("20200203T10:11:12.5Z", datetime(2020, 2, 3, 10, 11, 12, 500000), "free_form"),
        ("MONDAY\xa0 Sept. 1st, 74 at 12 a.m.", datetime(2074, 9, 1), "free_form"),
        ("3-May-75 12:05PM", datetime(1975, 5, 3, 12, 5), "free_form"),
        ("0076.5.3", datetime(76, 5, 3), "free_form"),
        ("2/2015", datetime(2015, 2, 1), "month_only"),
        ("29th of Feb", None, "no_year"),
        ("Feb 2015", datetime(2015, 2, 1), "month_only"),
        ("2017", datetime(2017, 1, 1), "year_only"),
        *[(text, None, "unreadable") for text in unparseable],
        *[(text, None, "missing") for text in (None, "", "\t")],
    ]
    records = [samples.raw(occ_date=text, report_date=text) for text, _, _ in expected]
    dates_df = read_free_form_dates(
        samples.create_input_df(spark, "export_rows", records * 2)
    )
    assert_same_rows(dates_df, [("1", *parsed, *parsed) for parsed in expected * 2])
    assert not re.search("Python|Exchange", final_plan(dates_df))


def test_desk_report_date_parsing_matches_sql(spark, data_dir):
    dates_df = QUERIES["read_desk_report_dates"].run(spark, data_dir)
    is_full_date = "occ_date_reading IN ('standard', 'free_form')"
    expected_sql = f"SELECT entry_id, {cleaned('occ_date', free_form_dates=True)} FROM desk_reports"
    assert_same_rows(
        dates_df.selectExpr("entry_id", f"IF({is_full_date}, occ_date, NULL)"),
        connect(data_dir).execute(expected_sql).fetchall(),
    )


def test_standard_date_parsing_matches_cleaner(spark, data_dir):
    dates_df = QUERIES["read_free_form_dates"].run(spark, data_dir)
    strict_result = connect(data_dir).execute(
        f"SELECT _id, {cleaned('occ_date')} FROM export_rows"
    )
    standard_df = dates_df.selectExpr(
        "_id", "IF(occ_date_reading = 'standard', occ_date, NULL)"
    )
    assert_same_rows(standard_df, strict_result.fetchall())


def test_records_are_repaired_only_from_consistent_fields(spark):
    invalid_date = {
        "occ_date": "n/a",
        "occ_year": "2020",
        "occ_month": "March",
        "occ_day": "1",
    }
    missing_latitude = {
        "lat_wgs84": "",
        "geometry": '{"type": "Point", "coordinates": [-52.3, 41.5]}',
    }
    records = [
        samples.raw(_id="1", occ_doy="61", **invalid_date),
        samples.raw(_id="2", occ_doy="60", **invalid_date),
        samples.raw(_id="3", **missing_latitude),
        samples.raw(_id="4", long_wgs84="-52.4", **missing_latitude),
        samples.raw(_id="5"),
    ]
    repaired_df = repair_records(
        find_rejected_records(samples.create_input_df(spark, "export_rows", records))
    )
    assert_same_rows(
        repaired_df.select(
            "_id", "occ_date", "lat_wgs84", "date_repaired", "position_repaired"
        ),
        [
            (1, datetime(2020, 3, 1), 41.3, True, False),
            (3, datetime(2020, 7, 1), 41.5, False, True),
        ],
    )

"""What counts as one JSON value, and dates that do not depend on the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from herdbook.functions.dates import format_date_br, format_date_iso, parse_date, shift_year
from herdbook.sources import documents


@pytest.mark.parametrize(("doc", "status"), [
    ('{"a":1}', "object"), (' {"a":1} \n', "object"), ('{"a":1,"a":2}', "object"), ("{}", "empty"), ("null", "empty"),
    ("7", "other"), ('"x"', "other"), ("[1,2]", "other"), ('{"a":1} xyz', "malformed"), ('{"a":1}}', "malformed"),
    ("1 2", "malformed"), ("1,2", "malformed"), ("1],[2", "malformed"), ("", "malformed"), ('{"a":', "malformed"),
    ('"end-of-element"', "other"), (None, "malformed"),
])
def test_element_status(spark, doc, status):
    row = documents.parse_elements(spark.createDataFrame([(doc,)], "doc string")).select("status").first()
    assert row["status"] == status


def test_all_rejected_files_are_listed(spark):
    statuses = spark.range(250).select(F.concat(F.lit("f"), "id", F.lit(".txt")).alias("batch_file"), F.lit("object").alias("status"))
    rejected = documents.file_acceptance(statuses).where("not file_accepted").select("batch_file", "reason")
    assert documents.log_rejected(rejected).count() == 250


def test_dates_keep_their_wall_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # midnight of this day was skipped there
    try:
        day = spark.createDataFrame([("2017-10-15",), ("2017-10-15\n",)], "d string").select(parse_date("d").alias("d"))
        rows = day.select("d", format_date_iso("d").alias("iso"), format_date_br("d").alias("br"),
                          shift_year("d", 1).alias("next")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(rows[0]) == (dt.datetime(2017, 10, 15), "2017-10-15T00:00:00", "15/10/2017", dt.datetime(2018, 10, 15))
    assert tuple(rows[1]) == (None, None, None, None)

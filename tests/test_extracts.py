"""CSV extract parsing on hand-written lines (made up for the test)."""

from __future__ import annotations

import math

from bookingpulse import jobs

HEADER = ("num_passengers,sales_channel,trip_type,purchase_lead,length_of_stay,flight_hour,flight_day,route,"
          "booking_origin,wants_extra_baggage,wants_preferred_seat,wants_in_flight_meals,flight_duration,"
          "booking_complete")

LINES = [
    HEADER,
    "1,Internet,RoundTrip,10,5,12,Mon,ABCDEF,Séravie,0,1,0,5.5,1",          # plain, accented
    '2,Mobile,OneWay,3,0,7,Sat,ABCDEF,"Port d\'Arvel, The",1,1,1,NaN,0\r',  # quoted comma, CR, NaN
    '1,"say ""hi""",RoundTrip,-4,2,30,Sun,ABCDEF, padded ,2,NA,null,8,',     # doubled quotes, nulls
    "",                                                                        # empty
    HEADER,                                                                    # repeated header
    "1,Internet,RoundTrip,10,5,12,Mon,ABCDEF,X,0,1,0,5.5",                   # 13 fields
    "1,Internet,RoundTrip,10,5,12,Mon,ABCDEF,X,0,1,0,5.5,1,EXTRA",           # 15 fields
    '1,Internet,RoundTrip,10,5,12,Mon,ABCDEF,"unterminated,0,1,0,5.5,1',     # open quote
    "1,Internet,RoundTrip,1e3,5,12,Mon,ABCDEF,X,0,1,0,5.5,1",                # text in a number
    "1,Internet,RoundTrip,99999999999,5,12,Mon,ABCDEF,X,0,1,0,5.5,1",        # out of int range
]


def _lines(spark):
    rows = [("f_2026.csv", i + 1, line.encode("latin-1")) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def _write_files(folder):
    """Made-up Latin-1 extract files: the lines above with a repeated booking, and a file delivered again under another name."""
    folder.mkdir()
    content = b"".join(line.encode("latin-1") + b"\n" for line in [*LINES, LINES[1]])
    (folder / "a.csv").write_bytes(content)
    (folder / "b.csv").write_bytes(content)
    long = [HEADER, *[f"{i % 9 + 1},Mobile,OneWay,{i},0,7,Sat,ABCDEF,Grünmark,1,1,1,NaN,{i % 2}" for i in range(3000)], "too,short"]
    (folder / "long.csv").write_bytes("\n".join(long).encode("latin-1"))  # its last line has no line feed
    return long


def test_monitoring_from_files(spark, tmp_path):
    _write_files(tmp_path / "files")
    warehouse = str(tmp_path / "warehouse")
    for _ in range(2):  # a rerun replaces the table
        rows = {(r.section, r.segment): (r.total_bookings, r.conversion_rate)
                for r in jobs.monitor_extract_files(spark, str(tmp_path / "files"), warehouse).collect()}
        assert rows["overall", None] == (3003, 1501 / 3002)
        assert rows["channel", "Mobile"] == (3001, 1500 / 3001) and rows["channel", 'say "hi"'] == (1, None)
        assert rows["top_routes", "ABCDEF"] == rows["bottom_routes", "ABCDEF"] == rows["overall", None]
        assert rows["last_minute", "1"] == (8 + 1 + 1, 4 / 9)  # leads 0 to 7, a lead of 3 and one of -4 without an outcome
    bad = spark.read.parquet(f"{warehouse}/quarantine")
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == sorted(
        [(f, n) for f in ("a.csv", "b.csv") for n in (7, 8, 9, 10, 11)] + [("long.csv", 3002)])
    assert bad.where("file_name = 'long.csv'").first().text == "too,short"

"""Request batches: validation reasons, decoding and the handler's digest text."""

import datetime as dt

import pytest

from costlens.operators import batches

# Request bodies made up for the test, including broken ones.
BODIES = [
    ("ok", '{"data":[[0,"WH_A","74.40"," -7.0%"]]}', 200, None),
    ("numeric", '{"data":[[0,"WH_A",74,"1.0%"]]}', 200, None),
    ("null_forecast", '{"data":[[0,"WH_A",null,"1.0%"]]}', 200, None),
    ("empty", '{"data":[]}', 200, None),
    ("null_change", '{"data":[[0,"WH_A","74.40",null]]}', 400, "change_not_string"),
    ("null_label", '{"data":[[0,null,"74.40","1.0%"]]}', 400, "label_not_string"),
    ("narrow", '{"data":[[0,"WH_A","74.40"]]}', 400, "bad_width"),
    ("no_data", "{}", 400, "no_data"),
    ("bad_json", "{oops", 400, "bad_json"),
    ("null_body", None, 400, "null_body"),
    ("not_array", '{"data":"[1]"}', 400, "data_not_array"),
    ("trailing", '{"data":[]} trailing', 400, "bad_json"),
    ("second_row_bad", '{"data":[[0,"A","1","2%"],[1,"B","2"]]}', 400, "bad_width"),
]


@pytest.fixture(scope="module")
def requests(spark):
    t = dt.datetime(2024, 3, 10, 12)
    return spark.createDataFrame([(rid, "A1", t, body) for rid, body, _, _ in BODIES],
                                 "request_id string, account_id string, received_at timestamp_ntz, body string")


def test_status_and_reason(requests):
    got = {r.request_id: (r.status, r.reason) for r in batches.batch_status(requests).collect()}
    assert got == {rid: (status, reason) for rid, _, status, reason in BODIES}


def test_handler_digest_text(requests):
    got = {r.request_id: r for r in batches.handle_report_batches(requests).collect()}
    header = "Account             | Forecast*    | Change\n" + "-" * 43
    footer = "* Forecast components may be ±15-25%"
    assert got["ok"].digest == f"{header}\nWH_A                | $74.40       | -7.0%\n{footer}"
    assert got["numeric"].digest == f"{header}\nWH_A                | $74          | 1.0%\n{footer}"
    assert got["null_forecast"].digest == f"{header}\nWH_A                | $None        | 1.0%\n{footer}"
    assert got["empty"].digest == footer
    assert got["bad_json"].digest is None and got["bad_json"].slack_payload is None
    import json

    assert json.loads(got["ok"].slack_payload) == {"text": "```" + got["ok"].digest + "```"}
    assert json.loads(got["ok"].teams_payload) == {"text": "```\n" + got["ok"].digest + "\n```"}


def test_decode_positions_and_text(requests):
    rows = {(r.request_id, r.position): (r.label, r.forecast, r.change)
            for r in batches.decode_batches(requests).collect()}
    assert rows[("ok", 0)] == ("WH_A", "74.40", " -7.0%")
    assert rows[("numeric", 0)] == ("WH_A", "74", "1.0%")
    assert rows[("null_label", 0)] == (None, "74.40", "1.0%")
    assert not any(k[0] in ("empty", "bad_json", "null_body", "no_data") for k in rows)


def test_first_delivery_wins(spark):
    t = dt.datetime(2024, 3, 10, 12)
    df = spark.createDataFrame(
        [("r1", "B", t, "b2"), ("r1", "A", t, "b1"), ("r1", None, t + dt.timedelta(hours=1), "b0"),
         ("r2", None, t, None), ("r2", "A", t, None)],
        "request_id string, account_id string, received_at timestamp_ntz, body string")
    got = {r.request_id: (r.account_id, r.body) for r in batches.first_deliveries(df).collect()}
    assert got == {"r1": ("A", "b1"), "r2": (None, None)}


def test_numbers_print_like_python_floats(spark):
    from costlens.functions.text import python_float_text

    values = [74.4, 685.33, 12345678.9, 1e7, 1e16, 1.5e-5, 0.0001, 0.00012, -2.5e20, 123.0, 9999999.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(python_float_text(df.x)).collect()]
    assert got == [repr(v) for v in values]


def test_body_must_be_one_whole_document(spark):
    # Deliberately malformed bodies made up for the test.
    good = ['{"data": []}', ' {"data": []} \n']
    bad = ['{"data":[]} junk}', '{"data":[]}{}', "12 34", "1, 2", '{"data":[]}], {}', '{"data":[]}, "x": {}', "", '{"data":[]']
    rows = spark.createDataFrame([(str(i), b) for i, b in enumerate(good + bad)], "request_id string, body string")
    got = {r["request_id"]: r["reason"] for r in batches.batch_status(rows).collect()}
    assert [got[str(i)] for i in range(len(good + bad))] == [None] * len(good) + ["bad_json"] * len(bad)


def test_numbers_and_repeated_keys_read_as_in_python(spark):
    # Bodies made up for the test.
    numbers = ["74", "74.0", "74.40", "100.0", "-3.0", "1e2", "1e16", "12345678901234567890", "0.0"]
    rows = [(n, f'{{"data": 1, "data":[[0,"A",{n},"1%"]]}}') for n in numbers]
    df = spark.createDataFrame(rows, "request_id string, body string")
    import json

    for row in batches.handle_report_batches(df).collect():
        assert row["status"] == 200
        assert row["digest"].split("\n")[2].split(" | ")[1].rstrip() == f"${json.loads(row['request_id'])}"
    texts = {r["request_id"]: r["forecast"] for r in batches.decode_batches(df).collect()}
    assert (texts["74"], texts["74.0"]) == ("74", "74.0")


def test_forecasts_print_as_in_python(spark):
    # Forecasts made up for the test, among them values that only Python accepts as JSON.
    values = ["NaN", "Infinity", "-Infinity", "-0.0", "-0", "1e400", "-1e400", "123456789012345678901234567890123456789012", "1.50", "true", "null",
              "[]", "{}", '[1, "a"]', '[1.50, [null, false], NaN]', '{"b": 1, "a": "it\'s", "c": "x\\n\\"\\\\"}', '"n5"', '"s"', '"\\u00e9 [1]"',
              '["\'\\"", "\\u0001\\t"]', "1E5", "1e-100", "2.5e250"]
    bad = ["01", "1.", ".5", "+1", "-", "-NaN", "nan", "Inf", "1 2", "1\"a\"", "0x1", "tru"]
    rows = [(v, f'{{"x": 1, "data": [["-1", "L", {v}, " 1% "], [0, "DB(GB)", {v}, "2%"]]}}') for v in values + bad]
    df = spark.createDataFrame(rows, "request_id string, body string")
    import json
    for row in batches.handle_report_batches(df).collect():
        if row["request_id"] in bad:
            assert (row["status"], row["digest"]) == (400, None), row
            continue
        printed = f"{json.loads(row['request_id'])}"
        assert row["digest"].split("\n", 2)[2].startswith(f"{'L':19} | {'$' + printed:12} | 1%\n{'DB(GB)':19} | {printed:12} | 2%\n"), row


def test_large_batches_render(spark):
    # A batch made up for the test, with long stretches that hold no number.
    body = '{"data": [' + ", ".join(['["x", "L", "1", "1%"]'] * 20_000) + "]}"
    row = batches.handle_report_batches(spark.createDataFrame([("r", body)], "request_id string, body string")).first()
    assert row["status"] == 200 and row["digest"].count("\n") == 20_002

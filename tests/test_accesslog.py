import datetime as dt

from millrace.functions.accesslog import GROUP_SEP, parse_access_log

LINES = [
    '192.0.2.1 - ann [10/Oct/2020:13:55:36 -0700] "GET /a?x=1 HTTP/1.1" 200 512 "http://example.com/" "curl/8"',
    '192.0.2.2 - - [10/Oct/2020:20:55:37 +0000] "-" 408 - "-" "-"',
    "junk",
    "",
    '192.0.2.3 - - [01/Jan/2024:00:00:00 +0800] "GET /b" 304 - "-" "agent \\"quoted\\""',
    '192.0.2.4 - - [bad time] "POST /c HTTP/2.0" 500 10 "-" "x"',
    # made-up line whose agent holds the internal group separator
    f'192.0.2.5 - - [01/Jan/2024:00:00:00 +0000] "GET /d HTTP/1.1" 200 5 "-" "a{GROUP_SEP}b"',
]


def parsed(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(LINES)], "line_no long, message string")
    return {r["line_no"]: r for r in parse_access_log(df, "message", keep=("line_no",)).collect()}


def test_combined_line(spark):
    r = parsed(spark)[0]
    assert (r.clientip, r.ident, r.auth, r.verb, r.request, r.httpversion, r.rawrequest) == \
        ("192.0.2.1", "-", "ann", "GET", "/a?x=1", "1.1", None)
    assert (r.response, r.bytes, r.referrer, r.agent, r.parse_ok) == (200, 512, "http://example.com/", "curl/8", True)
    assert r.ts == dt.datetime(2020, 10, 10, 20, 55, 36)


def test_dash_request_and_bytes(spark):
    r = parsed(spark)[1]
    assert r.rawrequest == "-" and r.verb is None and r.bytes is None and r.response == 408 and r.parse_ok


def test_unmatched_lines_are_kept_and_flagged(spark):
    p = parsed(spark)
    for i in (2, 3):
        assert p[i].parse_ok is False and p[i].clientip is None and p[i].ts is None


def test_request_without_protocol_and_escaped_quotes(spark):
    r = parsed(spark)[4]
    assert r.request == "/b" and r.httpversion is None and r.agent == 'agent \\"quoted\\"'
    assert r.ts == dt.datetime(2023, 12, 31, 16, 0, 0)


def test_unreadable_time_is_null(spark):
    r = parsed(spark)[5]
    assert r.parse_ok and r.ts is None and r.response == 500


def test_separator_inside_field_falls_back_exactly(spark):
    r = parsed(spark)[6]
    assert r.agent == f"a{GROUP_SEP}b" and r.request == "/d" and r.bytes == 5


def test_user_requests_match_auth_exactly(spark):
    from millrace.plans.access import user_requests
    lines = [
        '192.0.2.1 - Mora [10/Oct/2020:13:55:36 +0000] "GET /a?x=1 HTTP/1.1" 200 5 "-" "x"',
        '192.0.2.1 - mora [10/Oct/2020:13:55:36 +0000] "GET /b HTTP/1.1" 200 5 "-" "x"',
        '192.0.2.1 - - [10/Oct/2020:13:55:36 +0000] "GET /c HTTP/1.1" 200 5 "-" "Mora ["',
        '192.0.2.1 - Mora [10/Oct/2020:13:55:36 +0000] "-" 400 - "-" "x"',
        'junk - Mora [',
    ]
    df = spark.createDataFrame([(m,) for m in lines], "message string")
    got = sorted(((r["user"], r["url"]) for r in user_requests(df, "Mora").collect()), key=repr)
    assert got == sorted([("Mora", None), ("Mora", "/a?x=1")], key=repr)

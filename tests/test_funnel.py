"""The checkout funnel against a plain loop over made-up requests."""

import datetime as dt
import random

import pytest

from millrace.plans.access import parsed_lines, session_funnel

STEPS = ["/a", "/b", "/c"]
START = dt.datetime(2024, 1, 5, 23, 0)


def parsed(spark, requests):
    """Made-up access-log lines of (client, second, url), parsed."""
    data = [("h", "p", i, f'{c} - - [{START + dt.timedelta(seconds=s):%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 1 "-" "-"')
            for i, (c, s, url) in enumerate(requests)]
    return parsed_lines(spark.createDataFrame(data, "host string, path string, line_no long, message string").repartition(3))


def by_loop(requests, pause):
    """Sessions that reached each step; within a second, a step may follow from any request."""
    reached, last = {}, {}
    for client, second, _ in sorted(requests):
        if client not in last or second - last[client][0] > pause:
            last[client] = (second, second)
        last[client] = (second, last[client][1])
        asked = {url.split("?")[0] for c, s, url in requests if (c, s) == (client, second)}
        step = reached.get((client, last[client][1]), 0)
        while step < len(STEPS) and STEPS[step] in asked:
            step += 1
        reached[client, last[client][1]] = step
    return [sum(step >= k for step in reached.values()) for k in range(1, len(STEPS) + 1)]


@pytest.mark.parametrize("seed", range(3))
def test_steps_equal_a_loop(spark, seed):
    pick = random.Random(seed)
    requests = [(pick.choice(["1.1.1.1", "1.1.1.1", "1.1.1.2", "1.1.1.3"]), pick.randrange(600), pick.choice(["/a", "/b?x=1", "/c", "/a/b", "/A", "/b"])) for _ in range(300)]
    found = session_funnel(parsed(spark, requests + requests[:20]), STEPS, pause=12).collect()
    counts = by_loop(requests, 12)
    assert [tuple(r) for r in found] == [(k, step, n, n / counts[0]) for k, (step, n) in enumerate(zip(STEPS, counts), 1)]
    assert counts == sorted(counts, reverse=True) and 0 < counts[2] < counts[0]


def test_order_of_requests_and_ties(spark):
    requests = [("1.1.1.1", 0, "/b"), ("1.1.1.1", 5, "/a"), ("1.1.1.1", 5, "/c"),  # the cart came first: only step 1
                ("1.1.1.2", 7, "/c"), ("1.1.1.2", 7, "/b"), ("1.1.1.2", 7, "/a"),  # one second: all steps
                ("1.1.1.3", 0, "/a"), ("1.1.1.3", 1800, "/b"), ("1.1.1.3", 3601, "/c")]  # exactly the pause, then a second more
    assert [r.sessions for r in session_funnel(parsed(spark, requests), STEPS).collect()] == [3, 2, 1]


def test_no_sessions_and_wrong_steps(spark):
    nothing = parsed(spark, [("1.1.1.1", 0, "/other")])
    for lines in (nothing, nothing.limit(0)):
        assert [tuple(r) for r in session_funnel(lines, STEPS).collect()] == [(k, s, 0, None) for k, s in enumerate(STEPS, 1)]
    for steps in ([], ["/a", "/a"]):
        with pytest.raises(ValueError):
            session_funnel(nothing, steps)

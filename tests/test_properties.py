"""Brute-force comparisons on many generated and real inputs."""

import os
import random
import re

from millrace.functions.accesslog import ACCESS_FIELDS, COMBINED_LOG_PATTERN, GROUP_SEP, parse_access_log


def java_space_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens removed; an empty line stays one token."""
    if line == "":
        return [""]
    tokens = line.split(" ")
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def python_parse(message: str):
    m = re.match(COMBINED_LOG_PATTERN.replace(r"\z", r"\Z"), message, re.ASCII)
    if m is None:
        return None
    return [g if g else None for g in m.groups()]


def mutate(rng: random.Random, line: str) -> str:
    if not line:
        return line
    i = rng.randrange(len(line))
    piece = rng.choice(['"', "\\", " ", "-", "[", "]", GROUP_SEP, "x", '\\"', ""])
    return line[:i] + piece + line[i + rng.choice([0, 1]):]


def test_log_parse_matches_python_regex_on_real_and_mutated_lines(spark, data_root):
    real = [r["message"] for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "access_lines.parquet"))
            .select("message").collect()]
    rng = random.Random(5)
    lines = real + [mutate(rng, rng.choice(real)) for _ in range(3000)]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(lines)], "i int, message string")
    parsed = {r["i"]: r for r in parse_access_log(df, "message", keep=("i",)).collect()}
    text_fields = ["clientip", "ident", "auth", "verb", "request", "httpversion", "rawrequest", "referrer", "agent"]
    for i, message in enumerate(lines):
        expected = python_parse(message)
        row = parsed[i]
        assert row["parse_ok"] == (expected is not None), message
        if expected is None:
            continue
        groups = dict(zip(ACCESS_FIELDS, expected, strict=True))
        assert [row[f] for f in text_fields] == [groups[f] for f in text_fields], message
        status = groups["response"]
        assert row["response"] == (None if status in (None, "-") else int(status))
        size = groups["bytes"]
        assert row["bytes"] == (None if size in (None, "-") else int(size))


def _strict_json(text):
    import json

    def reject(name):
        raise ValueError(name)

    try:
        return True, json.loads(text, parse_constant=reject)
    except ValueError:
        return False, None


def test_visit_parsing_matches_python_json_on_corrupted_files(spark, data_root):
    from collections import Counter

    from millrace.plans.visits import file_visits, visits_per_url

    files = [(r["path"], r["content"]) for r in spark.read.parquet(
        os.path.join(data_root, "sf0.01", "visit_files.parquet")).select("path", "content").collect()]
    rng = random.Random(9)
    corrupted = []
    for i in range(150):
        path, content = rng.choice(files)
        kind = i % 3
        if kind == 0 and content:  # made-up damage: cut the file short
            content = content[:rng.randrange(len(content))]
        elif kind == 1:  # made-up damage: bytes after the array
            content = content + rng.choice(["x", "]", "}", " ]", ",[]", "\n\n", "  "])
        elif content:  # made-up damage: one character replaced
            j = rng.randrange(len(content))
            content = content[:j] + rng.choice(['"', "{", "}", ",", ":", " "]) + content[j + 1:]
        corrupted.append((f"{path}#{i}", content))
    allf = files + corrupted
    df = spark.createDataFrame(allf, "path string, content string")
    expected_invalid, expected_urls = set(), Counter()
    for path, content in allf:
        ok, value = _strict_json(content)
        if not ok or not isinstance(value, list):
            expected_invalid.add(path)
            continue
        for e in value:
            if isinstance(e, dict) and isinstance(e.get("url"), str):
                expected_urls[e["url"]] += 1
    assert {r["path"] for r in file_visits(df).where("NOT ok").collect()} == expected_invalid
    assert {r["url"]: r["count"] for r in visits_per_url(df).collect()} == dict(expected_urls)

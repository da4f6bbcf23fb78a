from pyspark.sql import functions as F

from millrace.functions.json import (array_elements, has_field, integer_field, is_object, json_kind,
                                     number_field, parse_json, string_field)
from millrace.operators.relational import with_json_array


def test_typed_fields(spark):
    values = ['{"a": 30, "s": "x", "n": null}', '{"a": "30", "s": 5}', '{"a": 30.5}', "[1, 2]", "{bad", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    out = df.select("i", parse_json("value").alias("v")).select(
        "i", is_object("v").alias("obj"), integer_field("v", "a").alias("a"), string_field("v", "s").alias("s"),
        number_field("v", "a", numeric_strings=True).alias("num"), has_field("v", "n").alias("has_n"),
        (array_elements("v").isNotNull()).alias("arr"))
    got = {r["i"]: r for r in out.collect()}
    assert [got[i]["obj"] for i in range(6)] == [True, True, True, False, False, False]
    assert [got[i]["a"] for i in range(3)] == [30, None, None]
    assert [got[i]["s"] for i in range(2)] == ["x", None]
    assert [got[i]["num"] for i in range(3)] == [30.0, 30.0, 30.5]
    assert got[0]["has_n"] and not got[1]["has_n"]
    assert [got[i]["arr"] for i in range(6)] == [False, False, False, True, False, False]


def test_number_field_rejects_non_numbers(spark):
    df = spark.createDataFrame([('{"t": "abc"}',), ('{"t": true}',), ('{"t": {"x": 1}}',), ('{"t": " 31.5 "}',)],
                               "value string")
    got = [r["t"] for r in df.select(number_field(parse_json("value"), "t", numeric_strings=True).alias("t"))
           .collect()]
    assert got == [None, None, None, 31.5]
    assert df.select(F.lit(1)).count() == 4


def test_kinds_are_read_from_the_schema_without_a_regex(spark):
    kinds = {'{"a(b<": 1.5}': "OBJECT", "{}": "OBJECT", "[1.5]": "ARRAY", "[]": "ARRAY", '[{"a": 1}, "x"]': "ARRAY", '"OBJECT<"': "STRING", "7": "BIGINT",
             "1" * 25: "DECIMAL", "30.5": "DECIMAL", "1e300": "DOUBLE", "true": "BOOLEAN", "null": "VOID", "{cut": None, "": None, None: None}
    df = spark.createDataFrame([(v,) for v in kinds], "value string").select("value", json_kind(parse_json("value")).alias("k"))
    assert {r["value"]: r["k"] for r in df.collect()} == kinds
    assert "regexp" not in df._jdf.queryExecution().executedPlan().toString()


def test_trailing_content_is_not_valid_json(spark):
    valid = ['{"a":1}', ' {"a":1}\n', '[1, 2]', '"s"', "null", "3.5", '{"a":[1,{"b":null}]}']
    invalid = ['{"a":1}x', '{"a":1} x', '{"a":1}}', '{"a":1}]', '[1]]', '[1] [2]', '{"a":1},{"b":2}',
               '{"a":1}{"b":2}', "1 2", '"s"x', "", "   ", '{"a":1', "1,", ",1", '{"a":1}/']
    df = spark.createDataFrame([(v,) for v in valid + invalid], "value string")
    got = {r["value"]: r["ok"] for r in df.select("value", parse_json("value").isNotNull().alias("ok")).collect()}
    assert [v for v in valid if not got[v]] == [] and [v for v in invalid if got[v]] == []
    kinds = {r["value"]: r["k"] for r in df.select("value", json_kind(parse_json("value")).alias("k")).collect()}
    assert kinds['{"a":1}'] == "OBJECT" and kinds["[1, 2]"] == "ARRAY" and kinds["null"] == "VOID"


def test_json_arrays_are_read_only_when_nothing_follows_them(spark):
    arrays = {"[]": 0, '[{"a":1},{"b":"x"}]': 2, ' [1, null] \n': 2, "[[1],[2]]": 2}
    others = ['{"a":1}', "5", "null", "", " ", None, "[1,", "[1] x", '[{"a":1},0] junk', "[1]]", "[1]]junk", "[1][2]", "[1],[2]",
              "[1],[2]] junk", "[1],0] junk", "[1],", '"[1]"', "['a']", "[NaN]"]
    df = spark.createDataFrame([(t,) for t in [*arrays, *others]], "t string")
    got = {r.t: r.n for r in with_json_array(df, ["t"], "t").selectExpr("t", "CASE WHEN items IS NOT NULL THEN size(items) END AS n").collect()}
    assert got == {**arrays, **dict.fromkeys(others)}

import os
import uuid

from pyspark.sql import functions as F

from millrace.plans.words import count_words
from millrace.sinks.jdbc import append_jdbc, append_jdbc_stream
from millrace.sinks.tables import create_declared_table, insert_stream_into
from millrace.sources.files import csv_table, json_lines, landed_lines, line_stream, text_lines, whole_files
from millrace.sources.jdbc import jdbc_reader, rows_after, snapshot_polls


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_landed_lines_round_trip(spark, scratch):
    write_file(f"{scratch}/in/a.txt", "a b\n\n  \nx\ty\n")
    write_file(f"{scratch}/in/b.txt", "last line without newline")
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["value"])
                 for r in landed_lines(spark, f"{scratch}/in").collect())
    assert got == [("a.txt", 1, "a b"), ("a.txt", 2, ""), ("a.txt", 3, "  "), ("a.txt", 4, "x\ty"),
                   ("b.txt", 1, "last line without newline")]
    assert text_lines(spark, f"{scratch}/in").count() == 5
    assert {os.path.basename(r["path"]) for r in whole_files(spark, f"{scratch}/in").collect()} == {"a.txt", "b.txt"}
    words = {r["word"]: r["count"] for r in count_words(landed_lines(spark, f"{scratch}/in")).collect()}
    assert words["a"] == 1 and words[""] == 1 and "x\ty" in words


def test_csv_with_declared_schema_keeps_rejects(spark, scratch):
    write_file(f"{scratch}/u.csv", 'userid,username,age\n1,ann,33\n2,"b,c",40\n3,dee,n/a\n')
    df = csv_table(spark, f"{scratch}/u.csv", "userid INT, username STRING, age INT")
    got = sorted((r["userid"], r["username"], r["age"], r["_rejected"] is not None) for r in df.collect())
    assert (1, "ann", 33, False) in got
    assert sum(1 for g in got if g[3]) == 2  # the quoted comma and the non-numeric age


def test_json_lines(spark, scratch):
    write_file(f"{scratch}/p.json", '{"name":"Michael","age":29}\n{"name":"Andy","age":30}\n{"name":"Justin","age":19}\n')
    df = json_lines(spark, f"{scratch}/p.json")
    assert sorted(r["name"] for r in df.where(F.col("age") > 20).collect()) == ["Andy", "Michael"]


def test_line_stream_reads_new_files(spark, scratch):
    write_file(f"{scratch}/land/a.txt", "x\ny\n")
    q = (line_stream(spark, f"{scratch}/land").writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r["value"] for r in spark.read.parquet(f"{scratch}/out").collect()) == ["x", "y"]



def derby(name):
    return f"jdbc:derby:memory:{name}-{uuid.uuid4().hex[:8]};create=true"


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_append_polls_and_cursor(spark):
    url = derby("shop")
    teachers = spark.createDataFrame([(i, f"t{i}", str(30 + i)) for i in range(1, 13)], "id int, name string, age string")
    append_jdbc(teachers, url, "TEACHERS", DERBY, column_types="name VARCHAR(64), age VARCHAR(16)")
    reader = jdbc_reader(spark, url, "TEACHERS", DERBY)
    polls = snapshot_polls(reader, 2, 10)
    assert polls.count() == 20
    newer = rows_after(reader, "id", 9)
    assert sorted(r["id"] for r in newer.collect()) == [10, 11, 12]
    assert "GreaterThan(id,9)" in newer._jdf.queryExecution().executedPlan().toString()


def test_jdbc_append_from_stream(spark, scratch):
    url = derby("hist")
    write_file(f"{scratch}/land/a.txt", "1\n2\n")
    stream = line_stream(spark, f"{scratch}/land").select(F.col("value").cast("int").alias("n"))
    append_jdbc_stream(stream, url, "HISTORY", f"{scratch}/ck", DERBY).awaitTermination()
    assert sorted(r[0] for r in spark.read.jdbc(url, "HISTORY", properties=DERBY).collect()) == [1, 2]


def test_stream_insert_into_declared_table(spark, scratch):
    create_declared_table(spark, "test_stream_lines", "path STRING, value STRING", f"{scratch}/table")
    write_file(f"{scratch}/land/a.txt", "p\nq\n")
    insert_stream_into(line_stream(spark, f"{scratch}/land"), "test_stream_lines", f"{scratch}/ck").awaitTermination()
    assert sorted(r["value"] for r in spark.table("test_stream_lines").collect()) == ["p", "q"]

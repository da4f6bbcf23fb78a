"""Merkle manifests against a tree that is built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from millrace.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over a list of digests, and each one's siblings before and after it, level by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        nodes, under = [sha("".join(nodes[run.start:run.stop])) for run in runs], [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_tree_built_by_hand(spark, levels):
    """Groups of 1, 16, 17 and 300 rows, a null one among them, also with blocks so small that storeys are needed."""
    sizes = {None: 17, "": 1, "a": 300, "b": 16, "ü": 2}
    rows = [(source, i * 7 % 1000, sha(f"{source}{i}")) for source, n in sizes.items() for i in range(n)]
    proven = merkle.with_proofs(spark.createDataFrame(rows, "source string, id int, leaf string"), "source", "id", levels=levels)
    found = {(r.source, r.id): (r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in proven.collect()}

    groups = {source: sorted((i, leaf) for s, i, leaf in rows if s == source) for source in sizes}
    subtrees = {source: tree([leaf for _, leaf in leaves]) for source, leaves in groups.items()}
    root, upper = tree([subtrees[source][0] for source in sizes])
    expected = {(source, i): (leaf, subtrees[source][0], root, path + above)
                for (source, leaves), above in zip(groups.items(), upper) for (i, leaf), path in zip(leaves, subtrees[source][1])}
    assert found == expected


def test_proofs_lead_to_the_root_only_from_the_row_itself(spark):
    leaves = spark.createDataFrame([("a", i, f"text {i}") for i in range(40)], "source string, id int, text string").withColumn(
        "leaf", merkle.row_digest(F.col("id"), F.col("text")))
    proven = merkle.with_proofs(leaves, "source", "id")
    changed = merkle.row_digest(F.col("id"), F.when(F.col("id") == 5, "other").otherwise(F.col("text")))
    roots = proven.select("id", (merkle.folded(changed, F.col("proof")) == F.col("root")).alias("holds")).collect()
    assert [r.id for r in roots if not r.holds] == [5]


def test_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, None, "", "é")], "id int, a string, b string, c string")
    assert row.select(merkle.row_digest(*map(F.col, row.columns))).first()[0] == sha("1:7-0:2:é")


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    schema = "source string, id int, leaf string, root string, `group` int, rank int"
    assert merkle.with_proofs(spark.createDataFrame([], schema), "source", "id").count() == 0
    twice = merkle.with_proofs(spark.createDataFrame([("a", 1, "x", "old", 5, 6)] * 2, schema), "source", "id").collect()
    assert [(r.group, r.rank, r.root) for r in twice] == [(5, 6, sha("xx"))] * 2
    assert sorted(tuple(r.proof[0]) for r in twice) == [("", "x"), ("x", "")]

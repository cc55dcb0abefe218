"""The Merkle manifest on small made-up rows, compared with trees built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import BLOCK, build_manifest, row_digest, verify_members

#: Besides the columns that count, the rows carry names that the operator uses itself.
SCHEMA = "doc_id long, source string, text string, received string, id int, up int, steps int, pos int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def climbed(tree, i, value, siblings):
    for level in tree[:-1]:
        run = i // 3 * 3
        before, after = level[run:i], level[i + 1:run + 3]
        value, i = digest(*before, value, *after), i // 3
        siblings += before + after
    return value


def expected(rows):
    """(leaf, subroot, root, siblings, folded root) of every row, by key and leaf."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(*row[:3]), leaf(*row[:2], row[3]), row[0]))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([r[2] for r in sorted(groups[name])]) for name in order}
    top = levels([trees[name][-1][0] for name in order])
    found = []
    for at, name in enumerate(order):
        for i, (_, _, own, received, key) in enumerate(sorted(groups[name])):
            siblings = []
            value = climbed(top, at, climbed(trees[name], i, received, siblings), siblings)
            found.append((key, own, trees[name][-1][0], top[-1][0], "".join(siblings), value, value == top[-1][0]))
    return found


def verified(spark, rows):
    frame = spark.createDataFrame([(*row, 1, 2, 3, 4) for row in rows], SCHEMA).select(
        "*", row_digest("doc_id", "source", "text").alias("leaf"),
        row_digest("doc_id", "source", "received").alias("came"))
    manifest = build_manifest(frame, "doc_id", "source", "leaf")
    found = verify_members(manifest, "came").select(
        "member.doc_id", F.lower(F.hex("member.leaf")), "subroot", "root", "proof", "folded", "verified")
    return manifest, [tuple(row) for row in found.collect()]


@pytest.mark.parametrize("sizes", [[1], [3, 1, 2], [1] * 100, [BLOCK, BLOCK + 1, 7], [2 * BLOCK + 5, 82]])
def test_matches_plain_trees(spark, sizes):
    """Single rows, many groups, full blocks, and a group that holds almost all rows."""
    rows = [(i * 7 % 100_003, f"s{g}" if g else None, f"text {i}", f"text {i}" if i % 3 else "changed")
            for g, size in enumerate(sizes) for i in range(size)]
    manifest, found = verified(spark, rows)
    assert sorted(found) == sorted(expected(rows))
    assert manifest.root == found[0][3]
    above = {row.id for row in manifest.nodes.collect()}
    assert {row.up for row in manifest.members.collect()} <= above


def test_nulls_long_texts_and_repeated_rows(spark):
    rows = [(None, None, None, None), (None, "é", "", None), (1, "é", None, ""), (1, "é", None, ""), (2, "z", "x" * 300_000, "x"),
            (3, "Z", "1:a", "1:a"), (3, "Z", "1:a", "1:a"), (3, "Z", "b", "b")]
    _, found = verified(spark, rows)
    order = lambda row: tuple((v is not None, v or 0) if not isinstance(v, str) else v for v in row)
    assert sorted(found, key=order) == sorted(expected(rows), key=order)


def test_empty_table_has_no_root(spark):
    manifest, found = verified(spark, [])
    assert manifest.root is None and found == []


def test_missing_digest_is_not_verified(spark):
    rows = spark.range(5).select("id", F.lit("a").alias("source"), row_digest("id").alias("digest"))
    rows = rows.withColumn("came", F.when(F.col("id") != 2, F.col("digest")))
    found = verify_members(build_manifest(rows, "id", "source"), "came")
    assert {r.id: r.verified for r in found.select("member.id", "verified").collect()} == {i: i != 2 for i in range(5)}

"""A Merkle manifest of a dataset: one root digest stands for every row, and each row can be checked alone.

Rows of one group (say, a source) form a tree in key order: every ``FAN`` neighbours are replaced
by the digest of their digests until one is left, and the groups' last digests form one more tree
above them. The levels are stored as node rows, each with a link to the node above it. To check
rows, a recursive query climbs those links from all of them at once, gathers the siblings passed
on the way and folds them into the digest that was received.

Nodes are stored for every ``LEVELS`` levels, together with the siblings in between, so a climb
takes one join for each of those, and all node rows but the lowest are few.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.session import materialize

#: Neighbours that share a parent.
FAN = 3
#: Tree levels between two stored node rows.
LEVELS = 7
BLOCK = FAN ** LEVELS
_FOLDED = "struct<top: binary, steps: array<array<struct<left: binary, right: binary>>>>"

CLIMB_SQL = """
WITH RECURSIVE climb(member, up, folded, proof, subroot, root) AS (
    SELECT member, up,
           aggregate(steps, received, (h, s) -> unhex(sha2(lower(hex(concat(s.left, h, s.right))), 256))),
           aggregate(steps, X'', (p, s) -> concat(p, s.left, s.right)),
           CASE WHEN ends_group THEN top END, CAST(NULL AS BINARY)
    FROM {members}
    UNION ALL
    SELECT member, node.up,
           aggregate(steps, folded, (h, s) -> unhex(sha2(lower(hex(concat(s.left, h, s.right))), 256))),
           aggregate(steps, proof, (p, s) -> concat(p, s.left, s.right)),
           coalesce(subroot, CASE WHEN node.ends_group THEN node.top END),
           CASE WHEN node.up IS NULL THEN node.top END
    FROM climb JOIN {nodes} node ON climb.up = node.id
)
SELECT * FROM climb WHERE up IS NULL LIMIT ALL
"""


def row_digest(*columns: str) -> Column:
    """Digest of a row as binary: each value with its length in bytes before it, so no two rows read alike."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def _height(leaves: int) -> int:
    """Levels needed until ``leaves`` nodes have become one."""
    height = 0
    while FAN ** height < leaves:
        height += 1
    return height


def _fold_block(level: list[bytes], height: int) -> dict:
    """The digest on top of a block of neighbours, and the siblings that each of them passes on the way there."""
    steps, width = [[] for _ in level], 1
    for _ in range(height):
        runs = [level[at:at + FAN] for at in range(0, len(level), FAN)]
        for i, passed in enumerate(steps):
            run, own = divmod(i // width, FAN)
            passed.append({"left": b"".join(runs[run][:own]), "right": b"".join(runs[run][own + 1:])})
        level = [hashlib.sha256(b"".join(run).hex().encode()).digest() for run in runs]
        width *= FAN
    return {"top": level[0], "steps": steps}


def _fold_blocks(digests: pa.Array, total: pa.Array) -> pa.Array:
    step = pa.struct([("left", pa.binary()), ("right", pa.binary())])
    return pa.array([_fold_block(d, min(LEVELS, _height(n))) for d, n in zip(digests.to_pylist(), total.to_pylist())],
                    pa.struct([("top", pa.binary()), ("steps", pa.list_(pa.list_(step)))]))


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, a number for each group, ``pos``, a row's position in its group from 0, and ``total``, its size.

    Rows are sorted over all partitions, so a group that holds most rows is spread over many tasks.
    """
    ordered = [F.col(c).asc_nulls_first() for c in (group, *order)]
    rows = materialize(rows.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
                       .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    pieces = rows.groupBy("part", F.col(group).alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = "sum(n) OVER (PARTITION BY of ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    pieces = materialize(pieces.select(
        F.col("part").alias("in"), "of", "first", F.expr(f"coalesce({earlier}, 0)").alias("before"),
        F.expr("sum(n) OVER (PARTITION BY of)").alias("total"), F.expr("min(first) OVER (PARTITION BY of)").alias("tree")))
    return (rows.join(bounded_broadcast(pieces), (F.col("part") == F.col("in")) & F.col(group).eqNullSafe(F.col("of")))
            .withColumn("pos", F.col("at") - F.col("first") + F.col("before")))


def _linked(rows: DataFrame, level: int, end: Column) -> DataFrame:
    """Link each row to the node above its block, whose digest is ``top``; where the tree ends there, to ``end``."""
    blocks = rows.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("pos", "id", "digest", "rest"))).alias("rows"))
    folded = blocks.withColumn("fold", F.arrow_udf(_fold_blocks, _FOLDED)("rows.digest", "total"))
    above = F.concat_ws("/", "tree", F.lit(level + 1), "block")
    return materialize(folded.select(
        "tree", "block", "total", (F.col("total") <= BLOCK).alias("ends"), F.col("fold.top").alias("top"),
        F.when(F.col("total") <= BLOCK, end).otherwise(above).alias("up"),
        F.explode(F.arrays_zip("rows", "fold.steps").alias("x")).alias("x"))
        .select("tree", "block", "total", "ends", "top", "up", "x.rows.pos", "x.rows.id", "x.rows.rest", "x.steps"))


def _tree(rows: DataFrame, end: Column) -> list[DataFrame]:
    """Build all levels over ``rows``, lowest first."""
    levels = [_linked(rows, 0, end)]
    while (rest := levels[-1].where((F.col("pos") % BLOCK == 0) & ~F.col("ends"))).take(1):
        levels.append(_linked(rest.select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("up").alias("id"),
            F.col("top").alias("digest"), F.lit(None).cast("string").alias("rest")), len(levels), end))
    return levels


@dataclass
class Manifest:
    """``members``: the rows given, as the struct ``member``; ``nodes``: the node rows above them.

    Both hold the link ``up`` (null at the root), the ``steps`` to that node and its digest ``top``.
    """

    members: DataFrame
    nodes: DataFrame

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset in hexadecimal; None when it has no rows."""
        row = self.nodes.where("up IS NULL").first()
        return row.top.hex() if row else None


def build_manifest(rows: DataFrame, key: str, group: str, digest: str = "digest") -> Manifest:
    """Build the trees over ``rows``, whose binary column ``digest`` holds what ``row_digest`` gives.

    Groups are ordered by their bytes and rows by ``key``, null first in both; rows that repeat a
    key are ordered by digest, and equal ones are interchangeable. An empty table has no root.
    All columns of ``rows`` are kept, whatever their names.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                         F.struct(*rows.columns).alias("rest"), F.lit(None).cast("string").alias("id"))
    leaves = _placed(leaves, "group", ["key", "digest"])
    lowest, *nodes = _tree(leaves, F.col("tree").cast("string"))
    tops = lowest
    for more in nodes:
        tops = tops.drop("rest").unionByName(more.drop("rest"))
    heads = tops.where("ends AND pos = 0").select("tree", F.col("top").alias("digest")).join(
        leaves.where("pos = 0").select("tree", "group"), "tree")
    heads = _placed(heads.select(F.lit(0).alias("all"), "group", "digest", F.col("tree").cast("string").alias("id"),
                                 F.lit(None).cast("string").alias("rest")), "all", ["group"])
    upper = _tree(heads, F.lit(None).cast("string"))
    link = lambda df, *names, ends=F.col("ends"): df.select(*names, "up", "steps", "top", ends.alias("ends_group"))
    found = [link(df, "id") for df in nodes] + [link(df, "id", ends=F.lit(False)) for df in upper]
    table = found[0]
    for more in found[1:]:
        table = table.unionByName(more)
    return Manifest(link(lowest, F.col("rest").alias("member")), materialize(table))


def verify_members(manifest: Manifest, received: str, keep: list[str] | None = None) -> DataFrame:
    """Check the digests in the members' column ``received`` against the root.

    Returns one row per member: its columns (only those in ``keep``, if given) as the struct
    ``member``, and in hexadecimal ``subroot`` (its group's last digest), ``root``, ``proof`` (the
    siblings on its way, in order), ``folded`` (the root that the received digest leads to), and
    ``verified``. A null digest is never verified.
    """
    member = F.struct(*(f"member.{name}" for name in keep)) if keep else F.col("member")
    members = manifest.members.select(
        member.alias("member"), "up", "steps", "top", "ends_group", F.col(f"member.{received}").alias("received"))
    found = manifest.nodes.sparkSession.sql(CLIMB_SQL, members=members, nodes=bounded_broadcast(manifest.nodes))
    text = lambda name: F.lower(F.hex(name)).alias(name)
    return found.select("member", text("subroot"), text("root"), text("proof"), text("folded"),
                        F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"))

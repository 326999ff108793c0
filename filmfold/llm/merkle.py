"""A Merkle manifest of a table: one digest that stands for all rows, and for every row a proof that it is among them.

Rows are the leaves of one tree per source, in order of their key.  Every 16 neighbours become the digest of their digests, and so on
up to the source's root; the roots of all sources form one more tree in the same way.  A row's proof holds, for every level, the
digests before and after its own, so that anyone with the row and its proof can fold them to the root and compare.

Trees are rolled up in blocks of 256 leaves.  Within a block the digits of a row's rank (to base 16) are grouped away one by one, each
time nesting what lies below, and exploding the nested block emits the proofs, without a join of rows.  The tops of all blocks are the
leaves of the next, much smaller tier, whose proofs are joined to whole blocks.  So a source may hold any share of the rows.

Null counts as a value of its own; null keys and sources come first.  Rows that share a key are ordered by digest, and equal rows are
leaves of their own.  Texts of any length are hashed whole.  Columns that are not named take no part.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.ordering import with_global_rank
from filmfold.llm.tables import saved

FAN = 16
LEVELS = 2  # of a block
BLOCK = FAN**LEVELS
HEX = 64  # characters of a digest


def digest_of(*fields: Column) -> Column:
    """SHA-256 of values, each written with its length in bytes, null as ``-``."""
    as_text = [f.cast("string") for f in fields]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in as_text]
    return F.sha2(F.concat(*told), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda at, level: F.sha2(F.concat(level["before"], at, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _n_at(level: int) -> Column:
    """How many nodes a tree of ``n`` leaves has at a level."""
    return F.ceil(F.col("n") / FAN**level)


def _rolled_up(leaves: DataFrame) -> DataFrame:
    """Blocks ``tree, n, block, digest, node`` of leaves ``tree, n, at, digest, node``.

    A node holds the digests of its children as one string, ``run``, and the ``children`` themselves.
    """
    digits = [f"digit{k}" for k in range(LEVELS)]
    out = leaves.select(
        "tree",
        "n",
        F.floor(F.col("at") / BLOCK).alias("block"),
        *[F.pmod(F.floor(F.col("at") / FAN**k), F.lit(FAN)).alias(d) for k, d in enumerate(digits)],
        "digest",
        "node",
    ).repartition("tree", "block")  # the groups of every level lie within it
    for k, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(digit, "digest", "node")))
        run = F.array_join(F.transform("children", lambda c: c["digest"]), "")
        out = (
            out.groupBy("tree", "n", "block", *digits[k + 1 :])
            .agg(children.alias("children"))
            .withColumn("run", run)
            .withColumn("node", F.struct("run", F.transform("children", lambda c: c["node"]).alias("children")))
            .withColumn("digest", F.when(_n_at(k) > 1, F.sha2("run", 256)).otherwise(F.col("run")))  # a lone node stays
            .drop("children", "run")
        )
    return out


def _spread(blocks: DataFrame, kept: Sequence[str]) -> DataFrame:
    """The leaves of blocks, ``digest`` and ``node``, with ``proof``: the block's own, after the levels within the block."""
    out = blocks
    for k in reversed(range(LEVELS)):
        out = out.select(*kept, "n", "block", "at", "proof", F.col("node.run").alias("run"), F.posexplode("node.children"))
        start = F.col("pos") * HEX
        level = F.struct(
            F.substring("run", F.lit(1), start).alias("before"),
            F.substring("run", start + HEX + 1, F.lit(FAN * HEX)).alias("after"),
        )
        out = out.select(
            *kept,
            "n",
            "block",
            (F.col("at") * FAN + F.col("pos")).alias("at"),
            F.when(_n_at(k) > 1, F.concat(F.array(level), "proof")).otherwise(F.col("proof")).alias("proof"),
            F.substring("run", start + 1, F.lit(HEX)).alias("digest"),
            F.col("col").alias("node"),
        )
    return out.drop("n", "block")


def _proofs(leaves: DataFrame, most: int) -> DataFrame:
    """``tree, at, node, top, proof`` of leaves ``tree, n, at, digest, node``; no tree has more than ``most`` leaves."""
    if most <= 1:
        none = F.array().cast("array<struct<before:string,after:string>>")
        return leaves.select("tree", "at", "node", F.col("digest").alias("top"), none.alias("proof"))
    blocks = saved(_rolled_up(leaves), "manifest-blocks")
    return saved(_spread(_with_proofs(blocks, _tops(blocks, most)), ["tree", "top"]).drop("digest"), "manifest-proofs")


def _tops(blocks: DataFrame, most: int) -> DataFrame:
    """``_proofs`` of the tops of blocks."""
    tops = blocks.select("tree", _n_at(LEVELS).alias("n"), F.col("block").alias("at"), "digest", F.lit(0).alias("node"))
    return _proofs(tops, -(-most // BLOCK))


def _with_proofs(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    above = tops.withColumnRenamed("tree", "of").drop("node")
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    return blocks.drop("digest").join(above, same).drop("of")


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    source: str = "source",
    also: Column | None = None,
) -> DataFrame:
    """Per row ``key, leaf, subroot, root, proof``: the digest of its ``fields``, its source's root, the table's root and its proof.

    ``also`` is a small value of each row that goes along, as column ``also``.
    """
    value = F.lit(None).cast("string") if also is None else also
    leaves = docs.select(
        F.col(source).alias("tree"),
        digest_of(*[F.col(f) for f in fields]).alias("digest"),
        F.struct(F.col(key).alias("key"), value.alias("also")).alias("node"),
    )
    ranked = with_global_rank(
        saved(leaves, "manifest-leaves"), [F.asc_nulls_first("tree"), F.asc_nulls_first("node.key"), "digest"]
    )
    sources = saved(ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("n")), "manifest-sources")
    most, n_sources = sources.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    named = sources.withColumnRenamed("tree", "of")
    placed = ranked.join(named, F.col("tree").eqNullSafe(F.col("of"))).withColumn("at", F.col("rank") - F.col("first"))

    blocks = saved(_rolled_up(placed), "manifest-blocks")
    tops = _tops(blocks, most)
    subroots = with_global_rank(tops.filter("at = 0").select("tree", "top"), [F.asc_nulls_first("tree")])
    trees = subroots.select(
        F.lit(0).alias("tree"),
        F.lit(n_sources).alias("n"),
        (F.col("rank") - 1).alias("at"),
        F.col("top").alias("digest"),
        F.col("tree").alias("node"),
    )
    above = _proofs(trees, n_sources).select(F.col("node").alias("of"), F.col("top").alias("root"), F.col("proof").alias("last"))
    whole = tops.join(above, F.col("tree").eqNullSafe(F.col("of"))).withColumn("proof", F.concat("proof", "last")).drop("of", "last")
    rows = _spread(_with_proofs(blocks, whole), ["top", "root"])
    return rows.select(
        F.col("node.key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "proof", F.col("node.also").alias("also")
    )

"""A Merkle tree over documents, with a proof for each of them.

Every document is a leaf: a hash of its fields. The leaves of one source stand
in the order of their ids; each run of sixteen nodes is hashed into a node of
the next level until one is left, the root of the source. The roots of the
sources are hashed in the same way into the root of the dataset. Who has that
one hash can check any single document with the nodes beside its path.

The levels are written as rows that know their parent. A recursive query then
climbs from the leaves to the root, hashing each document as it was received
with its siblings. Leaves of one run have everything above it in common, so a
run climbs as one row that holds the different hashes of its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.cumulative import prefix_sums
from podium.operators.joins import join_null_safe
from podium.session import materialize, new_output_dir

#: Nodes that are hashed into one of the next level.
RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the sources' roots; those of the sources count from 0.
TOP = -1
NODES = "id string, parent string, slot int, children binary"

CLIMB = """
WITH RECURSIVE climb(run, parent, slot, folded, above) AS (
  SELECT run, parent, slot, folded, above FROM {runs}
  UNION ALL
  SELECT run, parent, slot,
         transform(folded, hash -> unhex(sha2(lower(hex(concat(before, hash, after))), 256))),
         concat(above, before, after)
  FROM (
    SELECT run, n.parent, n.slot, folded, above, substring(children, 1, 32 * c.slot) AS before, substring(children, 32 * c.slot + 33) AS after
    FROM climb c JOIN {nodes} n ON n.id = c.parent
  )
)
SELECT run, folded, above FROM climb WHERE parent IS NULL
"""


def _text(hashes: Column) -> Column:
    """Binary hashes as hex text."""
    return F.lower(F.hex(hashes))


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _in_a_row(hashes: Column) -> Column:
    """An array of hashes as one binary value."""
    return F.unhex(F.array_join(F.transform(hashes, F.hex), ""))


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Hash of a document's ``fields``, each with its length in bytes, so that
    no two different documents give the same input. A null counts as ``-``."""
    as_text = [f.cast("string") for f in fields]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in as_text]))


def _parent(tree: Column, level: int, place: Column, n: Column, n_trees: int) -> tuple[Column, Column]:
    """The parent of a node and the node's place in it. ``n`` nodes of its tree
    are on its level; the root of a source goes on in the tree over the sources."""
    name = lambda *parts: F.concat_ws("/", *parts)
    inside = name(tree, F.lit(level + 1), F.floor(place / RUN))
    over = F.when((tree != TOP) & F.lit(n_trees > 1), name(F.lit(TOP), F.lit(1), F.floor(tree / RUN)))
    return F.when(n > 1, inside).otherwise(over), F.when(n > 1, place % RUN).otherwise(tree % RUN).cast("int")


def _grow(nodes: DataFrame, level: int, n_trees: int, folder: str) -> DataFrame:
    """Write all levels above ``nodes`` (``tree``, ``place``, ``n``, ``hash``)
    below ``folder`` and return the root of each tree."""
    roots = nodes.filter("n = 1").select("tree", "hash")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level, most = level + 1, -(-most // RUN)
        children = F.array_sort(F.collect_list(F.struct("place", "hash")))["hash"]  # at most RUN of them
        runs = nodes.filter("n > 1").groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("n") / RUN).alias("n")).agg(
            _in_a_row(children).alias("children"))
        nodes = materialize(runs.withColumn("hash", _hash(_text(F.col("children")))))
        parent, slot = _parent(F.col("tree"), level, F.col("place"), F.col("n"), n_trees)
        nodes.select(F.concat_ws("/", "tree", F.lit(level), "place").alias("id"), parent.alias("parent"), slot.alias("slot"), "children").write.mode("append").parquet(folder)
        roots = roots.unionByName(nodes.filter("n = 1").select("tree", "hash"))
    return roots


@contextmanager
def _no_row_limit(spark: SparkSession) -> Iterator[None]:
    """Spark stops a recursive query beyond a number of rows; this one's grow with the documents."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def prove_documents(docs: DataFrame, received: Column, fields: Sequence[str] = FIELDS, doc_id: str = "doc_id", source: str = "source",
                    text: str = "text", folder: str | None = None) -> DataFrame:
    """Build the tree over ``docs`` and check the texts ``received`` against it.

    Returns for each document ``doc_id``, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (a hash of all siblings on its path),
    ``folded_root`` (what the received text leads to) and ``verified``, whether
    that is the root. The levels are written to ``folder`` (``NODES``).

    Null fields and texts are hashed as such. Documents without a source form
    one that comes first; null ids come first in their source; rows with equal
    ids are leaves of their own, in the order of their hashes. An empty table
    gives no rows. Columns that aren't among ``fields`` don't count.
    """
    spark = docs.sparkSession
    folder = folder or new_output_dir(spark, "merkle")
    spark.createDataFrame([], NODES).write.mode("append").parquet(folder)
    of = lambda value: leaf_hash([value if f == text else docs[f"`{f}`"] for f in fields])
    # A text that arrived unchanged needs no second hash.
    same = received.eqNullSafe(docs[f"`{text}`"])
    leaves = materialize(docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{source}`"].alias("source"), of(docs[f"`{text}`"]).alias("leaf"),
                                     F.when(~same, of(received)).alias("changed"), F.lit(1).alias("one")))
    sizes = leaves.groupBy("source").agg(F.count("*").alias("n")).withColumn("one", F.lit(1))
    trees = materialize(prefix_sums(sizes, [], [F.col("source")], ["one"]).select("source", "n", F.col("one_before").alias("tree")))
    n_trees = trees.count()
    placed = prefix_sums(leaves, ["source"], [F.col("doc_id"), F.col("leaf")], ["one"]).withColumnRenamed("one_before", "place")
    placed = join_null_safe(placed, trees, ["source"])

    # Runs of leaves. A source with one document has that leaf for its root.
    leaves_ = F.array_sort(F.collect_list(F.struct("place", "leaf", "doc_id", "changed")))  # at most RUN of them
    runs = placed.groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), "n").agg(leaves_.alias("leaves"))
    runs = runs.withColumn("all", _in_a_row(F.col("leaves.leaf"))).withColumn("alone", F.col("n") == 1)
    up = lambda hashes: F.when(F.col("alone"), hashes).otherwise(_hash(_text(hashes)))
    before = lambda i: F.substring("all", F.lit(1), 32 * i)
    after = lambda i: F.substring("all", 32 * i + 33, F.lit(32 * RUN))
    folded = F.transform("leaves", lambda x, i: up(F.concat(before(i), F.coalesce(x["changed"], x["leaf"]), after(i))))
    runs = materialize(runs.select("tree", "place", F.ceil(F.col("n") / RUN).alias("n"), F.concat_ws("/", "tree", "place").alias("run"),
                                   "leaves", "all", up(F.col("all")).alias("hash"), folded.alias("folded")))
    subroots = materialize(_grow(runs, 1, n_trees, folder))
    tops = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("n"), "hash")
    root = _grow(tops, 0, n_trees, folder).select(_text(F.col("hash"))).first()

    # Leaves of a run that arrived unchanged climb with one hash.
    parent, slot = _parent(F.col("tree"), 1, F.col("place"), F.col("n"), n_trees)
    start = runs.select("run", parent.alias("parent"), slot.alias("slot"), F.array_distinct("folded").alias("folded"), F.lit(b"").alias("above"))
    with _no_row_limit(spark):
        climbed = materialize(spark.sql(CLIMB, runs=start, nodes=spark.read.schema(NODES).parquet(folder)))

    rows = (runs.select("run", "tree", "leaves", "all", F.col("folded").alias("first")).join(climbed, "run")
            .join(subroots.select("tree", _text(F.col("hash")).alias("subroot")), "tree"))
    each = F.transform("leaves", lambda x, i: F.struct(
        x["doc_id"].alias("doc_id"), _text(x["leaf"]).alias("leaf"), F.sha2(_text(F.concat(before(i), after(i), F.col("above"))).cast("binary"), 256).alias("proof_sha256"),
        _text(F.element_at("folded", F.array_position(F.array_distinct("first"), F.col("first")[i]).cast("int"))).alias("folded_root")))
    rows = rows.select("subroot", F.explode(each).alias("x"))
    whole = F.lit(root[0] if root else None).cast("string")
    return rows.select("x.doc_id", "x.leaf", "subroot", whole.alias("root"), "x.proof_sha256", "x.folded_root", (F.col("x.folded_root") == whole).alias("verified"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the tree of all; of every fifth id on
    average, a copy in lower case is checked, which must not verify if it differs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return prove_documents(docs, F.when(chosen, small).otherwise(F.col("text")))

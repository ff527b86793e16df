"""Linking records that belong to one person: connected components at scale.

Records are nodes; two records link when their normalised e-mails are equal, or
when both name and zip are equal. Linking goes through keys, never through
record pairs: every record points at its e-mail key and its name-and-zip key, and
components are found on the much smaller key graph, whose edges join the two keys
of one record where other records have them too. A key shared by a tenth of all records
(one prolific sender) is one key node, so no group of record pairs is ever built.

The more records there are, the more keys are shared, until most lie in one component. So
the key graph is contracted round by round (``contracted_components``): each round leaves
a fraction of the nodes and edges, so all rounds together move a few times what the first does.
``star_components`` keeps about as many edges in every round, which suits small graphs.
Every round is written to the work folder, which cuts the lineage and lets a lost executor
recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.text import email_key

PLACE = ("address", "city", "nation", "zip", "latitude", "longitude")

OFFSET_BITS = 42
PARTITION_LIMIT = 1 << (62 - OFFSET_BITS)


def node_id(partition, offset) -> F.Column:
    """(partition, offset) packed into one ordered 62-bit integer; fails if it cannot."""
    ok = (partition >= 0) & (partition < PARTITION_LIMIT) & (offset >= 0) & (offset < (1 << OFFSET_BITS))
    packed = F.shiftleft(partition.cast("long"), OFFSET_BITS) + offset
    return F.when(ok, packed).otherwise(
        F.raise_error(F.lit("partition or offset out of range for node ids")))


def _digest(text: F.Column) -> F.Column:
    """16 bytes of SHA-256 that stand for a text in joins and groups; NULL for NULL."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _edges_state(edges: DataFrame) -> tuple[int, object]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum((F.xxhash64("a", "b") % (1 << 31)).cast("decimal(38,0)")).alias("h")
                    ).first()
    return row["n"], row["h"]


def _simple(edges: DataFrame) -> DataFrame:
    """Every edge once, its larger node first, without self-loops."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def star_components(edges: DataFrame, work_dir: str, max_rounds: int = 64) -> DataFrame:
    """``node, root`` for every node of an undirected edge list ``(a, b)`` of longs.

    ``root`` is the smallest node of the component. Self-loops and repeats are
    ignored. Nodes must be non-negative.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), each a grouped minimum and a join. They converge in
    O(log^2 n) rounds to stars centred on each component's smallest node.
    """
    spark = edges.sparkSession
    e = _simple(edges)
    path = f"{work_dir}/round=0"
    e.write.parquet(path)
    e = spark.read.parquet(path)
    state = _edges_state(e)
    for r in range(1, max_rounds + 1):
        # Large star: every larger neighbour of u moves to m(u), u's smallest neighbour.
        mins = e.groupBy("a").agg(F.min("b").alias("m"))
        large = (e.join(mins.withColumnRenamed("a", "b").withColumnRenamed("m", "mb"), "b", "left")
                 .select("a", F.coalesce("mb", "b").alias("b")).distinct())
        # Small star: u and its smaller neighbours all move to the smallest of them.
        mins = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where(F.col("a") != F.col("b"))
                 .unionByName(mins.select("a", F.col("m").alias("b"))).distinct())
        path = f"{work_dir}/round={r}"
        small.write.parquet(path)
        e = spark.read.parquet(path)
        new_state = _edges_state(e)
        if new_state == state:
            break
        state = new_state
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Converged: every edge is (node, root) with root the component's smallest node.
    leaves = e.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = e.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return leaves.unionByName(roots.join(leaves.select("node"), "node", "left_anti"))


def _scrambled(node: F.Column, seed: int) -> F.Column:
    """A non-negative id in a pseudo-random order; scrambled again, it is the id itself."""
    low = node.bitwiseAND(F.lit((1 << 31) - 1))
    mask = F.xxhash64(low, F.lit(seed)).bitwiseAND(F.lit((1 << 32) - 1))
    return node.bitwiseXOR(F.shiftleft(mask, 31))


def contracted_components(edges: DataFrame, work_dir: str, max_rounds: int = 64) -> DataFrame:
    """``node, root`` as ``star_components`` gives them, for graphs with very many edges.

    In each round every node takes the name of the first among itself and its neighbours, in
    an order drawn anew (Bögeholz et al., "In-database connected component analysis", 2020).
    Edges between nodes of one name are gone, equal ones fall together.
    """
    spark = edges.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work_dir}/{name}")

    e = stored(_simple(edges), "round=0")
    steps: list[DataFrame] = []
    while not steps or not e.isEmpty():
        r = len(steps) + 1
        if r > max_rounds:
            raise RuntimeError(f"components were not contracted in {max_rounds} rounds")
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(_scrambled(F.col("b"), r)).alias("first"))
        step = stored(first.select(F.col("a").alias("node"), _scrambled(
            F.least("first", _scrambled(F.col("a"), r)), r).alias("name")), f"names={r}")
        e = stored(_simple(e.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
                           .select(F.col("x").alias("a"), F.col("y").alias("b"))), f"round={r}")
        steps.append(step)
    named = steps.pop()
    while steps:  # a name that a later round doesn't have is final
        named = (steps.pop().join(named.toDF("name", "later"), "name", "left")
                 .select("node", F.coalesce("later", "name").alias("name")))
    named = stored(named, "named")
    return named.join(named.groupBy("name").agg(F.min("node").alias("root")), "name").select("node", "root")


def link_records(records: DataFrame, work_dir: str) -> DataFrame:
    """``partition, offset, root_partition, root_offset`` for every linkable record.

    A record is a node when its name or e-mail is not NULL; its root is the record
    with the least (partition, offset) in its component, itself when unlinked.
    """
    spark = records.sparkSession
    nodes = records.where(F.col("name").isNotNull() | F.col("email").isNotNull()).select(
        node_id(F.col("partition"), F.col("offset")).alias("nid"),
        _digest(email_key(F.col("email"))).alias("ek"),
        _digest(F.when(F.col("name").isNotNull() & F.col("zip").isNotNull(),
                       F.concat(F.length("name").cast("string"), F.lit(":"), F.col("name"),
                                F.col("zip")))).alias("nk"))
    # Written once: the parse of the records is not repeated by the later steps.
    nodes.write.parquet(f"{work_dir}/nodes")
    nodes = spark.read.parquet(f"{work_dir}/nodes")
    keys = (nodes.select("nid", F.lit(0).alias("kind"), F.col("ek").alias("k"))
            .unionByName(nodes.select("nid", F.lit(1).alias("kind"), F.col("nk").alias("k")))
            .where(F.col("k").isNotNull()).repartition("kind", "k"))  # moved once for both uses below
    # Only a key that several records have links any. Each is named after its smallest
    # record: kid = 2 * nid + kind.
    shared = (keys.groupBy("kind", "k").agg(F.min("nid").alias("first"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("kind", "k", (F.col("first") * 2 + F.col("kind")).alias("kid")))
    per_node = keys.join(shared, ["kind", "k"]).groupBy("nid").agg(
        F.min(F.when(F.col("kind") == 0, F.col("kid"))).alias("ke"),
        F.min(F.when(F.col("kind") == 1, F.col("kid"))).alias("kn"))
    per_node.write.parquet(f"{work_dir}/per_node")
    per_node = spark.read.parquet(f"{work_dir}/per_node")
    edges = per_node.where(F.col("ke").isNotNull() & F.col("kn").isNotNull()).select(
        F.col("ke").alias("a"), F.col("kn").alias("b"))
    comp = contracted_components(edges, f"{work_dir}/components")
    # Both keys of a record lie in one component, so either leads to its root.
    linked = (per_node.select("nid", F.coalesce("ke", "kn").alias("node")).join(comp, "node", "left")
              .select("nid", F.shiftright(F.coalesce("root", "node"), 1).alias("root")))
    everyone = nodes.select("nid").join(linked, "nid", "left").select(
        "nid", F.coalesce("root", "nid").alias("root"))
    mask = (1 << OFFSET_BITS) - 1
    return everyone.select(
        F.shiftright("nid", OFFSET_BITS).cast("int").alias("partition"),
        (F.col("nid").bitwiseAND(F.lit(mask))).alias("offset"),
        F.shiftright("root", OFFSET_BITS).cast("int").alias("root_partition"),
        (F.col("root").bitwiseAND(F.lit(mask))).alias("root_offset"))


def unify_records(records: DataFrame, links: DataFrame, place: tuple[str, ...] = PLACE) -> DataFrame:
    """One row per person: the latest known values of the records that ``links`` joins.

    ``links`` is the result of ``link_records``. Name, gender and e-mail each come from the
    latest record that has one; the parts of a place come together from the latest record
    with an address. Only the parts in ``place`` are returned, and only they are moved.
    Partial aggregation reduces a person with many records in every task.
    """
    order = F.struct("timestamp", "partition", "offset")

    def latest(column: str) -> F.Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), order)).alias(column)

    known = records.select("partition", "offset", "timestamp", "name", "gender", "email",
                           F.when(F.col("address").isNotNull(), F.struct(*place)).alias("_place"))
    people = known.join(links, ["partition", "offset"]).groupBy("root_partition", "root_offset").agg(
        *(latest(c) for c in ("name", "gender", "email", "_place")),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("records"))
    return people.select("root_partition", "root_offset", "name", "gender",
                         *(F.col("_place")[c].alias(c) for c in place), "email", "first_seen", "last_seen",
                         "records")

"""How a graph hangs together: triangles, dense cores, distances, and groups that reach each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read; it also cuts the lineage."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, of vertices with an edge in either direction."""
    ends = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return ends.where("a < b").distinct()


def corners(pairs: DataFrame) -> DataFrame:
    """Two edges that leave one vertex towards better connected ones, as ``(id, near, far)``.

    Every edge points from its end with fewer neighbours to the one with more.  A vertex then has
    at most about as many edges out as the square root of twice the number of edges, so the hub of
    a star has no corner, however many neighbours it has.
    """
    degree = (pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
              .agg(F.count(F.lit(1)).alias("degree")))
    ranked = (pairs.join(degree.select(F.col("id").alias("a"), F.struct("degree", "id").alias("x")), "a")
              .join(degree.select(F.col("id").alias("b"), F.struct("degree", "id").alias("y")), "b"))
    directed = _stored(ranked.select(F.least("x", "y").getField("id").alias("id"), F.greatest("x", "y").alias("to")),
                       "directed-pairs")
    return (directed.withColumnRenamed("to", "near").join(directed.withColumnRenamed("to", "far"), "id")
            .where("near < far").select("id", F.col("near.id").alias("near"), F.col("far.id").alias("far")))


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex, its ``neighbours`` and the ``triangles`` it belongs to.

    Direction, repeats and loops of edges don't matter.  A triangle is found once, at its least
    connected vertex.
    """
    pairs = _stored(neighbour_pairs(edges), "neighbour-pairs")
    closed = corners(pairs).withColumns({"a": F.least("near", "far"), "b": F.greatest("near", "far")}) \
        .join(pairs, ["a", "b"], "left_semi")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    return (vertices.select("id", none.alias("neighbours"), none.alias("triangles"))
            .unionByName(pairs.select(F.explode(F.array("a", "b")).alias("id"), one.alias("neighbours"),
                                      none.alias("triangles")))
            .unionByName(closed.select(F.explode(F.array("id", "near", "far")).alias("id"), none.alias("neighbours"),
                                       one.alias("triangles")))
            .groupBy("id").agg(F.sum("neighbours").alias("neighbours"), F.sum("triangles").alias("triangles")))


def cores(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex, the largest ``core``: k if it is in a set whose members all have k neighbours in it.

    A vertex starts with its number of neighbours.  Then it takes, again and again, the largest k
    for which k neighbours still stand at k or more, until nobody changes.  Neighbours are counted
    per value before they meet, so a vertex with very many costs only their distinct values.
    """
    spark = edges.sparkSession
    pairs = neighbour_pairs(edges)
    near = _stored(pairs.select(F.col("a").alias("id"), F.col("b").alias("other"))
                   .unionByName(pairs.select(F.col("b").alias("id"), F.col("a").alias("other"))), "neighbours")
    down = Window.partitionBy("id").orderBy(F.desc("core"))

    def lowered(now: DataFrame) -> DataFrame:
        counts = (near.join(now.withColumnRenamed("id", "other"), "other")
                  .groupBy("id", "core").agg(F.count(F.lit(1)).alias("n")))
        return (counts.withColumn("core", F.least("core", F.sum("n").over(down)))
                .groupBy("id").agg(F.max("core").alias("core")))

    now, before = near.groupBy("id").agg(F.count(F.lit(1)).alias("core")), None
    while True:
        path = scratch_path(spark, "cores")
        now.write.parquet(path)
        now = spark.read.schema("id bigint, core bigint").parquet(path)
        total = now.agg(F.sum("core")).first()[0]
        if total == before:  # values only fall
            break
        before, now = total, lowered(lowered(now))
    return vertices.join(now, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def distances(spark: SparkSession, links: DataFrame, starts: list[int]) -> DataFrame:
    """Fewest links from each of up to 63 start vertices to every vertex within reach.

    All searches run at once: a vertex carries one bit for each start that has reached it.  A step
    follows the links of the vertices that gained a bit in the step before, and stores what is new.
    """
    if len(starts) > 63:
        raise ValueError("at most 63 start vertices")
    links = _stored(links.select("src", "dst").distinct(), "distinct-links")
    schema, work = "id bigint, bits bigint", scratch_path(spark, "distances")
    new = spark.createDataFrame([(id, 1 << i) for i, id in enumerate(starts)], schema)
    step = 0
    while True:
        path = f"{work}/distance={step}"
        new.write.parquet(path)
        new = spark.read.schema(schema).parquet(path)
        if new.isEmpty():
            break
        reached = spark.read.schema(schema).parquet(work).select("id", "bits", F.lit(True).alias("old"))
        found = links.join(new, F.col("src") == F.col("id")).select(F.col("dst").alias("id"), "bits",
                                                                    F.lit(False).alias("old"))
        merged = found.unionByName(reached).groupBy("id").agg(
            F.coalesce(F.bit_or(F.when(~F.col("old"), F.col("bits"))), F.lit(0)).alias("now"),
            F.coalesce(F.bit_or(F.when(F.col("old"), F.col("bits"))), F.lit(0)).alias("before"))
        new = merged.select("id", F.col("now").bitwiseAND(F.bitwise_not("before")).alias("bits")).where("bits <> 0")
        step += 1
    bits = F.array(*(F.struct(F.lit(1 << i).alias("bit"), F.lit(id).cast("bigint").alias("start_id"))
                     for i, id in enumerate(starts)))
    rows = spark.read.schema(schema + ", distance int").option("basePath", work).parquet(work)
    if not starts:
        return rows.select(F.col("id").alias("start_id"), "id", "distance")
    return (rows.select("id", "bits", "distance", F.explode(bits).alias("from"))
            .where(F.col("bits").bitwiseAND(F.col("from.bit")) != 0).select("from.start_id", "id", "distance"))


def _least_before(links: DataFrame, values: DataFrame) -> DataFrame:
    """For each vertex the least ``value`` of all those from which links lead to it.

    Every vertex needs a link to itself, so that it keeps what it has.  Three steps are one job.
    """
    before = None
    while True:
        values = _stored(values, "least-before")
        total = values.agg(F.sum(F.col("value").cast("decimal(38,0)"))).first()[0]
        if total == before:  # values only fall
            return values
        before = total
        for _ in range(3):
            values = (links.join(values, F.col("src") == F.col("id")).groupBy(F.col("dst").alias("id"))
                      .agg(F.min("value").alias("value")))


def mutual_groups(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of vertices that all reach each other: ``id``, smallest ``component`` id and ``size``.

    Each vertex learns the smallest id that reaches it.  Those that reach that id in turn are its
    group.  The others go on, each only with vertices that the same id reaches, and without those
    that can't be left or can't be reached.
    """
    links = links.where("src <> dst").select("src", "dst").distinct()
    found = vertices.sparkSession.createDataFrame([], "id bigint, component bigint")
    while True:
        links = _stored(links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                        .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
                        .select("src", "dst"), "open-links")
        if links.isEmpty():
            break
        ids = _stored(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "open-vertices")
        loops = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"))
        first = _least_before(_stored(links.unionByName(loops), "forward"), ids.select("id", F.col("id").alias("value")))
        inner = _stored(links.join(first.toDF("src", "value"), "src").join(first.toDF("dst", "value"), ["dst", "value"])
                        .select("src", "dst"), "inner-links")
        back = _stored(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")).unionByName(loops), "backward")
        missed = _least_before(back, first.select("id", (F.col("value") != F.col("id")).cast("bigint").alias("value")))
        group = _stored(first.withColumnRenamed("value", "component").join(missed.where("value = 0"), "id")
                        .select("id", "component"), "groups")
        found = found.unionByName(group)
        links = inner.join(group.select(F.col("id").alias("src")), "src", "left_anti") \
            .join(group.select(F.col("id").alias("dst")), "dst", "left_anti")
    # Most vertices may be in one group, so sizes reach the join by a shuffle of their own.
    named = vertices.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes.hint("rebalance"), "component").select("id", "component", "size")

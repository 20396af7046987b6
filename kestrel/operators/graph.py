"""Property-graph operations on two DataFrames.

A graph is ``vertices(id, ...attributes)`` and ``edges(src, dst, attr)``; an edge
``src -> dst`` means src follows dst.  Parallel edges and self-loops are kept and
counted.  Ties are broken towards the smaller id so results are deterministic.

Per-vertex statistics come from aggregations over the edge list, which Spark
combines map-side, so a vertex that receives a large share of all edges costs no
more than its share of the partial aggregates.  Joins of edges to vertex
attributes are plain equi-joins; adaptive execution splits the partition of a hot vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unique_members(members: DataFrame) -> DataFrame:
    """One row per member id: the smallest name, then the smallest age, nulls first."""
    grouped = members.groupBy("id").agg(F.min(F.struct("name", "age")).alias("_attr"))
    return grouped.select("id", "_attr.name", "_attr.age")


def build_vertices(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ids of the vertex table and of edge endpoints, with attributes.

    A repeated member id keeps the row with the smallest name, then the smallest
    age, nulls first.  An endpoint absent from the vertex table gets null name and
    age and ``in_members = false``.  One shuffle: member rows and endpoint ids are
    unioned and grouped by id once.
    """
    member_rows = members.select("id", F.struct("name", "age").alias("_attr"),
                                 F.lit(True).alias("_m"))
    endpoint_rows = (edges.select(F.explode(F.array("src", "dst")).alias("id"))
                     .select("id", F.lit(None).cast("struct<name:string,age:int>").alias("_attr"),
                             F.lit(False).alias("_m")))
    grouped = member_rows.unionByName(endpoint_rows).groupBy("id").agg(
        F.min("_attr").alias("_attr"), F.max("_m").alias("in_members"))
    return grouped.select("id", F.col("_attr.name").alias("name"),
                          F.col("_attr.age").alias("age"), "in_members")


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """In plus out; a self-loop adds 2."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def max_degrees(edges: DataFrame) -> DataFrame:
    """The vertex with the largest in-, out- and total degree, ties to the smaller id.

    One pass: every edge yields an ``out`` row for src, an ``in`` row for dst and a
    ``total`` row for each end; counts per (kind, id) are then reduced per kind
    with an arg-max.
    """
    kinds = edges.select(F.explode(F.array(
        F.struct(F.lit("out").alias("kind"), F.col("src").alias("id")),
        F.struct(F.lit("in").alias("kind"), F.col("dst").alias("id")),
        F.struct(F.lit("total").alias("kind"), F.col("src").alias("id")),
        F.struct(F.lit("total").alias("kind"), F.col("dst").alias("id")))).alias("e"))
    counts = kinds.groupBy("e.kind", "e.id").agg(F.count(F.lit(1)).alias("degree"))
    best = counts.groupBy("kind").agg(
        F.max(F.struct(F.col("degree"), (-F.col("id")).alias("neg_id"))).alias("b"))
    return best.select("kind", (-F.col("b.neg_id")).alias("id"), F.col("b.degree").alias("degree"))


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with both endpoints' name and age (null for unknown endpoints)."""
    src_attr = vertices.select(F.col("id").alias("_sid"), F.col("name").alias("src_name"),
                               F.col("age").alias("src_age"))
    dst_attr = vertices.select(F.col("id").alias("_did"), F.col("name").alias("dst_name"),
                               F.col("age").alias("dst_age"))
    with_src = edges.join(src_attr, F.col("src") == F.col("_sid"), "left").drop("_sid")
    with_dst = with_src.join(dst_attr, F.col("dst") == F.col("_did"), "left").drop("_did")
    return with_dst.select("src", "dst", "attr", "src_name", "src_age", "dst_name", "dst_age")


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred: Column) -> tuple[DataFrame, DataFrame]:
    """Vertices satisfying ``vertex_pred`` and the edges whose two ends both remain."""
    kept = vertices.where(vertex_pred)
    ids = kept.select(F.col("id").alias("_kid"))
    e = edges.join(ids, F.col("src") == F.col("_kid"), "left_semi")
    e = e.join(ids, F.col("dst") == F.col("_kid"), "left_semi")
    return kept, e


def aggregate_messages(edges: DataFrame) -> DataFrame:
    """Each edge sends ``(1, attr)`` to its dst; receivers sum both parts."""
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("attr").cast("bigint")).alias("weight"))


def balanced_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices with as many incoming as outgoing edges, those without any included."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("out")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("out")))).alias("e"))
    counted = ends.groupBy("e.id").agg(F.count_if(F.col("e.out") == 0).alias("in_degree"),
                                       F.count_if(F.col("e.out") == 1).alias("out_degree"))
    joined = attach_to_vertices(vertices, counted, defaults={"in_degree": 0, "out_degree": 0})
    return joined.where(F.col("in_degree") == F.col("out_degree")).select("id", "name", *(
        F.col(c).cast("bigint").alias(c) for c in ("in_degree", "out_degree")))


def follower_profile(vertices: DataFrame, members: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: degrees, oldest follower and mean follower age.

    Followers of v are the src ends of edges into v, once per edge.  The follower
    attributes are looked up per edge, then one aggregation over edges gives every
    statistic; the result is joined once to the vertex set (one row per id on
    both sides).  ``oldest_any`` ranks followers with a null age lowest, for
    callers that want a follower even when no age is known.
    """
    follower = members.select(F.col("id").alias("_fid"), F.col("name").alias("_fname"),
                               F.col("age").alias("_fage"))
    with_follower = edges.select("src", "dst").join(follower, F.col("src") == F.col("_fid"), "left")
    incoming = with_follower.select(
        F.col("dst").alias("id"), F.lit(1).alias("_in"), F.lit(0).alias("_out"),
        F.when(F.col("_fage").isNotNull(),
               F.struct(F.col("_fage").alias("age"), (-F.col("src")).alias("neg_id"),
                        F.col("src").alias("id"), F.col("_fname").alias("name"))).alias("_aged"),
        F.struct(F.col("_fage").isNotNull().alias("has_age"), F.col("_fage").alias("age"),
                 (-F.col("src")).alias("neg_id"), F.col("_fname").alias("name")).alias("_any"),
        F.col("_fage").alias("_age"))
    outgoing = edges.select(
        F.col("src").alias("id"), F.lit(0).alias("_in"), F.lit(1).alias("_out"),
        F.lit(None).cast(incoming.schema["_aged"].dataType).alias("_aged"),
        F.lit(None).cast(incoming.schema["_any"].dataType).alias("_any"),
        F.lit(None).cast("int").alias("_age"))
    stats = incoming.unionByName(outgoing).groupBy("id").agg(
        F.sum("_in").cast("bigint").alias("in_degree"),
        F.sum("_out").cast("bigint").alias("out_degree"),
        F.max("_aged").alias("_oldest"),
        F.max("_any").alias("_oldest_any"),
        F.avg("_age").alias("mean_follower_age"))
    joined = vertices.join(stats, "id", "left")
    return joined.select(
        "id", "name", "age",
        F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0).cast("bigint")).alias("out_degree"),
        F.col("_oldest.id").alias("oldest_follower_id"),
        F.col("_oldest.name").alias("oldest_follower_name"),
        F.col("_oldest.age").alias("oldest_follower_age"),
        "mean_follower_age",
        F.col("_oldest_any.name").alias("oldest_any_name"))


def shortest_decimal(x: Column, max_digits: int = 17) -> Column:
    """A double as the shortest fixed-point text that reads back to the same value.

    At least one digit follows the point (``35.0``).  Candidates with 1 to
    ``max_digits`` decimals are tried in order inside one expression.
    """
    out = None
    for p in range(max_digits, 0, -1):
        text = F.format_string(f"%.{p}f", x)
        candidate = F.when(text.try_cast("double") == x, text)
        out = candidate if out is None else F.coalesce(candidate, out)
    return F.when(x.isNotNull(), F.coalesce(out, x.cast("string")))


def follower_sentences(profile: DataFrame) -> DataFrame:
    """Two sentences per vertex about its oldest follower and mean follower age."""
    name = F.coalesce(F.col("name"), F.lit("null"))
    none = F.concat(name, F.lit(" does not have any followers."))
    has = F.col("in_degree") > 0
    oldest = F.concat(F.coalesce(F.col("oldest_any_name"), F.lit("null")),
                      F.lit(" is the oldest follower of "), name, F.lit("."))
    mean = F.concat(F.lit("The average age of "), name, F.lit("'s followers is "),
                    F.coalesce(shortest_decimal(F.col("mean_follower_age")), F.lit("null")),
                    F.lit("."))
    return profile.select("id", F.when(has, oldest).otherwise(none).alias("oldest_sentence"),
                          F.when(has, mean).otherwise(none).alias("mean_sentence"))


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Pairs ``a < b`` where a follows b and b follows a (self-loops excluded).

    Edges are first reduced to distinct ordered pairs, so the join matches at
    most one row per key on each side and cannot blow up on parallel edges.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    forward = pairs.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"], "inner")


def attach_to_vertices(vertices: DataFrame, table: DataFrame, key: str = "id",
                       defaults: dict[str, object] | None = None) -> DataFrame:
    """Every vertex with the columns of ``table`` (one row per id), defaults when absent.

    A left join: vertices missing from ``table`` keep their row and take the
    default of each attached column (null when no default is given).
    """
    joined = vertices.join(table, key, "left")
    for column, value in (defaults or {}).items():
        joined = joined.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    return joined


def follow_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each id the ``k`` accounts that most of the accounts it follows follow themselves.

    Accounts already followed and the id itself are left out; ties go to the smaller id.
    """
    follows = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    onward = follows.select(F.col("src").alias("dst"), F.col("dst").alias("suggested_id"))
    counted = (follows.join(onward, "dst").where(F.col("src") != F.col("suggested_id"))
               .groupBy(F.col("src").alias("id"), "suggested_id").agg(F.count(F.lit(1)).alias("via")))
    known = follows.select(F.col("src").alias("id"), F.col("dst").alias("suggested_id"))
    best = Window.partitionBy("id").orderBy(F.desc("via"), "suggested_id")
    return (counted.join(known, ["id", "suggested_id"], "left_anti")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("id", "position", "suggested_id", "via"))

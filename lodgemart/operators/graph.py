"""Connected components and shortest paths in a graph whose nodes are linked by shared hubs.

The input is a bipartite edge list of ``node`` and ``hub`` memberships. Hubs are never expanded
into member pairs, so they may be arbitrarily large. Each step is materialized to scratch storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rows import union_all
from lodgemart.sinks.scratch import materialize, materialize_counting


def find_component_roots(memberships: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which roughly halve the length of a chain per iteration.
    """
    hub_roots = memberships.groupBy("hub").agg(F.min("node").alias("root"))
    edges = lookup_join(memberships, hub_roots, ["hub"]).filter(
        F.col("node") != F.col("root")
    )
    edges, changed_count = materialize_counting(edges.select("node", "root").distinct())
    while changed_count:
        updated_edges = _small_star(_large_star(edges.select("node", "root")))
        edges, changed_count = materialize_counting(updated_edges, F.col("moved"))
    return edges.select("node", "root")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties are broken by the smallest source. Both nodes and hubs are treated as vertices. Pointer
    jumping first contracts each chain into one weighted arc, in O(log length) iterations.
    Distances are then propagated between junctions only, and all other nodes derive theirs from
    the endpoints of their chains.
    """
    dtypes = dict(memberships.dtypes)

    def build_vertex(side: str) -> Column:
        fields = {
            name: F.col(name) if name == side else F.lit(None)
            for name in ("node", "hub")
        }
        return F.struct(
            *(value.cast(dtypes[name]).alias(name) for name, value in fields.items())
        )

    initial_distance = F.struct(
        F.lit(0).cast("long").alias("distance"), F.col("node").alias("source")
    )
    source_vertices = materialize(
        sources.distinct().select(
            build_vertex("node").alias("head"), initial_distance.alias("best")
        )
    )
    edges = materialize(
        memberships.select(build_vertex("node"), build_vertex("hub"))
        .toDF("a", "b")
        .distinct()
    )
    arcs = edges.union(edges.select("b", "a")).toDF("tail", "head")
    # Prune twice: first single-member hubs, then the nodes that are left with a single hub.
    for _ in range(2):
        arcs = materialize(_prune_dead_ends(arcs, source_vertices))
    arcs = _contract_chains(arcs, source_vertices)

    junction_arcs = materialize(arcs.filter(~F.col("from_chain")))
    distances = source_vertices.withColumn("improved", F.lit(True))
    improved = True
    while improved:
        candidates = _propagate_distances(
            junction_arcs, distances.filter("improved")
        ).withColumn("improved", F.lit(True))
        min_distance = F.min(F.struct("best", "improved")).alias("least")
        by_vertex = (
            distances.withColumn("improved", F.lit(False))
            .unionByName(candidates)
            .groupBy("head")
        )
        distances, improved = materialize_counting(
            by_vertex.agg(min_distance).select("head", "least.*"), F.col("improved")
        )
    return (
        union_all(
            [distances, _propagate_distances(arcs.filter("from_chain"), distances)]
        )
        .filter(F.col("head.node").isNotNull())
        .groupBy(F.col("head.node").alias("node"))
        .agg(F.min("best").alias("best"))
        .select(
            "node",
            (F.col("best.distance") / 2).cast("int").alias("hops"),
            "best.source",
        )
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its current root points to."""
    next_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, next_roots, ["root"], "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest root and link its other roots to that one."""
    is_non_min_root = F.col("root") != F.col("lowest")
    return (
        lookup_join(edges, _get_min_roots(edges), ["node"])
        .select(
            F.when(is_non_min_root, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("root"),
            (is_non_min_root | F.col("moved")).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _prune_dead_ends(arcs: DataFrame, source_vertices: DataFrame) -> DataFrame:
    """Drop arcs into leaf vertices that are not sources."""
    out_degrees = arcs.groupBy("tail").agg(
        F.min("head").alias("head"), F.count("*").alias("ways")
    )
    leaf_arcs = (
        out_degrees.filter(F.col("ways") == 1)
        .select("head", "tail")
        .toDF("tail", "head")
    )
    return arcs.join(
        leaf_arcs.join(source_vertices, "head", "anti"), ["tail", "head"], "anti"
    )


def _contract_chains(arcs: DataFrame, source_vertices: DataFrame) -> DataFrame:
    """Extend each arc to the next junction or source and record its ``length``.

    To prevent backtracking, each arc tracks the ``first`` vertex after its tail and the ``last``
    before its head. Arcs that reach a dead end or follow a cycle with no source are dropped.
    """
    chain_vertices = (
        arcs.groupBy(F.col("tail").alias("head")).count().filter(F.col("count") <= 2)
    )
    chain_vertices, chain_vertex_count = materialize_counting(
        chain_vertices.join(source_vertices, "head", "anti").select(
            "head", F.lit(True).alias("open")
        )
    )
    flagged_arcs = lookup_join(arcs, chain_vertices, ["head"], "left")
    flagged_arcs = lookup_join(
        materialize(flagged_arcs),
        chain_vertices.toDF("tail", "from_chain"),
        ["tail"],
        "left",
    )
    path_cols = {
        "first": F.col("head"),
        "last": F.col("tail"),
        "length": F.lit(1).cast("long"),
    }
    arcs, open_count = materialize_counting(
        flagged_arcs.fillna(False).withColumns(path_cols), F.col("open")
    )

    for _ in range(chain_vertex_count.bit_length()):
        if not open_count:
            break
        next_arcs = arcs.filter("from_chain").select(
            F.col("tail").alias("head"), F.struct("*").alias("on")
        )
        extended_arcs = (
            lookup_join(arcs.filter("open"), next_arcs, ["head"])
            .filter(F.col("on.first") != F.col("last"))
            .withColumn("length", F.col("length") + F.col("on.length"))
            .select(
                "tail", "first", "from_chain", "length", "on.last", "on.head", "on.open"
            )
        )
        updated_arcs = (
            arcs.filter(~F.col("open")).unionByName(extended_arcs).hint("rebalance")
        )
        arcs, open_count = materialize_counting(updated_arcs, F.col("open"))
    return arcs.filter(~F.col("open")).select("tail", "head", "length", "from_chain")


def _propagate_distances(arcs: DataFrame, distances: DataFrame) -> DataFrame:
    """Return a candidate distance for each arc's tail via its head, as ``head`` and ``best``."""
    candidate_distance = F.col("best").withField(
        "distance", F.col("best.distance") + F.col("length")
    )
    return (
        lookup_join(arcs, distances, ["head"])
        .select("tail", candidate_distance)
        .toDF("head", "best")
    )

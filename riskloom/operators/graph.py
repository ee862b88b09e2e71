"""Connected components over DataFrames, and the two linkage jobs built on it.

Components use the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every round
is a group-by and a join, the edge set never exceeds the input edges, and
the number of rounds grows with the logarithm of the component diameter.
Each round's edges are written to the shared folder, so lineage stays short and a lost
executor only recomputes one round.

Neither job compares all pairs within a group: fuzzy company keys are linked
through shared single-deletion variants, each group of variants becoming a
star on its smallest member; incident families link rows through the
incident keys and event ids they carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.pipeline import RiskRun
from riskloom.session import store_table

MAX_ROUNDS = 200


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges as (u, v) with v < u; self loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    lifted = both.join(smallest, "u").where(F.col("v") > F.col("u"))
    return lifted.select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(smallest, "u")
    to_root = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_edge = smallest.select("u", F.col("m").alias("v"))
    return to_root.unionByName(self_edge).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node points to exactly one root, and roots point nowhere."""
    if edges.groupBy("u").count().where(F.col("count") > 1).limit(1).count() > 0:
        return False
    roots_with_parent = edges.select(F.col("v").alias("u")).distinct().join(edges.select("u"), "u", "left_semi")
    return roots_with_parent.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns src, dst);
    the component is the smallest node id in it."""
    current = store_table(_oriented(edges))
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(current):
            break
        current = store_table(_small_star(_large_star(current)))
    else:
        raise RuntimeError("connected components did not converge")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def deletion_variants(keys: DataFrame, key_col: str = "company_key") -> DataFrame:
    """(key, variant, position): the key with one code point removed."""
    n = F.length(key_col)
    with_pos = keys.select(key_col, F.explode(F.sequence(F.lit(0), n - 1)).alias("position"))
    variant = F.concat(
        F.substring(F.col(key_col), F.lit(1), F.col("position")),
        F.expr(f"substring(`{key_col}`, position + 2)"),
    )
    return with_pos.select(key_col, variant.alias("variant"), "position")


def fuzzy_key_links(keys: DataFrame, min_length: int = 8) -> DataFrame:
    """Edges between keys of at least ``min_length`` code points whose edit
    distance is exactly one.

    Substitution at position i: both keys share the variant with position i
    removed, so each (variant, position) group is a set of mutually linked
    keys and becomes a star on its smallest key. Insertion or deletion: the
    shorter key equals a variant of the longer one.
    """
    long_keys = keys.where(F.length("company_key") >= min_length).select("company_key").distinct()
    variants = deletion_variants(long_keys)
    groups = variants.groupBy("variant", "position").agg(F.min("company_key").alias("hub"))
    substitutions = variants.join(groups, ["variant", "position"]).select(
        F.col("company_key").alias("src"), F.col("hub").alias("dst")
    )
    insertions = variants.join(long_keys.withColumnRenamed("company_key", "variant"), "variant").select(
        F.col("company_key").alias("src"), F.col("variant").alias("dst")
    )
    return substitutions.unionByName(insertions).where(F.col("src") != F.col("dst"))


def fuzzy_company_clusters(validated: DataFrame, min_length: int = 8) -> DataFrame:
    """company_key, cluster_key (smallest key of its cluster), cluster_size."""
    keys = validated.select("company_key").distinct()
    components = connected_components(fuzzy_key_links(keys, min_length))
    labelled = keys.join(components.withColumnRenamed("node", "company_key"), "company_key", "left").select(
        "company_key", F.coalesce("component", "company_key").alias("cluster_key")
    )
    sizes = labelled.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_key").select("company_key", "cluster_key", "cluster_size")


def incident_link_components(validated: DataFrame) -> DataFrame:
    """Per validated row: its family (least ingest_order of the connected
    component of rows sharing an incident key or a cleaned event id), the
    family's row count and distinct incident keys.

    An incident is numbered by the least ingest_order of its rows, so no
    incident key, which holds a whole description, enters an edge. Incidents
    that share an event id are linked to the first of them.
    """
    rows = validated.select("origin", "batch", "page", "pos", "ingest_order", "event_id", F.sha2("incident_key", 256).alias("key"))
    keys = rows.groupBy("key").agg(F.min("ingest_order").alias("incident"))
    numbered = store_table(rows.join(keys, "key").drop("key"), "incident_rows")
    labels = numbered.where(F.col("event_id").isNotNull()).select("event_id", "incident").distinct()
    first = labels.groupBy("event_id").agg(F.min("incident").alias("dst"))
    components = connected_components(labels.join(first, "event_id").select(F.col("incident").alias("src"), "dst"))
    incidents = numbered.groupBy("incident").agg(F.count(F.lit(1)).alias("n"))
    labelled = incidents.join(components.withColumnRenamed("node", "incident"), "incident", "left").select(
        "incident", "n", F.coalesce("component", "incident").alias("family")
    )
    families = labelled.groupBy("family").agg(F.sum("n").alias("family_size"), F.count(F.lit(1)).alias("family_incidents"))
    return numbered.join(labelled.join(families, "family"), "incident").select(
        "origin", "batch", "page", "pos", "family", "family_size", "family_incidents"
    )


def fuzzy_company_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy_company_clusters(RiskRun.from_tables(spark, tables_dir).validated)


def incident_link_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_link_components(RiskRun.from_tables(spark, tables_dir).validated)

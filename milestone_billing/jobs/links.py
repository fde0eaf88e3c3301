"""Sale lines and projects whose billing is tied together by shared invoice lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.operators.graph import connected_components, star_edges
from milestone_billing.operators.scans import scan_milestones
from milestone_billing.plans.inputs import Exports
from milestone_billing.session import work_dir


def linked_sale_line_groups(spark: SparkSession, export_dir: str) -> DataFrame:
    """Groups of sale lines tied together by invoice lines naming several of them."""
    work_dir(spark)
    lines = Exports(spark, export_dir).current("move_lines").select(
        F.array_distinct(F.filter("sale_line_ids", lambda x: x.isNotNull())).alias("ids"))
    nodes = lines.select(F.explode("ids").alias("node"))
    per_node = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("lines"))
    components = connected_components(star_edges(lines.where(F.size("ids") >= 2), "ids"),
                                      per_node.select("node"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (per_node.join(components, "node").join(sizes, "component")
            .select(F.col("node").alias("sale_line_db_id"),
                    F.col("component").alias("group_id"), "group_size", "lines"))


def linked_project_groups(spark: SparkSession, export_dir: str) -> DataFrame:
    """Projects tied together through shared sale lines or shared invoice lines.

    Nodes are projects and the sale lines their milestones point to; a
    milestone links its project to its sale line, and an invoice line links
    the project sale lines it names.  Sale lines outside every project are
    left out, so they cannot chain unrelated projects together.
    """
    work_dir(spark)
    exports = Exports(spark, export_dir)
    # One version cut of the tasks feeds both the ownership edges and the project nodes.
    tasks = (scan_milestones(exports.current("project_tasks"))
             .where(F.col("project_db_id").isNotNull())
             .select("project_db_id", "sale_line_db_id")
             .persist(StorageLevel.MEMORY_AND_DISK))
    owned = (tasks.where(F.col("sale_line_db_id").isNotNull())
             .select("project_db_id", "sale_line_db_id").distinct())
    projects = tasks.select("project_db_id").distinct()
    # Node ids: 2 * project id for projects, 2 * sale line id + 1 for sale lines.
    project_node = F.col("project_db_id") * 2
    sale_node = F.col("sale_line_db_id") * 2 + 1
    owner_edges = owned.select(project_node.alias("src"), sale_node.alias("dst"))
    owned_ids = owned.select("sale_line_db_id").distinct()
    pairs = (exports.current("move_lines")
             .select(F.col("id").alias("line_id"),
                     F.posexplode("sale_line_ids").alias("pos", "sale_line_db_id"))
             .join(owned_ids, "sale_line_db_id", "left_semi"))
    anchors = pairs.groupBy("line_id").agg(F.min_by("sale_line_db_id", "pos").alias("anchor"))
    line_edges = (pairs.join(anchors, "line_id")
                  .where(F.col("anchor") != F.col("sale_line_db_id"))
                  .select((F.col("anchor") * 2 + 1).alias("src"), sale_node.alias("dst")))
    try:
        components = connected_components(owner_edges.unionByName(line_edges),
                                          projects.select(project_node.alias("node")))
    finally:
        tasks.unpersist()
    project_components = (components.where(F.col("node") % 2 == 0)
                          .select((F.col("node") / 2).cast("bigint").alias("project_db_id"),
                                  "component"))
    groups = project_components.groupBy("component").agg(
        F.min("project_db_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return project_components.join(groups, "component").select("project_db_id", "group_id",
                                                               "group_size")

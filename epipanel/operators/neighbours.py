"""Approximate nearest neighbour search using a spill tree (Liu, Moore, Gray and Yang, 2004).

Points are recursively partitioned around sampled pivots until every cell fits in a task. Each point
first searches its home cell, which gives an upper bound on the distance to its neighbours. It then
traverses the tree again to probe cells whose boundaries lie within a fraction of that distance. The
candidate count is not capped: a larger ``overlap`` probes more cells, and a very large one is exact.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.arrays import squared_distance
from epipanel.operators.joins import skew_aware_join
from epipanel.operators.kernels import find_nearest_members
from epipanel.operators.screening import with_pushdown_barrier
from epipanel.sources.scratch import stage

CELL_SIZE = 2_048
FAN_OUT = 32
OVERLAP = 0.5
QUERIES_PER_TASK = 4_096


def nearest_neighbours(
    points: DataFrame,
    key: Sequence[str],
    vector_col: str,
    k: int,
    overlap: float = OVERLAP,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each point, excluding the point itself.

    Each row has the point's ``key``, the ``neighbour``'s key and their exact ``distance``.

    A point probes a cell if the boundaries on the path to it lie within ``overlap`` times the distance
    to the ``k``-th neighbour in its home cell. Duplicate vectors are searched only once.
    ``points`` is read three times, so stage it if it is expensive to compute.
    """
    hashed_points = points.select(
        F.struct(*key).alias("point"),
        F.col(vector_col).alias("vector"),
        F.md5(F.col(vector_col).cast("string")).alias("shape"),
    )
    # Keeping k + 1 points per distinct vector is enough to give any point k neighbours besides itself.
    point_rank = F.row_number().over(Window.partitionBy("shape").orderBy("point"))
    representatives = hashed_points.withColumn("place", point_rank).filter(
        F.col("place") <= k + 1
    )
    distinct_vectors = representatives.groupBy("shape").agg(
        F.first("vector").alias("vector"), F.collect_list("point").alias("owners")
    )

    assignments, members, levels = _build_tree(distinct_vectors, k + 1, cell_size)
    candidates = stage(_search_cells(assignments, members, k + 1), "near-home")
    if levels:
        radii = candidates.groupBy("shape").agg(F.max("distance").alias("radius"))
        candidates = candidates.union(
            _search_cells(
                _find_probe_cells(assignments.join(radii, "shape"), levels, overlap),
                members,
                k + 1,
            )
        )
    nearest_df = (
        candidates.repartition("shape")
        .select("shape", F.explode("owners").alias("neighbour"), "distance")
        .groupBy("shape", "neighbour")
        .agg(F.min("distance").alias("distance"))
        .groupBy("shape")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("distance", "neighbour"))),
                1,
                k + 1,
            ).alias("nearest")
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != F.col("point")),
        1,
        k,
    )
    return skew_aware_join(
        hashed_points.drop("vector"), nearest_df, ["shape"], ["point"]
    ).select("point.*", F.inline(neighbours))


def _build_tree(
    vectors: DataFrame, min_pivots: int, cell_size: int
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return the vectors with their home ``cell``, each cell's members, and the split cells' pivots per level.

    Only rows in oversized cells continue to the next level. Each pivot is also replicated to its
    sibling cells, so every cell has enough members to answer a query.
    """
    df = vectors.withColumn("cell", F.lit(""))
    leaf_assignments = []
    sibling_pivots = []
    levels = []
    while True:
        df = stage(df, "cells")
        oversized_cells = stage(
            df.groupBy("cell")
            .count()
            .filter(F.col("count") > max(cell_size, min_pivots)),
            "crowded",
        )
        if levels:
            sibling_pivots.append(
                _get_sibling_pivots(levels[-1]).join(
                    oversized_cells, "cell", "left_anti"
                )
            )
        if oversized_cells.isEmpty():
            assignments = reduce(DataFrame.unionByName, [df, *leaf_assignments])
            return (
                assignments,
                reduce(
                    DataFrame.unionByName, sibling_pivots, assignments.drop("shape")
                ),
                levels,
            )
        sample_rank = F.row_number().over(
            Window.partitionBy("cell").orderBy(F.xxhash64("cell", "shape"))
        )
        pivot_candidates = df.withColumn("draw", sample_rank).filter(
            F.col("draw") <= max(FAN_OUT, min_pivots)
        )
        num_pivots = F.greatest(F.lit(min_pivots), 4 * F.col("count") / cell_size)
        selected_pivots = pivot_candidates.join(oversized_cells, "cell").filter(
            F.col("draw") <= num_pivots
        )
        pivots = selected_pivots.groupBy("cell").agg(
            F.collect_list(F.struct("vector", "owners")).alias("drawn")
        )
        levels.append(
            stage(
                pivots.select(
                    "cell", F.col("drawn.vector").alias("pivots"), "drawn.owners"
                ),
                "pivots",
            )
        )
        joined_df = skew_aware_join(
            df, levels[-1].drop("owners"), ["cell"], ["shape"], "left"
        )
        leaf_assignments.append(
            stage(joined_df.filter(F.isnull("pivots")).drop("pivots"), "homes")
        )
        df = _add_pivot_distances(joined_df.filter(F.isnotnull("pivots"))).select(
            *vectors.columns, _child_cell("nearest")
        )


def _get_sibling_pivots(pivots: DataFrame) -> DataFrame:
    children = pivots.withColumn(
        "child", F.explode(F.sequence(F.lit(0), F.size("pivots") - 1))
    )
    siblings = children.select(
        "*", F.posexplode("pivots").alias("sibling", "vector")
    ).filter("sibling != child")
    return siblings.select(
        _child_cell("child"), "vector", F.get("owners", "sibling").alias("owners")
    )


def _add_pivot_distances(rows: DataFrame) -> DataFrame:
    """Add the squared pivot distances (``to_pivots``), their minimum (``least``) and its index (``nearest``)."""
    pivot_distances = F.transform(
        "pivots", lambda pivot: squared_distance(F.col("vector"), pivot)
    )
    min_distance = F.array_min("to_pivots")
    nearest_index = (F.array_position("to_pivots", min_distance) - 1).cast("int")
    return with_pushdown_barrier(
        with_pushdown_barrier(rows, to_pivots=pivot_distances),
        least=min_distance,
        nearest=nearest_index,
    )


def _child_cell(index_col: str) -> Column:
    return F.concat_ws("/", "cell", index_col).alias("cell")


def _find_probe_cells(
    assignments: DataFrame, levels: Sequence[DataFrame], overlap: float
) -> DataFrame:
    """Return one row per vector and cell to probe, excluding the vector's home cell.

    Each vector starts with its squared search radius as a budget, and crossing a boundary costs the
    squared distance to it. Costs accumulate across levels, so replicas do not multiply at each level.
    """
    budget = ((overlap * F.col("radius")) ** 2).alias("reach")
    frontier = assignments.select(
        "shape", "vector", F.col("cell").alias("home"), F.lit("").alias("cell"), budget
    )
    leaf_probes = []

    def remaining_budget(pivot: Column, child_index: Column) -> Column:
        pivot_separation = squared_distance(pivot, F.get("pivots", "nearest"))
        cost = F.try_divide(
            (F.get("to_pivots", child_index) - F.col("least")) ** 2,
            4 * pivot_separation,
        )
        return F.col("reach") - F.coalesce(cost, F.lit(0.0))

    for pivots in levels:
        joined_df = skew_aware_join(
            frontier, pivots.drop("owners"), ["cell"], ["shape"], "left"
        )
        leaf_probes.append(
            joined_df.filter(F.isnull("pivots")).select(*frontier.columns)
        )
        child_budgets = F.posexplode(F.transform("pivots", remaining_budget)).alias(
            "child", "left"
        )
        reachable_children = (
            _add_pivot_distances(joined_df.filter(F.isnotnull("pivots")))
            .select("*", child_budgets)
            .filter(F.col("left") >= 0)
        )
        frontier = stage(
            reachable_children.select(
                "shape", "vector", "home", _child_cell("child"), "left"
            ).toDF(*frontier.columns),
            "ways",
        )
    return stage(
        reduce(DataFrame.union, leaf_probes, frontier).filter(
            F.col("cell") != F.col("home")
        ),
        "visits",
    )


def _search_cells(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Find each probe's ``k`` nearest members in its cell. Cells with many probes are replicated across tasks."""
    task_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / QUERIES_PER_TASK).alias("tasks")
    )
    joined_df = skew_aware_join(probes, task_counts, ["cell"], ["shape"])
    queries = joined_df.select(
        "cell", F.pmod(F.xxhash64("shape"), "tasks"), "shape", "vector"
    )
    task_index = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    replicated_members = members.join(task_counts, "cell").select(
        "cell", task_index, "owners", "vector"
    )
    queries = queries.toDF("cell", "task", "shape", "vector").groupBy("cell", "task")
    replicated_members = replicated_members.toDF(
        "cell", "task", "owners", "vector"
    ).groupBy("cell", "task")

    def search(query_table: pa.Table, member_table: pa.Table) -> pa.Table:
        return find_nearest_members(query_table, member_table, k)

    schema = (
        probes.select("shape")
        .schema.add(members.schema["owners"])
        .add("distance", "double")
    )
    return queries.cogroup(replicated_members).applyInArrow(search, schema)

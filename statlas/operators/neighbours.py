"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

1. Deduplicate points into sites (distinct coordinates), so duplicates add no search cost.
2. Starting from the whole space, recursively split each oversized cell with a small k-d tree.
3. Search each site's own cell for an upper bound on the radius that contains its nearest neighbours.
4. Search only the cells within that radius, then merge their candidates and keep the nearest.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from statlas.operators.joins import join_dimension
from statlas.operators.kdtree import KdTree, closest, depth_for_leaves
from statlas.sources.workspace import checkpoint, materialize

MAX_POINTS_PER_CELL = 20_000
# Each oversized cell's tree is built from a sample in a single task, then joined to every site in the cell.
SAMPLE_PER_TREE = 1024
TREE_DEPTH = 6


def _smallest_per_point(
    df: DataFrame, features: list[str], value_column: str, k: int, name: str
) -> DataFrame:
    """Collect the `k` smallest values for each distinct point into the array column `name`.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most `k` rows per point.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*features).orderBy(value_column)
    )
    smallest_df = df.withColumn("_standing", row_number).where(F.col("_standing") <= k)
    return smallest_df.groupBy(*features).agg(
        F.sort_array(F.collect_list(value_column)).alias(name)
    )


def _expand_to_child_cells(
    rows: DataFrame, features: list[str], trees_df: DataFrame
) -> DataFrame:
    """Expand each row to one row per child cell within its `radius`. Rows in cells with no tree are unchanged."""
    columns = rows.columns

    def assign_child_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            is_split = batch["cut"].notna()
            output_pdfs = [batch.loc[~is_split, columns]]
            for cell, cell_pdf in batch[is_split].groupby("cell"):
                tree = KdTree(cell_pdf["axis"].iloc[0], cell_pdf["cut"].iloc[0])
                index, leaves = tree.reach(
                    cell_pdf[features].to_numpy(float), cell_pdf["radius"].to_numpy()
                )
                output_pdfs.append(
                    cell_pdf[columns]
                    .iloc[index]
                    .assign(cell=[f"{cell}/{leaf}" for leaf in leaves])
                )
            yield pd.concat(output_pdfs)

    return join_dimension(rows, trees_df, ["cell"]).mapInPandas(
        assign_child_cells, rows.schema.toNullable()
    )


def partition_space(
    sites_df: DataFrame, features: list[str], sites_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each distinct site to a `cell` of at most `sites_per_cell` sites. Also return the trees per level."""

    def build_tree(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        depth = min(
            depth_for_leaves(2 * sample_pdf["count"].iloc[0] / sites_per_cell),
            TREE_DEPTH,
        )
        tree = KdTree.grow(sample_pdf[features].to_numpy(float), depth)
        return pd.DataFrame(
            {
                "cell": [sample_pdf["cell"].iloc[0]],
                "axis": [tree.axis],
                "cut": [tree.cut],
            }
        )

    # A negative radius matches only the child cell that contains the site.
    assigned_df = sites_df.withColumns({"cell": F.lit(""), "radius": F.lit(-1.0)})
    levels = []
    while not (
        oversized_df := materialize(
            assigned_df.groupBy("cell").count().where(F.col("count") > sites_per_cell)
        )
    ).isEmpty():
        is_sampled = F.pmod(F.xxhash64("cell", *features), "count") < SAMPLE_PER_TREE
        samples = (
            join_dimension(assigned_df, oversized_df, ["cell"], "inner")
            .where(is_sampled)
            .groupBy("cell")
        )
        levels.append(
            materialize(
                samples.applyInPandas(
                    build_tree, "cell string, axis array<bigint>, cut array<double>"
                )
            )
        )
        assigned_df = materialize(
            _expand_to_child_cells(assigned_df, features, levels[-1])
        )
    return assigned_df.drop("radius"), levels


def _group_by_cell(df: DataFrame, num_partitions: int) -> GroupedData:
    # Cells are small in bytes but expensive to search, so repartition explicitly to prevent AQE coalescing.
    return df.repartition(num_partitions, "cell").groupBy("cell")


def _find_candidate_cells(
    assigned_df: DataFrame,
    levels: list[DataFrame],
    features: list[str],
    num_partitions: int,
    k: int,
) -> DataFrame:
    """Return one row per site and `cell` within its search `radius`, which covers `k` sites of its `home` cell."""

    def add_search_radius(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_points = cell_pdf[features].to_numpy(float)
        distances, _ = closest(
            cell_points, cell_points, k, np.full(len(cell_points), np.inf)
        )
        return cell_pdf.assign(
            radius=distances[:, -1] * (1 + 1e-12), home=cell_pdf["cell"], cell=""
        )

    queries_df = _group_by_cell(assigned_df, num_partitions).applyInPandas(
        add_search_radius, f"{assigned_df.schema.toDDL()}, radius double, home string"
    )
    for trees_df in levels:
        queries_df = _expand_to_child_cells(queries_df, features, trees_df)
    return queries_df


def _search_candidate_cells(
    queries_df: DataFrame, features: list[str], num_partitions: int, k: int
) -> DataFrame:
    """For each query and cell, return the `ids` and `distance` of the `k` nearest sites within the query radius."""

    def search_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        sites_pdf = cell_pdf[cell_pdf["cell"] == cell_pdf["home"]].sort_values(
            "ids", key=lambda ids: ids.map(min)
        )
        query_points = cell_pdf[features].to_numpy(float)
        cell_points = sites_pdf[features].to_numpy(float)
        distances, neighbour_idx = closest(
            query_points, cell_points, k, cell_pdf["radius"].to_numpy()
        )
        query_idx, rank_idx = np.nonzero(np.isfinite(distances))
        ids = sites_pdf["ids"].to_numpy()[neighbour_idx[query_idx, rank_idx]]
        return (
            cell_pdf[features]
            .iloc[query_idx]
            .assign(ids=ids, distance=distances[query_idx, rank_idx])
        )

    site_ddl = queries_df.select(*features, "ids").schema.toDDL()
    return _group_by_cell(queries_df, num_partitions).applyInPandas(
        search_cell, f"{site_ddl}, distance double"
    )


def nearest_neighbours(
    points_df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    *,
    sites_per_cell: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Return each point's `k` nearest neighbours by Euclidean distance as (id, rank, neighbour, distance) rows.

    The point itself is excluded and ties are broken by id. Ids must be unique and features must be finite
    doubles. `points_df` is scanned twice.
    """
    features = list(features)
    # Keep `k + 1` candidates throughout, because one of them may be the point itself.
    num_candidates = k + 1
    features_df = points_df.select(F.col(id_column).alias("id"), *features)
    sites_df = checkpoint(
        _smallest_per_point(features_df, features, "id", num_candidates, "ids")
    )
    num_partitions = math.ceil(2 * sites_df.count() / sites_per_cell) + 1
    queries_df = _find_candidate_cells(
        *partition_space(sites_df, features, sites_per_cell),
        features,
        num_partitions,
        num_candidates,
    )
    candidates_df = (
        _search_candidate_cells(queries_df, features, num_partitions, num_candidates)
        .withColumn("neighbour", F.explode("ids"))
        .select(*features, F.struct("distance", "neighbour").alias("find"))
    )
    neighbours = F.slice(
        F.filter("finds", lambda candidate: candidate["neighbour"] != F.col("id")), 1, k
    )
    return (
        join_dimension(
            features_df,
            _smallest_per_point(
                candidates_df, features, "find", num_candidates, "finds"
            ),
            features,
            "inner",
        )
        .select("id", F.posexplode(neighbours).alias("index", "find"))
        .select(
            F.col("id").alias(id_column),
            (F.col("index") + 1).alias("rank"),
            "find.neighbour",
            "find.distance",
        )
    )

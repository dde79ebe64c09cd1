"""Isolation forest over numeric columns: how soon random splits set a row apart from the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_depth(n: int) -> float:
    """Mean depth at which a random binary tree over ``n`` rows sets one apart."""
    return 2 * float((1 / np.arange(1, n)).sum()) - 2 * (n - 1) / n if n > 1 else 0.0


@dataclass
class SplitTree:
    """Random splits of a few rows. Node ``i`` goes on at ``2i + 1`` (up to ``at``) or ``2i + 2``; leaves have no column."""

    column: np.ndarray
    at: np.ndarray
    depth: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, deepest: int, rng: np.random.Generator) -> SplitTree:
        nodes = 2 ** (deepest + 1) - 1
        tree = cls(np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes))
        groups = {0: rows}
        for node in range(nodes):
            group = groups.pop(node, None)
            if group is None:
                continue
            level = (node + 1).bit_length() - 1
            low, high = group.min(0), group.max(0)
            varied = np.flatnonzero(low < high)
            if level == deepest or not len(varied):
                tree.depth[node] = level + usual_depth(len(group))
                continue
            column = tree.column[node] = rng.choice(varied)
            tree.at[node] = rng.uniform(low[column], high[column])
            left = group[:, column] <= tree.at[node]
            groups[2 * node + 1], groups[2 * node + 2] = group[left], group[~left]
        return tree

    def depths(self, rows: np.ndarray) -> np.ndarray:
        node, inner = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(inner := inner[self.column[node[inner]] >= 0]):
            here = node[inner]
            node[inner] = 2 * here + 1 + (rows[inner, self.column[here]] > self.at[here])
        return self.depth[node]


def unusual_scores(df: DataFrame, cols: Sequence[str], name: str = "unusual_score", trees: int = 256, rows_per_tree: int = 256,
                   deepest: int = 8, seed: int = 1) -> DataFrame:
    """Add ``name``: near 1 for rows that random splits of ``cols`` soon set apart, below 0.5 for usual ones.

    Each tree draws ``rows_per_tree`` rows without replacement, from a random
    sample of ``trees * rows_per_tree`` rows, which is all that reaches the
    driver. Rows with a null or NaN in ``cols`` are never drawn and score null.
    """
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in cols]
    whole = df.select(*(v.alias(c) for v, c in zip(values, cols, strict=True))).dropna()
    wanted = trees * rows_per_tree
    # A fifth more than wanted, so that a random share holds enough.
    share = min(1.0, 1.2 * wanted / max(1, whole.count()))
    pool = np.column_stack([c.to_numpy() for c in whole.sample(share, seed).limit(2 * wanted).toArrow().columns])
    if not len(pool):
        return df.withColumn(name, F.lit(None).cast("double"))
    rng, drawn = np.random.default_rng(seed), min(rows_per_tree, len(pool))
    forest = [SplitTree.grow(pool[rng.choice(len(pool), drawn, replace=False)], deepest, rng) for _ in range(trees)]
    usual = usual_depth(drawn)

    def score(*columns: pd.Series) -> pd.Series:
        rows = np.column_stack([c.to_numpy(float) for c in columns])
        known = ~np.isnan(rows).any(1)
        total = sum(tree.depths(rows[known]) for tree in forest)
        # A single drawn row sets nothing apart.
        found = pd.Series(np.nan, index=columns[0].index)
        found[known] = 2.0 ** (-total / trees / usual) if usual else 0.5
        return found

    scored = F.pandas_udf(score, "double")(*values)
    return df.withColumn(name, F.nanvl(scored, F.lit(None).cast("double")))

"""The symbols whose daily returns move most closely together.

Every symbol is compared with every other one, so symbols are dealt into blocks
and each pair of blocks is one matrix product in one task. Only the best
partners of each symbol leave a task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SYMBOLS = 512  # on average; a task holds the returns of two blocks
_DATES_AT_ONCE = 1024
# Below this share of the sum of squares, a variance is mostly rounding error.
_UNSURE = 1e-6


def _dense(rows: np.ndarray, dates: np.ndarray, values: np.ndarray, height: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """A symbol-by-date matrix of the returns from the date ``start`` on, and one that marks those present."""
    here = slice(*np.searchsorted(dates, (start, start + _DATES_AT_ONCE)))
    cells = rows[here], dates[here] - start
    returns, present = np.zeros((2, height, _DATES_AT_ONCE))
    returns[cells], present[cells] = values[here], 1
    return returns, present


def _in_date_order(block: pd.DataFrame, first: int) -> tuple[np.ndarray, ...]:
    """Symbol number, date number and return of all returns. Returns are shifted by their symbol's median, which keeps sums exact."""
    dates = np.concatenate(block["dates"].to_list()) - first
    values = np.concatenate([r - np.median(r) for r in block["returns"]])
    order = np.argsort(dates, kind="stable")
    return np.repeat(np.arange(len(block)), block["dates"].str.len())[order], dates[order], values[order]


def _exact(a: pd.Series, b: pd.Series) -> float:
    """The correlation of two symbols from their common dates alone; NaN if either side is constant there."""
    _, i, j = np.intersect1d(a["dates"], b["dates"], assume_unique=True, return_indices=True)
    x, y = a["returns"][i], b["returns"][j]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


def _correlations(left: pd.DataFrame, right: pd.DataFrame, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common dates and correlation of each symbol of ``left`` with each of ``right``; NaN where they are no partners."""
    ends = [(d[0], d[-1]) for block in (left, right) for d in block["dates"]]
    first, last = min(e[0] for e in ends), max(e[1] for e in ends)
    a, b = _in_date_order(left, first), _in_date_order(right, first)
    n, x, y, xx, yy, xy = sums = np.zeros((6, len(left), len(right)))
    for start in range(0, last - first + 1, _DATES_AT_ONCE):
        (u, in_u), (v, in_v) = _dense(*a, len(left), start), _dense(*b, len(right), start)
        for total, (p, q) in zip(sums, ((in_u, in_v), (u, in_v), (in_u, v), (u * u, in_v), (in_u, v * v), (u, v))):
            total += p @ q.T
    var_x, var_y = n * xx - x * x, n * yy - y * y
    enough = (n >= min_days) & (xx > 0) & (yy > 0)
    unsure = enough & ((var_x <= _UNSURE * n * xx) | (var_y <= _UNSURE * n * yy))
    found = np.full(n.shape, np.nan)
    sure = enough & ~unsure
    found[sure] = (n * xy - x * y)[sure] / np.sqrt(var_x[sure] * var_y[sure])
    for i, j in np.argwhere(unsure):
        found[i, j] = _exact(left.iloc[i], right.iloc[j])
    return n.astype("int64"), np.clip(found, -1, 1)


def _best(symbols: np.ndarray, peers: np.ndarray, days: np.ndarray, found: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best partners of each symbol. ``peers`` are in code point order, which settles ties."""
    rank = np.where(np.isnan(found), -np.inf, np.round(found, 6) + 0.0)
    best = np.argsort(-rank, axis=1, kind="stable")[:, :k]
    i, j = np.repeat(np.arange(len(symbols)), best.shape[1]), best.ravel()
    kept = rank[i, j] > -np.inf
    i, j = i[kept], j[kept]
    return pd.DataFrame({"symbol": symbols[i], "peer": peers[j], "days": days[i, j], "correlation": found[i, j], "rank": rank[i, j]})


def _compare(key: tuple[int, int], rows: pd.DataFrame, k: int, min_days: int) -> pd.DataFrame:
    rows = rows.sort_values("symbol")
    left, right = (rows[rows["block"] == block] for block in key)
    if left.empty or right.empty:
        return pd.DataFrame({"symbol": [], "peer": [], "days": [], "correlation": [], "rank": []})
    days, found = _correlations(left, right, min_days)
    a, b = left["symbol"].to_numpy(), right["symbol"].to_numpy()
    if key[0] == key[1]:
        # One value for both directions, and no symbol beside itself.
        upper = np.triu(np.ones(found.shape, dtype=bool), 1)
        found = np.where(upper, found, found.T)
        np.fill_diagonal(found, np.nan)
        return _best(a, b, days, found, k)
    return pd.concat([_best(a, b, days, found, k), _best(b, a, days.T, found.T, k)])


def correlated_symbols(history: DataFrame, k: int = 5, min_days: int = 20) -> DataFrame:
    """For each symbol the ``k`` others whose daily returns correlate most with its own.

    Bars without a price above 0 are left out. A return belongs to the later of
    its two bars. Two symbols are partners if at least ``min_days`` dates have a
    return of both and both vary on these dates; the correlation is over exactly
    these dates. Correlations equal to 6 decimals are ordered by the peer's name.
    """
    if k < 1 or min_days < 2:
        raise ValueError("k must be at least 1 and min_days at least 2")
    by_date = Window.partitionBy("symbol").orderBy("bar_date")
    returns = history.where((F.col("close") > 0) & F.col("symbol").isNotNull()).select(
        "symbol", F.unix_date("bar_date").alias("date"), (F.col("close") / F.lag("close").over(by_date) - 1).alias("return")) \
        .where(F.col("return").isNotNull())
    blocks = -(-history.select("symbol").distinct().count() // BLOCK_SYMBOLS) or 1
    # One row for each symbol, as long as its history has dates. A symbol that never varies has no partners.
    series = returns.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", "return"))).alias("bars"), F.min("return").alias("low"), F.max("return").alias("high")) \
        .where((F.size("bars") >= min_days) & (F.col("low") != F.col("high"))) \
        .select("symbol", F.col("bars.date").alias("dates"), F.col("bars.return").alias("returns"),
                F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = series.withColumn("other", other).select(
        "*", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def compare(key, rows):
        return _compare(key, rows, k, min_days)

    best = pairs.groupBy("a", "b").applyInPandas(compare, "symbol string, peer string, days long, correlation double, rank double")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("rank"), "peer"))
    return best.withColumn("position", place).where(F.col("position") <= k).select("symbol", "peer", "position", "days", "correlation")

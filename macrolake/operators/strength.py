"""How much each currency rose or fell, told apart from the currencies it is traded against."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least-squares strengths of the currencies of each time; times with the same pairs are solved together."""
    for batch in batches:
        for pairs, times in batch.groupby("pairs"):
            legs = [(pair[:3], pair[3:6]) for pair in pairs.split(",")]
            currencies = sorted({leg for both in legs for leg in both})
            design = np.array([[(c == base) - (c == quote) for c in currencies] for base, quote in legs], float)
            # Of all solutions the pseudo-inverse gives the shortest, which adds up to 0 in every linked group.
            strengths = np.stack(times["moves"].to_list()) @ np.linalg.pinv(design, rcond=1e-10).T
            yield pd.DataFrame({
                "timestamp": np.repeat(times["timestamp"].to_numpy(), len(currencies)),
                "currency": currencies * len(times),
                "pairs": np.tile(np.abs(design).sum(0).astype(np.int64), len(times)),
                "strength": strengths.ravel()})


def currency_strength(candles: DataFrame) -> DataFrame:
    """Split the moves of all pairs at each time into one move per currency.

    A pair's move is the mean log return of its candles. Strengths are the
    numbers whose differences, base less quote, come closest to those moves
    and which add up to 0 among currencies linked by pairs. A time has one
    move for each traded pair, so its list stays short however many feeds there
    are.
    """
    base, quote = F.substring("pair", 1, 3), F.substring("pair", 4, 3)
    moves = (candles.filter(F.col("timestamp").isNotNull() & (F.col("open") > 0) & (F.col("close") > 0) & (base != quote))
             .groupBy("timestamp", "pair").agg(F.avg(F.ln(F.col("close") / F.col("open"))).alias("move")))
    times = moves.groupBy("timestamp").agg(F.sort_array(F.collect_list(F.struct("pair", "move"))).alias("found"))
    return (times.select("timestamp", F.array_join("found.pair", ",").alias("pairs"), F.col("found.move").alias("moves"))
            .mapInPandas(_solve, "timestamp timestamp_ntz, currency string, pairs long, strength double"))

"""Absorbing Markov chain over funnel stage orders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stagewise.config import DISQUALIFIED_STAGE_ORDER, HIRED_STAGE_ORDER


def hire_absorption(spark: SparkSession, moves: DataFrame, states: DataFrame) -> DataFrame:
    """p_hired per state from move counts ``(s, t, n)``.

    States are the funnel's stage orders, a fixed set of at most ten values, so
    the aggregated matrix is tiny whatever the data size. Hired absorbs with 1,
    disqualified with 0; other states solve x = P x restricted to states that
    can reach hired (the least non-negative solution), the rest get 0.
    """
    counts = {(int(r["s"]), int(r["t"])): int(r["n"]) for r in moves.collect()}
    occurring = sorted(int(r["s"]) for r in states.collect())
    nodes = sorted(set(occurring) | {s for s, _ in counts} | {t for _, t in counts})
    idx = {s: i for i, s in enumerate(nodes)}
    out_moves = {s: sum(n for (a, _), n in counts.items() if a == s) for s in nodes}
    absorbing = {HIRED_STAGE_ORDER, DISQUALIFIED_STAGE_ORDER}
    succ = {s: {t for (a, t) in counts if a == s} for s in nodes}
    # states that can reach the hired state along observed moves
    reach = {HIRED_STAGE_ORDER} & set(nodes)
    changed = True
    while changed:
        changed = False
        for s in nodes:
            if s not in reach and s not in absorbing and succ[s] & reach:
                reach.add(s)
                changed = True
    transient = [s for s in nodes if s in reach and s not in absorbing]
    p = {s: 0.0 for s in nodes}
    if HIRED_STAGE_ORDER in idx:
        p[HIRED_STAGE_ORDER] = 1.0
    if transient:
        ti = {s: i for i, s in enumerate(transient)}
        a = np.eye(len(transient))
        b = np.zeros(len(transient))
        for (s, t), n in counts.items():
            if s not in ti:
                continue
            prob = n / out_moves[s]
            if t in ti:
                a[ti[s], ti[t]] -= prob
            elif t == HIRED_STAGE_ORDER:
                b[ti[s]] += prob
        x = np.linalg.solve(a, b)
        for s, i in ti.items():
            p[s] = float(min(max(x[i], 0.0), 1.0))
    rows = [(s, out_moves.get(s, 0), p[s]) for s in occurring]
    schema = T.StructType([T.StructField("stage_order", T.LongType()),
                           T.StructField("moves_out", T.LongType()),
                           T.StructField("p_hired", T.DoubleType())])
    return spark.createDataFrame(rows, schema)

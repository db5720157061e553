"""Hard negatives against a plain search of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from stagewise.llm.negatives import hard_negatives, labelled_vectors


def plain(rows, k):
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for own, label, query in rows:
        if own % 10:
            continue
        ranked = sorted((-score(query, v), i, la) for i, la, v in rows if i != own)
        for s, positive, _ in [r for r in ranked if r[2] == label][:k]:
            fits = [(-n, i) for n, i, la in ranked if la != label and 80 * -s <= 100 * -n <= 100 * -s][:k]
            out += [(own, positive, rank, i, -s, n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize(("shard_rows", "scale"), [(5000, 1), (40, 1), (40, 1 << 27)])
def test_equals_a_search_of_all_pairs(spark, shard_rows, scale):
    draw = random.Random(7)
    rows = [(i, draw.randrange(3), [draw.randrange(-2, 5) * scale for _ in range(4)]) for i in range(300)]
    rows += [(400, 0, [scale] * 3), (410, 9, [0] * 4), (420, 1, []), *[(500 + i, 1, [scale] * 4) for i in range(100)]]
    odd = [(401, None, [1.0]), (402, 1, None), (403, 1, [None, 1.0]), (404, 1, [float("inf")] * 4), (None, 1, [1.0] * 4), (500, 1, [float(scale)] * 4)]
    frame = spark.createDataFrame([*[(i, la, [float(x) for x in v], 1) for i, la, v in rows], *[(*r, 1) for r in odd]],
                                  "vec_id bigint, label int, embedding array<double>, shard int")
    found = hard_negatives(labelled_vectors(frame, 1), F.col("vec_id") % 10 == 0, 3, 3, shard_rows=shard_rows)
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score)
                  for r in found.collect()) == plain(rows, 3)


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives(labelled_vectors(none), F.col("vec_id") > 0).count() == 0

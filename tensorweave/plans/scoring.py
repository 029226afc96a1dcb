"""Scoring jobs: factorization machines (dense and sparse)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.operators.params import load_model
from tensorweave.operators.scoring import fm_model_table, fm_score_dense, fm_score_sparse
from tensorweave.session import new_work_dir, read_table
from tensorweave.sinks.attempts import write_output

FM_MODEL = "fm-a"
FM_FACTORS = 4


def dense_fm_weights(d: int = 64, k: int = FM_FACTORS) -> tuple[float, np.ndarray, np.ndarray]:
    """Fixed FM weights for dense scoring: b = 0.1, w_i = (i % 7 - 3) / 10 and
    V_if = ((3i + 5f) % 11 - 5) / 10."""
    i = np.arange(d)
    w = (i % 7 - 3) / 10.0
    v = np.array([[((3 * a + 5 * f) % 11 - 5) / 10.0 for f in range(k)] for a in range(d)])
    return 0.1, w, v


def fm_score_dense_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """FM score of every embedding vector with the fixed weights."""
    emb = read_table(spark, data_dir, "embeddings")
    b, w, v = dense_fm_weights(64, FM_FACTORS)
    return fm_score_dense(emb.select("vec_id", "embedding"), "embedding", b, w, v).select("vec_id", "score")


def fm_scoring_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every sparse vector of ``fm_entries`` with model ``fm-a`` and write the scores."""
    model = load_model(read_table(spark, data_dir, "model_params"), FM_MODEL)
    bias = float(model[(0, "bias")][0])
    w = model[(0, "linear")]
    v = model[(0, "factor")].reshape(len(w), FM_FACTORS)
    entries = read_table(spark, data_dir, "fm_entries")
    scores = fm_score_sparse(entries, fm_model_table(spark, w, v), bias, FM_FACTORS)
    out_path = out_path or new_work_dir(spark, "fm-scores")
    return write_output(scores, out_path).select("row_id", "score", "unknown_entries")


FM_SCORE_DENSE_SQL = """
WITH e AS (SELECT vec_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) - 1 AS i FROM embeddings),
p AS (SELECT a.vec_id, a.i, b.i AS j, a.x * b.x AS xx FROM e a JOIN e b ON a.vec_id = b.vec_id AND a.i < b.i),
v AS (SELECT i, f, ((3 * i + 5 * f) % 11 - 5) / 10.0 AS v FROM range(0, 64) r(i), range(0, 4) s(f)),
vv AS (SELECT a.i, b.i AS j, sum(a.v * b.v) AS dot FROM v a JOIN v b ON a.f = b.f GROUP BY ALL),
lin AS (SELECT vec_id, sum(((i % 7) - 3) / 10.0 * x) AS l FROM e GROUP BY vec_id),
pair AS (SELECT p.vec_id, sum(vv.dot * p.xx) AS s FROM p JOIN vv ON vv.i = p.i AND vv.j = p.j GROUP BY p.vec_id)
SELECT m.vec_id, CASE WHEN len(m.embedding) = 64 AND list_count(m.embedding) = 64
                      THEN 0.1 + lin.l + coalesce(pair.s, 0.0) END AS score
FROM embeddings m LEFT JOIN lin USING (vec_id) LEFT JOIN pair USING (vec_id)
"""

FM_SCORING_JOB_SQL = """
WITH m AS (SELECT name, idx, value FROM model_params WHERE model_id = 'fm-a'),
b AS (SELECT value AS b FROM m WHERE name = 'bias'),
w AS (SELECT idx AS feature_idx, value AS w FROM m WHERE name = 'linear'),
v AS (SELECT idx // 4 AS feature_idx, idx % 4 AS f, value AS v FROM m WHERE name = 'factor'),
x AS (SELECT row_id, feature_idx, coalesce(sum(x), 0.0) AS x, count(*) AS n FROM fm_entries GROUP BY ALL),
lin AS (SELECT x.row_id, sum(coalesce(w.w * x.x, 0.0)) AS l,
               sum(CASE WHEN w.w IS NULL THEN x.n ELSE 0 END) AS unknown
        FROM x LEFT JOIN w USING (feature_idx) GROUP BY x.row_id),
fx AS (SELECT x.row_id, v.f, sum(v.v * x.x) AS s, sum(v.v * v.v * x.x * x.x) AS q
       FROM x JOIN v USING (feature_idx) GROUP BY ALL),
pair AS (SELECT row_id, 0.5 * sum(s * s - q) AS p FROM fx GROUP BY row_id)
SELECT lin.row_id, (SELECT b FROM b) + lin.l + coalesce(pair.p, 0.0) AS score, unknown::BIGINT AS unknown_entries
FROM lin LEFT JOIN pair USING (row_id)
"""

"""Categorical feature jobs over the ``token_rows`` table.

Each job takes a Spark session and the folder holding the input tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the tables (registered as views under their own names) and serve as
an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.operators import categorical as cat
from tensorweave.session import new_work_dir, read_table
from tensorweave.sinks.vocab_store import merge_new_rows

# A fixed category list for category_lookup: six category words, ids 1..6 in
# this order. Anything else, including case variants and 'None', maps to 0.
DEFAULT_CATEGORIES = ["pinnorenve", "vaskavas", "vehalpintu", "gumzenostpin", "halhalru", "gumloip"]
EMBEDDING_DIM = 4
EMBEDDING_SEED = 42


def vocab_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary learned from every token list of ``token_rows``."""
    return cat.vocab_fit(read_table(spark, data_dir, "token_rows"))


def token_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists of ``token_rows`` as id lists under the learned vocabulary."""
    rows = read_table(spark, data_dir, "token_rows")
    return cat.token_lookup(rows, cat.vocab_fit(rows))


def category_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ids of ``token_rows`` under the fixed category list."""
    return cat.category_lookup(read_table(spark, data_dir, "token_rows"), DEFAULT_CATEGORIES)


def embedding_init_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random 4-value embeddings for every id of the learned vocabulary."""
    vocab = cat.vocab_fit(read_table(spark, data_dir, "token_rows"))
    return cat.embedding_init(vocab, EMBEDDING_DIM, EMBEDDING_SEED)


def _ids_and_table(spark: SparkSession, data_dir: str):
    rows = read_table(spark, data_dir, "token_rows")
    vocab = cat.vocab_fit(rows)
    return cat.token_ids(rows, vocab), cat.embedding_init(vocab, EMBEDDING_DIM, EMBEDDING_SEED)


def token_embedding_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every list with its embedding vector, by list position."""
    ids, table = _ids_and_table(spark, data_dir)
    return cat.token_embedding_lookup(ids, table)


def category_embedding_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """FM pair-interaction score of each row's token embeddings; empty and null lists score 0."""
    ids, table = _ids_and_table(spark, data_dir)
    without = read_table(spark, data_dir, "token_rows").where(F.col("tokens").isNull() | (F.size("tokens") == 0))
    return cat.fm_pairwise_score(ids, table, EMBEDDING_DIM).unionByName(without.select("sample_id", F.lit(0.0).alias("score")))


def token_frequency_top_table(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 most frequent tokens."""
    return cat.top_tokens(read_table(spark, data_dir, "token_rows"), k)


def token_distinct_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per category."""
    return cat.distinct_tokens_approx(read_table(spark, data_dir, "token_rows"))


def token_heavy_hitters_table(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tokens holding more than 1% of all tokens."""
    return cat.heavy_hitters(read_table(spark, data_dir, "token_rows"), share)


def vocab_refresh_merge_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge all of ``token_rows`` into a vocabulary store, twice.

    The second merge of the same rows is refused by the ledger, so the result
    equals one merge: the vocabulary of every row.
    """
    store = store or new_work_dir(spark, "vocab-store")
    rows = read_table(spark, data_dir, "token_rows")
    merge_new_rows(spark, store, rows)
    return merge_new_rows(spark, store, rows)


_COUNTS_SQL = """
    SELECT token, count(*) AS freq
    FROM (SELECT unnest(tokens) AS token FROM token_rows)
    WHERE token IS NOT NULL
    GROUP BY token
"""

VOCAB_FIT_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT 0::BIGINT AS token_id, '[UNK]' AS token, NULL::BIGINT AS freq
UNION ALL
SELECT row_number() OVER (ORDER BY freq DESC, token DESC)::BIGINT, token, freq FROM c
"""

TOKEN_LOOKUP_SQL = f"""
WITH v AS ({VOCAB_FIT_SQL}),
e AS (SELECT sample_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
      FROM token_rows WHERE len(tokens) > 0),
l AS (SELECT e.sample_id, list(coalesce(v.token_id, 0) ORDER BY e.pos) AS ids
      FROM e LEFT JOIN v ON v.token = e.token AND v.token_id > 0
      GROUP BY e.sample_id)
SELECT t.sample_id,
       CASE WHEN t.tokens IS NULL THEN NULL
            WHEN len(t.tokens) = 0 THEN []::BIGINT[]
            ELSE l.ids END AS ids
FROM token_rows t LEFT JOIN l USING (sample_id)
"""

CATEGORY_LOOKUP_SQL = """
SELECT sample_id,
       coalesce(CASE category
                  WHEN 'pinnorenve' THEN 1 WHEN 'vaskavas' THEN 2 WHEN 'vehalpintu' THEN 3
                  WHEN 'gumzenostpin' THEN 4 WHEN 'halhalru' THEN 5 WHEN 'gumloip' THEN 6
                END, 0)::BIGINT AS category_id
FROM token_rows
"""

EMBEDDING_INIT_SQL = f"""
WITH v AS ({VOCAB_FIT_SQL})
SELECT token_id,
       list_transform(range(0, 4), lambda i:
         (((('0x' || substr(md5('42:embedding:' || token_id || ':' || i), 1, 8))::BIGINT) + 0.5)
           / 4294967296.0) * 0.1 - 0.05) AS vector
FROM v
"""

TOKEN_FREQUENCY_TOP_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT row_number() OVER (ORDER BY freq DESC, token DESC)::INTEGER AS rank, token, freq
FROM c ORDER BY freq DESC, token DESC LIMIT 100
"""

# Every token of every non-empty list with its id (0 when unknown or null)
# and that id's embedding, by 0-based list position.
TOKEN_EMBEDDING_LOOKUP_SQL = f"""
WITH v AS ({VOCAB_FIT_SQL}),
emb AS ({EMBEDDING_INIT_SQL}),
e AS (SELECT sample_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos
      FROM token_rows WHERE len(tokens) > 0)
SELECT e.sample_id, e.pos::INTEGER AS pos, coalesce(v.token_id, 0)::BIGINT AS token_id, emb.vector
FROM e LEFT JOIN v ON v.token = e.token AND v.token_id > 0
JOIN emb ON emb.token_id = coalesce(v.token_id, 0)
"""

CATEGORY_EMBEDDING_SCORE_SQL = f"""
WITH v AS ({VOCAB_FIT_SQL}),
emb AS ({EMBEDDING_INIT_SQL}),
e AS (SELECT sample_id, unnest(tokens) AS token FROM token_rows WHERE len(tokens) > 0),
ids AS (SELECT e.sample_id, coalesce(v.token_id, 0) AS token_id
        FROM e LEFT JOIN v ON v.token = e.token AND v.token_id > 0),
x AS (SELECT sample_id, token_id, count(*)::DOUBLE AS x FROM ids GROUP BY ALL),
f AS (SELECT x.sample_id, g.f,
             sum(emb.vector[g.f + 1] * x.x) AS s, sum(pow(emb.vector[g.f + 1] * x.x, 2)) AS q
      FROM x JOIN emb USING (token_id) CROSS JOIN (SELECT range AS f FROM range(0, 4)) g
      GROUP BY ALL),
s AS (SELECT sample_id, 0.5 * sum(s * s - q) AS score FROM f GROUP BY sample_id)
SELECT t.sample_id, coalesce(s.score, 0.0) AS score FROM token_rows t LEFT JOIN s USING (sample_id)
"""

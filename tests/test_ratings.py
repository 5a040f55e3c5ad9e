import pytest

from orrery.plans import ratings as R
from orrery.plans import ratings_sql as S
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("ratings_ingest", R.ratings_ingest, S.RATINGS_INGEST),
    ("catalog_ingest", R.catalog_ingest, S.CATALOG_INGEST),
    ("rating_profile", R.rating_profile, S.RATING_PROFILE),
    ("rating_stats", R.rating_stats, S.RATING_STATS),
    ("item_rating_stats", R.item_rating_stats, S.ITEM_RATING_STATS),
    ("most_rated_items", R.most_rated_items, S.MOST_RATED_ITEMS),
    ("rating_dense_index", R.rating_dense_index, S.RATING_DENSE_INDEX),
    ("rating_split", R.rating_split, S.RATING_SPLIT),
    ("rating_kfold", R.rating_kfold, S.RATING_KFOLD),
    ("rating_holdout_per_user", R.rating_holdout_per_user, S.RATING_HOLDOUT_PER_USER),
    ("rating_matrix_shape", R.rating_matrix_shape, S.RATING_MATRIX_SHAPE),
    ("rating_sparse_rows", R.rating_sparse_rows, S.RATING_SPARSE_ROWS),
    ("rating_blocks", R.rating_blocks, S.RATING_BLOCKS),
    ("item_cooccurrence_gram", R.item_cooccurrence_gram, S.ITEM_COOCCURRENCE_GRAM),
    ("user_rating_stats", R.user_rating_stats, S.USER_RATING_STATS),
    ("user_genre_profile", R.user_genre_profile, S.USER_GENRE_PROFILE),
    ("rating_transpose", R.rating_transpose, S.RATING_TRANSPOSE),
    ("current_ratings_upsert", R.current_ratings_upsert, S.CURRENT_RATINGS_UPSERT),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_rating_jobs_match_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_rating_jobs_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_dense_index_uses_buckets(spark):
    from orrery.operators.indexing import dense_index
    df = spark.range(0, 5000).selectExpr("id * 7 + 3 AS k")
    out = dense_index(df, "k", rows_per_bucket=300).orderBy("k").toPandas()
    assert list(out["idx"]) == list(range(5000))


def test_global_row_number_is_total_order(spark):
    from pyspark.sql import functions as F
    from orrery.operators.indexing import global_row_number
    df = spark.range(0, 3000).selectExpr("id % 3 AS a", "id AS b")
    out = global_row_number(df, [F.col("a"), F.col("b")], "i", rows_per_bucket=250).toPandas()
    out = out.sort_values(["a", "b"]).reset_index(drop=True)
    assert list(out["i"]) == list(range(3000))


def test_top_k_per_group_hot_group(spark):
    from pyspark.sql import functions as F
    from orrery.operators.indexing import top_k_per_group
    # one group holds most rows
    df = spark.range(0, 4000).selectExpr("CASE WHEN id % 10 = 0 THEN id ELSE 1 END AS g", "id AS v")
    out = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).where("g = 1").orderBy("rank").toPandas()
    assert list(out["v"]) == [3999, 3998, 3997]
    assert list(out["rank"]) == [1, 2, 3]

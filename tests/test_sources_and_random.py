import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.operators import linalg as la
from orrery.operators.random_tables import random_normal, random_poisson, random_vectors
from orrery.sources import readers, writers


def test_delimited_keeps_leading_fields(spark):
    root = tempfile.mkdtemp(prefix="orrery-rt-")
    path = os.path.join(root, "u.data")
    with open(path, "w") as fh:   # made-up rating lines for the test, one with a bad number
        fh.write("1\t10\t4\t881250949\n2\t20\tx\t881250950\n3\t30\t5\t881250951\n")
    schema = T.StructType([T.StructField("user", T.IntegerType()), T.StructField("item", T.IntegerType()),
                           T.StructField("rating", T.DoubleType())])
    rows = sorted(tuple(r) for r in readers.read_delimited(spark, path, "\t", schema).collect())
    assert rows == [(1, 10, 4.0), (2, 20, None), (3, 30, 5.0)]


def test_csv_round_trip(spark, sf001):
    from orrery.sources.tables import read_table
    cust = read_table(spark, sf001, "customer").select("c_custkey", "c_name", "c_acctbal")
    root = tempfile.mkdtemp(prefix="orrery-rt-")
    writers.write_csv(cust, os.path.join(root, "c"))
    back = readers.read_csv(spark, os.path.join(root, "c"), infer_schema=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cust.collect())


def test_libsvm_round_trip(spark, sf001):
    from orrery.plans.svm import load_rows
    rows, d = load_rows(spark, sf001)
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(F.filter(F.transform(
        F.sequence(F.lit(1), F.lit(d)), lambda j: F.when(F.get(F.col("features"), j - 1) != 0,
                                                         F.concat(j.cast("string"), F.lit(":"),
                                                                  F.get(F.col("features"), j - 1).cast("string")))),
        lambda x: x.isNotNull()), " "))
    root = tempfile.mkdtemp(prefix="orrery-rt-")
    writers.write_text_lines(rows.orderBy("line_no"), line, os.path.join(root, "svm"))
    back = readers.read_libsvm(spark, os.path.join(root, "svm"), d)
    from pyspark.ml.functions import vector_to_array
    got = sorted((r[0], tuple(r[1])) for r in back.select("label", vector_to_array("features")).collect())
    want = sorted((r["label"], tuple(r["features"])) for r in rows.collect())
    assert got == want


def test_read_files_and_vector_lines(spark):
    root = tempfile.mkdtemp(prefix="orrery-rt-")
    for name, body in [("a.txt", b"hello"), ("b.txt", b"")]:   # made-up files for the test
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    files = {r["path"]: r["length"] for r in readers.read_files(spark, os.path.join(root, "*.txt")).collect()}
    assert files == {os.path.join(root, "a.txt"): 5}
    with open(os.path.join(root, "m.csv"), "w") as fh:
        fh.write("7,1.5,2\n3,0,-1\n\n")
    rows = sorted((r["id"], tuple(r["vec"])) for r in readers.read_vector_lines(spark, os.path.join(root, "m.csv")).collect())
    assert rows == [(3, (0.0, -1.0)), (7, (1.5, 2.0))]


def test_jdbc_round_trip(spark, sf001):
    from orrery.sources.tables import read_table
    nation = read_table(spark, sf001, "nation")
    url = "jdbc:derby:memory:orrery_rt;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    writers.write_jdbc(nation, url, "NATION_RT", props)
    back = spark.read.jdbc(url, "NATION_RT", properties=props)
    assert back.count() == nation.count() == 25
    import pytest
    with pytest.raises(Exception):
        writers.write_jdbc(nation, url, "NATION_RT", props)


def test_random_moments(spark):
    x = random_normal(spark, 20000, mean=3.0, sd=2.0, seed=5).agg(F.avg("value"), F.stddev("value")).first()
    assert abs(x[0] - 3.0) < 0.1 and abs(x[1] - 2.0) < 0.1
    p = random_poisson(spark, 5000, 100.0, seed=3).agg(F.avg("value"), F.variance("value")).first()
    assert abs(p[0] - 100) < 1.5 and abs(p[1] - 100) < 15
    v = np.array(random_vectors(spark, 4000, 3, "uniform", seed=2).toPandas()["vec"].tolist())
    assert v.shape == (4000, 3) and (v >= 0).all() and (v < 1).all() and np.allclose(v.mean(axis=0), 0.5, atol=0.03)
    assert abs(np.corrcoef(v[:, 0], v[:, 1])[0, 1]) < 0.06
    ln = np.array(random_vectors(spark, 4000, 1, "lognormal", seed=4).toPandas()["vec"].tolist())
    assert (ln > 0).all()


def test_entry_multiply_matches_numpy(spark):
    rng = np.random.default_rng(0)
    a = rng.integers(0, 3, size=(5, 4)).astype(float)
    ent = spark.createDataFrame([(i, j, float(a[i, j])) for i in range(5) for j in range(4) if a[i, j]],
                                "i long, j long, v double")
    g = la.multiply_entries(la.transpose_entries(ent), ent).toPandas()
    got = np.zeros((4, 4))
    for i, j, v in g.itertuples(index=False):
        got[i, j] = v
    assert np.allclose(got, a.T @ a)

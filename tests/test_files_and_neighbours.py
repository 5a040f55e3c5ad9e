"""Loading text and picture files, nearest rows, and singular vectors of users."""

import numpy as np
import pytest

from orrery.operators.neighbours import nearest_other
from orrery.plans import ratings as R
from orrery.sources.faces import read_picture_files
from orrery.sources.pages import load_page_files
from orrery.sources.ratings import load_rating_files
from orrery.sources.tables import SCHEMAS
from tests.test_faces_svd import _bmp


def test_page_files_keep_every_character(spark, tmp_path):
    # made-up field texts for the test
    texts = ["", " ", " a ", "a\tb", "a\nb", "a\r\nb", "\r", '"', '""', '{"title":"x \\" y"}', "\\", "a\\", "?", "é😀", "\\N", "null"]
    names = [f.name for f in SCHEMAS["page_samples"]]
    lines = ["\t".join(names)]
    for n, text in enumerate(texts):
        quoted = '"' + text.replace('"', '""') + '"'
        lines.append("\t".join({"urlid": str(n), "label": "1" if n % 2 else ""}.get(c, quoted) for c in names))
    (tmp_path / "pages.tsv").write_bytes(("\n".join(lines) + "\n").encode())
    found = load_page_files(spark, str(tmp_path))
    assert found.columns == names
    rows = {r["urlid"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        assert rows[n]["boilerplate"] == rows[n]["url"] == rows[n]["spelling_errors_ratio"] == text
        assert rows[n]["label"] == (1 if n % 2 else None)


def test_rating_files_have_nulls_for_empty_fields(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("1\t7\t4.5\t1600000000\n1\t7\t4.5\t1600000000\n2\t5000000000\t\t\n")
    rows = sorted(map(tuple, load_rating_files(spark, str(tmp_path)).collect()))
    assert rows == [(1, 7, 4.5, 1600000000)] * 2 + [(2, 5000000000, None, None)]


def test_picture_files_in_a_tree(spark, tmp_path):
    good = _bmp(44, 61, (90, 90, 90))
    folder = tmp_path / "a b+c%20é"
    folder.mkdir()
    # made-up files for the test: a picture, a text file and a picture that ends early
    for name, data in (("good.bmp", good), ("notes.txt", b"no picture"), ("cut.bmp", good[:2000])):
        (folder / name).write_bytes(data)
    images, quarantine = read_picture_files(spark, str(tmp_path))
    image, = images.collect()
    assert image["path"].endswith("/a b+c%20é/good.bmp") and (image["width"], image["height"]) == (44, 61)
    assert set(image["pixels"]) == {90.0} and len(image["pixels"]) == 2500
    assert sorted(r["path"].rsplit("/", 1)[1] for r in quarantine.collect()) == ["cut.bmp", "notes.txt"]


@pytest.mark.parametrize("n", [0, 1, 2, 400])
def test_nearest_other_equals_brute_force(spark, n):
    # one decimal makes many ties and copies
    x = np.random.default_rng(1).normal(size=(n, 3)).round(1) * [2, 1, 1]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    got = {r["id"]: (r["distance"], r["match_id"]) for r in nearest_other(rows, "id", "v", bucket_rows=40).collect()}
    assert len(got) == n
    for i in range(n):
        far = np.sqrt(((x - x[i]) ** 2).sum(1)).round(6)
        want = min(((far[j], j) for j in range(n) if j != i), default=(None, None))
        assert got[i] == want


def test_left_singular_vectors_match_numpy(spark, sf001):
    current = R.current_matrix(spark, sf001).toPandas().pivot(index="user_id", columns="item_id", values="rating").fillna(0)
    _, sigma, right = np.linalg.svd(current.to_numpy(), full_matrices=False)
    found = R.rating_left_singular_vectors(spark, sf001).toPandas()
    for j in range(3):
        v = right[j] * np.sign(right[j][np.argmax(np.abs(right[j]))])
        part = found[found.component == j + 1].set_index("user_id")
        assert np.allclose(part.sigma, sigma[j])
        assert np.allclose(part.loading.reindex(current.index), current.to_numpy() @ v / sigma[j], atol=1e-8)

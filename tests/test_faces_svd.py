import struct

import numpy as np
import pandas as pd

from orrery.operators import linalg as la
from orrery.plans import faces as FA
from orrery.plans import ratings as R
from orrery.sources import faces as fsrc


def _bmp(width, height, bgr):
    """A made-up 24-bit bitmap for the test, bottom-up rows."""
    row = ((24 * width + 31) // 32) * 4
    data = bytearray()
    for y in range(height):
        line = bytes(bgr) * width
        data += line + b"\0" * (row - len(line))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(data), 0, 0, 54)
    dib = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(data), 2835, 2835, 0, 0)
    return header + dib + bytes(data)


def test_uniform_grey_and_quarantine(spark):
    good = _bmp(44, 61, (90, 90, 90))
    rows = [("/data/faces/p1/a.bmp", good), ("/data/faces/p1/notes.txt", b"plain text, not a picture"),
            ("/data/faces/p2/cut.bmp", good[:200])]
    df = spark.createDataFrame(rows, "path string, content binary")
    images, quarantine = fsrc.split_images(df)
    img = images.collect()
    assert len(img) == 1 and img[0]["person"] == "p1" and (img[0]["width"], img[0]["height"]) == (44, 61)
    assert len(img[0]["pixels"]) == 2500 and set(img[0]["pixels"]) == {90.0}
    assert sorted(r["path"] for r in quarantine.collect()) == ["/data/faces/p1/notes.txt", "/data/faces/p2/cut.bmp"]


def _encoded(spark, kind, width, height):
    """A made-up picture for the test, written by Java: grey 120 on the left and 40 on the right."""
    java = spark._jvm.java
    picture = java.awt.image.BufferedImage(width, height, java.awt.image.BufferedImage.TYPE_INT_RGB)
    pen = picture.createGraphics()
    for left, grey in ((0, 120), (width // 2, 40)):
        pen.setColor(java.awt.Color(grey, grey, grey))
        pen.fillRect(left, 0, width, height)
    out = java.io.ByteArrayOutputStream()
    assert spark._jvm.javax.imageio.ImageIO.write(picture, kind, out)
    return bytes(out.toByteArray())


def test_pictures_of_other_formats_in_a_column(spark):
    kinds = ["png", "jpg", "gif", "bmp"]
    rows = [(f"/data/a b/{kind}", _encoded(spark, kind, 64, 40)) for kind in kinds]
    grey_bitmap = bytearray(_bmp(44, 61, (90, 90, 90)))
    grey_bitmap[28] = 7  # no such number of bits
    broken = [("/x/cut", rows[0][1][:60]), ("/x/cut.jpg", rows[1][1][:40]), ("/x/odd.bmp", bytes(grey_bitmap)), ("/x/none", None),
              ("/x/empty", b"")]
    images, quarantine = fsrc.split_images(spark.createDataFrame(rows + broken, "path string, content binary"))
    found = {r["path"]: r for r in images.collect()}
    assert set(found) == {path for path, _ in rows}
    for picture in found.values():
        pixels = np.array(picture["pixels"]).reshape(50, 50)
        assert picture["person"] == "a b" and (picture["width"], picture["height"]) == (64, 40)
        assert np.abs(pixels[:, :20] - 120).max() <= 3 and np.abs(pixels[:, 30:] - 40).max() <= 3
    assert sorted(r["path"] for r in quarantine.collect()) == sorted(path for path, _ in broken)


def test_face_decompositions(spark, sf01):
    codes = FA.eigenfaces(spark, sf01).toPandas()
    c = np.array(codes["code"].tolist())
    assert c.shape[1] == 10 and np.allclose(c.mean(axis=0), 0, atol=1e-6)
    var = c.var(axis=0, ddof=1)
    assert (np.diff(var) <= 1e-6 * var[0]).all()
    spec = FA.face_singular_spectrum(spark, sf01).orderBy("rank").toPandas()
    assert (spec["sigma"] >= 0).all() and (np.diff(spec["sigma"]) <= 1e-9).all()
    agree = FA.face_pca_svd_agreement(spark, sf01).first()
    assert agree["n_agree"] == agree["n_images"] == len(codes)


def test_truncated_svd_matches_numpy(spark, sf001):
    out = R.rating_truncated_svd(spark, sf001).toPandas()
    cur = R.current_matrix(spark, sf001).toPandas()
    users = {u: i for i, u in enumerate(sorted(cur.user_id.unique()))}
    items = sorted(cur.item_id.unique())
    col = {it: i for i, it in enumerate(items)}
    a = np.zeros((len(users), len(items)))
    for u, it, r in cur.itertuples(index=False):
        a[users[u], col[it]] = r
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    for j in range(3):
        comp = out[out.component == j + 1].set_index("item_id")
        assert np.isclose(comp["sigma"].iloc[0], s[j], rtol=1e-9)
        v = vt[j] if vt[j][np.argmax(np.abs(vt[j]))] > 0 else -vt[j]
        assert np.allclose(comp["loading"].reindex(items).to_numpy(), v, atol=1e-8)


def test_few_pictures_are_held_decoded_at_a_time():
    from orrery.sources.faces import _decode_batches
    batch = pd.DataFrame({"path": [f"/a/b/{n}" for n in range(1000)], "content": [b"no picture"] * 1000})
    decoded = list(_decode_batches([batch]))
    assert max(map(len, decoded)) <= 256
    assert list(pd.concat(decoded)["path"]) == list(batch["path"])


def test_eigenpairs_take_few_products():
    draw = np.random.default_rng(8)
    values = np.concatenate([[400.0, 130.0, 125.0], np.linspace(0.0, 100.0, 497)])
    vectors = np.linalg.qr(draw.normal(size=(500, 500)))[0]
    matrix, products = vectors * values @ vectors.T, []

    def multiply(x):
        products.append(1)
        return matrix @ x
    found, basis = la.largest_eigenpairs(multiply, 500, 3)
    assert np.allclose(found, values[:3], rtol=1e-10) and len(products) < 60
    assert np.allclose(np.abs(vectors[:, :3].T @ basis), np.eye(3), atol=1e-6)
    assert np.allclose(la.largest_eigenpairs(lambda x: 25 * x, 60, 3)[0], 25)
    assert np.allclose(la.largest_eigenpairs(lambda x: 0 * x, 2, 3)[0], 0)

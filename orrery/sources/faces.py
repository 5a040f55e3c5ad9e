"""Face image files decoded into fixed-size grey pixel vectors.

Files that lie in a folder tree are decoded by Spark's image source, which reads
BMP, PNG, JPEG and GIF. Of pictures that are held in a table column, uncompressed
24-bit BMP is decoded in NumPy over Arrow batches (``mapInPandas``); those in other
formats are laid out as files for the image source first. What does not decode
(text files, truncated pictures) is quarantined with its path.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.session import checkpoint_root, reliable_checkpoint

SIZE = 50
PICTURES_AT_ONCE = 256
# ITU-R BT.601 luma weights for the blue, green and red channels (BMP stores BGR).
GREY_WEIGHTS_BGR = (0.114, 0.587, 0.299)

DECODED_SCHEMA = ("path string, person string, width int, height int, pixels array<double>, "
                  "ok boolean, reason string")


def decode_bmp(content: bytes):
    """Return ``(width, height, pixels top-down as an h×w×3 uint8 array)`` or raise ValueError."""
    if content is None or len(content) < 54 or content[:2] != b"BM":
        raise ValueError("not a bitmap")
    offset = struct.unpack_from("<I", content, 10)[0]
    dib, width, height, planes, bpp, compression = struct.unpack_from("<IiiHHI", content, 14)
    if dib < 40 or planes != 1 or bpp != 24 or compression != 0 or width <= 0 or height == 0:
        raise ValueError("unsupported bitmap layout")
    h = abs(height)
    row = ((24 * width + 31) // 32) * 4
    if offset + row * h > len(content):
        raise ValueError("truncated pixel data")
    raw = np.frombuffer(content, dtype=np.uint8, count=row * h, offset=offset).reshape(h, row)
    img = raw[:, : width * 3].reshape(h, width, 3)
    if height > 0:
        img = img[::-1]
    return width, h, img


def grey_resized(img: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Grey levels 0..255 (rounded), nearest-neighbour resampled to size×size, flattened row by row."""
    h, w, _ = img.shape
    grey = np.rint(img.astype(np.float64) @ np.array(GREY_WEIGHTS_BGR))
    ys = np.minimum(((np.arange(size) + 0.5) * h / size).astype(int), h - 1)
    xs = np.minimum(((np.arange(size) + 0.5) * w / size).astype(int), w - 1)
    return np.clip(grey[np.ix_(ys, xs)], 0, 255).reshape(-1)


def slices(batches, rows: int = PICTURES_AT_ONCE):
    """Cut tables into short ones, so that few pictures are held decoded at a time."""
    for pdf in batches:
        for start in range(0, len(pdf), rows):
            yield pdf.iloc[start:start + rows]


def _decode_batches(batches):
    for pdf in slices(batches):
        out = {"path": [], "person": [], "width": [], "height": [], "pixels": [], "ok": [], "reason": []}
        for path, content in zip(pdf["path"], pdf["content"]):
            parts = str(path).rstrip("/").split("/")
            person = parts[-2] if len(parts) >= 2 else None
            try:
                w, h, img = decode_bmp(bytes(content) if content is not None else None)
                out["pixels"].append(grey_resized(img))
                out["width"].append(w)
                out["height"].append(h)
                out["ok"].append(True)
                out["reason"].append(None)
            except (ValueError, struct.error) as exc:
                out["pixels"].append(None)
                out["width"].append(None)
                out["height"].append(None)
                out["ok"].append(False)
                out["reason"].append(str(exc))
            out["path"].append(path)
            out["person"].append(person)
        yield pd.DataFrame(out)


def needs_image_source(content: str) -> Column:
    """Does the column hold a picture that isn't an uncompressed 24-bit BMP, going by its first bytes?"""
    start = F.hex(F.substring(content, 1, 34))
    plain_bitmap = F.substring(start, 57, 12) == "180000000000"  # 24 bits a pixel, no compression
    other_bitmap = start.startswith("424D") & (F.length(start) == 68) & ~plain_bitmap
    return F.coalesce(start.rlike("^(89504E47|FFD8FF|47494638)") | other_bitmap, F.lit(False))  # PNG, JPEG, GIF


def split_images(face_images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(images, quarantine)``: decoded pictures and the files that do not decode.

    ``face_images`` has a unique ``path`` and ``content``, the bytes of the file.
    """
    other = needs_image_source("content")
    decoded = face_images.where(~other).select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)
    images = decoded.where("ok").select("path", "person", "width", "height", "pixels")
    quarantine = decoded.where(~F.col("ok")).select("path", "reason")
    others = face_images.where(other).select("path", "content")
    if others.isEmpty():
        return images, quarantine
    found, lost = _decode_as_files(others)
    return images.unionByName(found), quarantine.unionByName(lost)


def _decode_as_files(pictures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write each picture to a file named by the hash of its path, and read the folder with the image source."""
    folder = f"{checkpoint_root(pictures.sparkSession)}/pictures-{uuid.uuid4().hex}"
    name = F.sha2("path", 256).alias("name")

    def write(batches):
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        for batch in batches:
            for file, content in zip(batch["name"], batch["content"]):
                with target.open_output_stream(f"{root}/{file}") as out:
                    out.write(content)
            yield batch[["path", "name"]]

    written = reliable_checkpoint(pictures.select("path", name, "content").mapInPandas(write, "path string, name string"))
    images, _ = read_picture_files(pictures.sparkSession, folder)
    images = reliable_checkpoint(images.withColumn("name", F.substring_index("path", "/", -1)).drop("path"))
    person = F.try_element_at(F.split(F.rtrim("path", F.lit("/")), "/"), F.lit(-2)).alias("person")
    found = written.join(images, "name").select("path", person, "width", "height", "pixels")
    lost = written.join(images, "name", "left_anti").select("path", F.lit("no readable picture").alias("reason"))
    return found, lost


def _grey_batches(batches):
    for pdf in slices(batches):
        pixels = []
        for width, height, channels, data in zip(pdf["width"], pdf["height"], pdf["nChannels"], pdf["data"]):
            image = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
            pixels.append(grey_resized(np.repeat(image, 3, axis=2) if channels == 1 else image[:, :, :3]))
        yield pdf[["path", "width", "height"]].assign(pixels=pixels)


def read_picture_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(images, quarantine)`` of all files under ``folder``: grey pictures, and the paths that do not decode.

    The image source either marks an undecodable file or, when its data ends early, leaves it out; so the
    quarantine is whatever the folder lists beyond the images. Listing reads no file contents.
    """
    # The image source gives URLs where a listing gives plain paths.
    plain = F.regexp_replace(F.url_decode(F.replace("origin", F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")
    found = (spark.read.format("image").option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)
             .option("dropInvalid", True).load(folder).select("image.*").withColumn("path", plain))
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    images = found.select("path", "width", "height", "nChannels", "data").mapInPandas(
        _grey_batches, "path string, width int, height int, pixels array<double>")
    return images, listed.join(found.select("path"), "path", "left_anti")

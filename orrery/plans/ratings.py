"""Rating jobs: ingest, profiles, per-item statistics, indexing, splits and matrix views.

Every job takes ``(spark, base_dir)``, reads the raw ``ratings`` (and ``title_lines``)
tables under ``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions import unit_hash
from orrery.operators.copurchase import mirror
from orrery.operators.indexing import dense_index, global_row_number, top_k_per_group
from orrery.operators.tiles import column_products
from orrery.sources import catalog, ratings as rsrc
from orrery.sources.tables import read_table
from orrery.sources.writers import save_table



def event_order() -> list:
    """Landing order of events: loaded_at, then user_id, item_id, rated_at (nulls first), rating."""
    return [F.col("loaded_at").asc(), F.col("user_id").asc(), F.col("item_id").asc(),
            F.col("rated_at").asc_nulls_first(), F.col("rating").asc()]


def load_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return rsrc.valid_events(read_table(spark, base_dir, "ratings"))


def load_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.titles(read_table(spark, base_dir, "title_lines"))


def ratings_ingest(spark: SparkSession, base_dir: str, table: str = "clean_ratings",
                   quarantine_table: str = "rating_quarantine") -> DataFrame:
    """Validate raw events, quarantine the invalid ones with a reason, write the clean table."""
    clean, quarantine = rsrc.split_ingest(read_table(spark, base_dir, "ratings"))
    save_table(quarantine, quarantine_table)
    return save_table(clean, table)


def catalog_ingest(spark: SparkSession, base_dir: str, table: str = "catalog",
                   quarantine_table: str = "catalog_quarantine") -> DataFrame:
    """Parse catalog lines into one title row per item; quarantine unusable lines."""
    cat, quarantine = catalog.split_catalog(read_table(spark, base_dir, "title_lines"))
    save_table(quarantine, quarantine_table)
    return save_table(cat, table)


def rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct valid events and of distinct users and items."""
    return load_valid(spark, base_dir).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"))


def rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, population deviation, max and min of user ids, item ids and ratings, in one pass."""
    cols = ["user_id", "item_id", "rating"]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_pop(x).alias(f"{c}__sd"), F.max(x).alias(f"{c}__max"),
                 F.min(x).alias(f"{c}__min")]
    wide = load_valid(spark, base_dir).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev_pop"),
                     F.col(f"{c}__max").alias("max"), F.col(f"{c}__min").alias("min"))
            for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def _item_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                        F.avg("rating").alias("mean_rating"))


def item_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: valid rating count, mean rating and catalog title (null if none).

    Both sides are one row per item, so the join is skew-free whatever the
    popularity of an item.
    """
    stats = _item_counts(load_valid(spark, base_dir))
    return stats.join(load_titles(spark, base_dir), "item_id", "left").select(
        "item_id", "n_ratings", "mean_rating", "title")


def most_rated_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the most valid ratings, ties by smaller id, with mean and title."""
    stats = _item_counts(load_valid(spark, base_dir))
    top = stats.orderBy(F.col("n_ratings").desc(), F.col("item_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_ratings").desc(), F.col("item_id").asc())).cast("int"))
    return (ranked.join(load_titles(spark, base_dir), "item_id", "left")
            .select("rank", "item_id", "n_ratings", "mean_rating", "title"))


def rating_dense_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based dense index of user ids and of item ids in ascending id order."""
    valid = read_table(spark, base_dir, "ratings").where(rsrc.is_valid_rating())
    users = dense_index(valid, "user_id").select(F.lit("user").alias("kind"),
                                                 F.col("user_id").alias("id"), "idx")
    items = dense_index(valid, "item_id").select(F.lit("item").alias("kind"),
                                                 F.col("item_id").alias("id"), "idx")
    return users.unionByName(items)


def split_label(u, bounds=(0.8, 0.9), names=("train", "validation", "test")):
    expr = F.when(u < bounds[0], F.lit(names[0]))
    for b, name in zip(bounds[1:], names[1:-1]):
        expr = expr.when(u < b, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def rating_split(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Assign each distinct valid event to train/validation/test (80/10/10) by a seeded pair hash."""
    valid = load_valid(spark, base_dir)
    return valid.withColumn("split", split_label(unit_hash(seed, "user_id", "item_id")))


def landing_blocks(valid: DataFrame, k: int) -> DataFrame:
    """Add ``block``: which of ``k`` consecutive parts of the landing order, counted from 0, an event lies in."""
    n = valid.count()
    numbered = global_row_number(valid, event_order(), "i")
    return numbered.withColumn("block", F.floor(F.col("i") * k / F.lit(n)).cast("int"))


def rating_kfold(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five consecutive test blocks in landing order; each fold trains on the other blocks."""
    blocks = landing_blocks(load_valid(spark, base_dir), k)
    folds = blocks.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    role = F.when(F.col("block") == F.col("fold") - 1, F.lit("test")).otherwise(F.lit("train"))
    return folds.select(F.col("fold").cast("int"), role.alias("role"), *rsrc.RATING_COLUMNS)


def holdout_per_user(valid: DataFrame, start: int, stop: int, max_test: int) -> DataFrame:
    """Tag events 'test' when they are a user's start-th..stop-th in landing order, up to a cap.

    The per-user position is only needed up to ``stop``, so a salted top-k keeps a
    user with a huge history from landing in one task. The cap walks the global
    order of the candidates only (at most ``stop - start + 1`` per user).
    """
    firsts = top_k_per_group(valid, ["user_id"], event_order(), stop, rank_col="pos")
    cand = firsts.where(F.col("pos") >= start).drop("pos")
    if max_test > 0:
        cand = global_row_number(cand, event_order(), "_c").where(F.col("_c") < max_test).drop("_c")
    keys = rsrc.RATING_COLUMNS
    cand = cand.select(*[F.col(c).alias(f"_{c}") for c in keys], F.lit(True).alias("_test"))
    tagged = valid.join(cand, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left")
    role = F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("base"))
    return tagged.select(role.alias("role"), *keys)


def rating_holdout_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs 'ua' (positions 1-10) and 'ub' (11-20), each capped at 100,000 test events."""
    valid = load_valid(spark, base_dir)
    runs = [("ua", 1, 10, 100000), ("ub", 11, 20, 100000)]
    out = None
    for name, start, stop, cap in runs:
        part = holdout_per_user(valid, start, stop, cap).select(F.lit(name).alias("run"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def rating_matrix_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries, rows and columns (largest index + 1) and non-empty rows and columns."""
    pairs = read_table(spark, base_dir, "ratings").where(rsrc.is_valid_rating()).select(
        "user_id", "item_id").distinct()
    return pairs.agg(F.count(F.lit(1)).alias("n_entries"),
                     (F.max("user_id") + 1).alias("n_rows"), (F.max("item_id") + 1).alias("n_cols"),
                     F.count_distinct("user_id").alias("n_nonempty_rows"),
                     F.count_distinct("item_id").alias("n_nonempty_cols"))


def current_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, item_id, rating)`` of each pair's current valid event."""
    valid = read_table(spark, base_dir, "ratings").where(rsrc.is_valid_rating())
    return rsrc.current_ratings(valid).select("user_id", "item_id", "rating")


def rating_sparse_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sparse row per user: ascending item ids and the current rating of each.

    A row holds at most one entry per catalog item, so its size is bounded by the
    number of items, not by the user's event count.
    """
    cur = current_matrix(spark, base_dir)
    rows = cur.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("e"))
    return rows.select("user_id", F.col("e.item_id").alias("items"), F.col("e.rating").alias("values"))


def rating_blocks(spark: SparkSession, base_dir: str, block: int = 1024) -> DataFrame:
    """Tile the matrix (summed ratings per pair, dense indices) into ``block``-sized tiles and validate."""
    valid = load_valid(spark, base_dir)
    entries = valid.groupBy("user_id", "item_id").agg(F.sum("rating").alias("v"))
    users = dense_index(valid, "user_id", "ui")
    items = dense_index(valid, "item_id", "ii")
    indexed = entries.join(users, "user_id").join(items, "item_id")
    tiled = indexed.select(
        (F.col("ui") / block).cast("int").alias("block_row"),
        (F.col("ii") / block).cast("int").alias("block_col"),
        (F.col("ui") % block).alias("r"), (F.col("ii") % block).alias("c"), "v")
    tiles = tiled.groupBy("block_row", "block_col").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("v").alias("value_sum"),
        F.max("r").alias("_rmax"), F.max("c").alias("_cmax"))
    validate_tiles(tiles, block, entries)
    return tiles.select("block_row", "block_col", "n_entries", "value_sum")


def validate_tiles(tiles: DataFrame, block: int, entries: DataFrame) -> None:
    """Check that every entry lies in exactly one tile of the declared size."""
    summary = tiles.agg(F.sum("n_entries").alias("n"), F.max("_rmax").alias("r"),
                        F.max("_cmax").alias("c"), F.max("n_entries").alias("m")).first()
    total = entries.count()
    if summary["n"] is not None and (summary["n"] != total or summary["r"] >= block
                                     or summary["c"] >= block or summary["m"] > block * block):
        raise ValueError(f"tiling does not cover the {total} entries exactly: {summary}")


def item_cooccurrence_gram(spark: SparkSession, base_dir: str) -> DataFrame:
    """``G = Aᵀ A`` over current ratings, as ``(item_a, item_b, value)`` for co-rated pairs.

    Users with many ratings are multiplied as tiles of items, so they make no row per pair of their items.
    """
    cur = current_matrix(spark, base_dir)
    half = column_products(cur.select(F.col("user_id").alias("row"), F.col("item_id").alias("col"), F.col("rating").alias("value")))
    return mirror(half.withColumnsRenamed({"a": "item_a", "b": "item_b"}), "item_a", "item_b")


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: valid ratings, their mean, and the first and last known time of rating."""
    return load_valid(spark, base_dir).groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


def user_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's taste: valid ratings and mean rating per catalog genre; an item counts in all of its genres.

    Ratings are summed per user and item first, so the join with the genres carries no repeated pairs.
    """
    items, _ = catalog.split_catalog(read_table(spark, base_dir, "title_lines"))
    genres = items.select("item_id", F.posexplode("genres").alias("genre", "flag")).where("flag = 1")
    per_item = load_valid(spark, base_dir).groupBy("user_id", "item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))
    return per_item.join(genres, "item_id").groupBy("user_id", "genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def rating_transpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-by-user entries of the current ratings on dense indices."""
    from orrery.operators.linalg import transpose_entries
    from orrery.session import reliable_checkpoint
    current = reliable_checkpoint(current_matrix(spark, base_dir))
    entries = (current.join(dense_index(current, "user_id", "row_idx"), "user_id")
               .join(dense_index(current, "item_id", "col_idx"), "item_id"))
    return transpose_entries(entries.select("row_idx", "col_idx", F.col("rating").alias("value")), "row_idx", "col_idx")


def rating_truncated_svd(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top-k singular values and right singular vectors over items of the current-rating matrix."""
    from orrery.operators.linalg import truncated_svd_entries
    from orrery.session import reliable_checkpoint
    cur = reliable_checkpoint(current_matrix(spark, base_dir))
    sigma, v = truncated_svd_entries(cur, "user_id", "item_id", "rating", k=k)
    sig = spark.createDataFrame([(j + 1, float(s)) for j, s in enumerate(sigma)], "component int, sigma double")
    return v.join(F.broadcast(sig), "component").select("component", "item_id", "loading", "sigma")


def rating_left_singular_vectors(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Every user's place on the top-k singular directions of the current-rating matrix.

    A user's loadings are the sums over the user's ratings of rating × item loading / sigma, so one join with
    the item loadings and one aggregation give all components together.
    """
    from orrery.operators.linalg import truncated_svd_entries
    from orrery.session import reliable_checkpoint
    current = reliable_checkpoint(current_matrix(spark, base_dir))
    sigma, items = truncated_svd_entries(current, "user_id", "item_id", "rating", k=k)
    kept = [(n + 1, float(s)) for n, s in enumerate(sigma) if s > 0]
    wide = items.groupBy("item_id").agg(*[
        F.max(F.when(F.col("component") == n, F.col("loading"))).alias(f"v{n}") for n, _ in kept])
    users = current.join(wide, "item_id").groupBy("user_id").agg(F.array(*[
        F.struct(F.lit(n).alias("component"), (F.sum(F.col("rating") * F.col(f"v{n}")) / s).alias("loading"),
                 F.lit(s).alias("sigma")) for n, s in kept]).alias("found"))
    return users.select("user_id", F.inline("found")).select("component", "user_id", "loading", "sigma")


def current_ratings_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           batch_format: str = "yyyy") -> DataFrame:
    """Merge rating events batch by batch of ``loaded_at`` into the current rating per pair.

    ``state_dir`` holds the snapshots and the commit log; passing the same folder
    again resumes after the last committed batch. By default a fresh folder under
    the checkpoint root is used.
    """
    import uuid
    from orrery.session import checkpoint_root
    from orrery.streaming.upsert import merge_in_batches
    state = state_dir or f"{checkpoint_root(spark).rstrip('/')}/current_ratings-{uuid.uuid4().hex}"
    return merge_in_batches(spark, read_table(spark, base_dir, "ratings"), state, batch_format)

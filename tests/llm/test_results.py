"""Text operators against brute force, exact round trips and held-out labels."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orrery.llm import code_search, outliers, packing, pitman_yor, queries, simhash
from orrery.llm.bit_slices import group_components, unite
from orrery.llm.byte_bpe import PATTERN, ByteBpe, parse_ranks
from orrery.llm.text import SEPARATORS
from orrery.llm.toxicity import PassageModel
from orrery.llm.wavelet import WaveletMatrix, read_shard, write_shard


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet").toPandas().set_index("doc_id")


@pytest.fixture(scope="module")
def labels(spark, sf01):
    return spark.read.parquet(f"{sf01}/labels.parquet").toPandas().set_index("doc_id")


def words(text):
    return (text or "").encode().split()


def plain_passages(scores):
    """Maximal-scoring segments by looking back over all earlier candidates each time."""
    total, found = np.concatenate([[0.0], np.cumsum(scores)]), []
    for i, score in enumerate(scores):
        a, b = i, i + 1
        while score > 0:
            j = max((j for j, (c, _) in enumerate(found) if total[c] < total[a]), default=None)
            if j is None or total[found[j][1]] >= total[b]:
                found.append((a, b))
                break
            a = found[j][0]
            del found[j:]
    return [(a, b, float(total[b] - total[a])) for a, b in found]


def test_passages_of_a_very_long_text_take_a_single_pass():
    falling = np.tile([1.0, -1.5], 500_000)  # each candidate starts lower than all before
    rising = np.concatenate([np.tile([1.0, -0.5], 250_000), np.tile([0.5, -0.5], 250_000)])
    assert len(PassageModel.passages(falling)) == 500_000
    assert PassageModel.passages(rising)[0][:2] == (0, 499_999)


def test_text_statistics_match_a_plain_count(spark, documents):
    def count(text):
        w, lines = words(text), [x for x in text.split("\n") if x.strip(SEPARATORS)]
        windows = list(zip(w, w[1:], w[2:]))
        seen = Counter(windows)
        inside = {i + k for i, t in enumerate(windows) if seen[t] > 1 for k in range(3)}
        return (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(inside))

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = spark.createDataFrame(documents.reset_index()[["doc_id", "text"]])
    for row in outliers.text_statistics(docs).select("doc_id", *columns).collect():
        assert tuple(row[c] for c in columns) == count(documents.text[row["doc_id"]])


def test_quality_rules_keep_clean_and_reject_junk(spark, sf01, labels):
    found = queries.document_quality_rules(spark, sf01).toPandas().set_index("doc_id").join(labels, how="inner")
    judged = found[~found.base_failed]
    assert judged.kept[judged.quality == 1].mean() > 0.97
    assert judged.kept[judged.quality == 0].mean() < 0.05


@pytest.mark.parametrize("query, label, least", [(queries.document_quality_scores, "quality", 0.95),
                                                 (queries.document_toxicity, "toxic", 0.9)])
def test_held_out_labels_are_predicted(spark, sf01, labels, query, label, least):
    found = query(spark, sf01).toPandas().set_index("doc_id").join(labels, how="inner")
    held = found[found.held_out]
    assert len(held) > 50 and (held.predicted == held[label]).mean() > least
    assert found.score.between(0, 1).all()


def test_held_out_languages_are_predicted(spark, sf01, documents):
    found = queries.document_languages(spark, sf01).toPandas().set_index("doc_id")
    held = found[found.held_out]
    assert (held.lang_pred == documents.lang[held.index]).mean() > 0.97
    for spans in found.spans[:50]:
        assert spans[0]["start"] == 0 and all(a["end"] == b["start"] for a, b in zip(spans, spans[1:]))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-3, 3), max_size=14))
def test_passages_match_recursive_maximal_segments(scores):
    def maximal(low, high):
        best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(low, high) for b in range(a + 1, high + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return maximal(low, a) + [(a, b, best[0])] + maximal(b, high)

    found = PassageModel.passages(np.array(scores, float))
    assert plain_passages(scores) == found
    assert sum(p[2] for p in found) == sum(p[2] for p in maximal(0, len(scores)))
    assert max((p[2] for p in found), default=0) == max((p[2] for p in maximal(0, len(scores))), default=0)
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=300))
def test_wavelet_matrix_answers_like_the_sequence(ids):
    ids = np.array(ids, np.uint32)
    doc_ids, lengths, matrix = read_shard(write_shard([5], [len(ids)], ids))
    assert (doc_ids.tolist(), lengths.tolist()) == ([5], [len(ids)])
    assert matrix.to_array().tolist() == ids.tolist()
    token = int(ids[len(ids) // 2])
    places = np.flatnonzero(ids == token).tolist()
    assert [matrix.access(i) for i in range(len(ids))] == ids.tolist()
    assert [matrix.locate(token, k) for k in range(len(places))] == places
    assert matrix.count(token) == len(places) and matrix.count(token, places[-1]) == len(places) - 1
    assert matrix.count(1 << 20) == 0 and WaveletMatrix.build(ids[:0]).to_array().tolist() == []


def test_token_files_hold_what_the_tokenizer_gives(spark, sf01, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    found = queries.document_token_files(spark, sf01).toPandas().sort_values("doc_id")
    ordered = documents.sort_index()
    coded = [np.array([*e.ids, 1], "<u4") for e in tokenizer.encode_batch(list(ordered.text), add_special_tokens=False)]
    lengths = np.array([len(c) for c in coded])
    assert found.doc_id.tolist() == ordered.index.tolist() and found.n_tokens.tolist() == lengths.tolist()
    assert found.start.tolist() == (np.cumsum(lengths) - lengths).tolist()
    assert found.ids_crc32.tolist() == [zlib.crc32(c.tobytes()) for c in coded]


@pytest.fixture(scope="module")
def coders():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = parse_ranks(file.read())
    return ByteBpe(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_matches_a_public_encoder(coders, documents):
    own, other = coders
    texts = [*documents.text[:200], "a" * 3000, "a" * 1025, "abcdefgh" * 999 + "xyz", " " * 99 + "x", "🎉é漢" * 50, "don't we'll\n\n  42", ""]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


@settings(max_examples=100, deadline=None)
@given(st.text(max_size=60))
def test_byte_bpe_on_any_text(coders, text):
    own, other = coders
    assert own.encode([text])[0].tolist() == other.encode_ordinary(text)


def test_linked_groups_match_all_pairs():
    draw = np.random.default_rng(3)
    for rows, groups in ((5, 1), (400, 90), (900, 3), (300, 1)):
        group = np.sort(draw.integers(0, groups, rows))
        prints = draw.integers(0, 2**63, 15, dtype=np.uint64)[draw.integers(0, 15, rows)]
        for _ in range(4):
            prints = prints ^ (np.uint64(1) << draw.integers(0, 64, rows).astype(np.uint64)) * (draw.random(rows) < 0.5)
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
        a, b = np.nonzero(near & (group[:, None] == group[None, :]))
        assert (group_components(group, prints, 3) == unite(np.arange(rows), a, b)).all()


def test_near_copies_match_all_pairs(spark, sf01):
    for most in (4096, 20):  # the small limit deals groups into slices
        found = simhash.find_near_copies(spark.read.parquet(f"{sf01}/documents.parquet"), max_group=most).toPandas()
        prints = np.array([int(f, 16) for f in found.fingerprint], np.uint64)
        a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
        group = pd.Series(unite(np.arange(len(found)), a, b))
        assert (found.doc_id.groupby(group).transform("min") == found.component_id).all()


def test_long_chains_become_one_component(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = simhash.connected_components(chain).collect()
    assert {r["node"] for r in found} == set(range(1, 200)) and {r["component"] for r in found} == {0}


def test_vector_search_recall(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = table.toPandas()
    vectors, ids = np.array(rows.embedding.tolist(), float), rows.vec_id.to_numpy()
    hits = total = 0
    for query, part in code_search.nearest_vectors(table, F.col("vec_id") % 10 == 0).toPandas().groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
        distance[ids == query] = np.inf
        hits += len(set(ids[np.lexsort((ids, distance))[:10]]) & set(part.vec_id))
        total += 10
        assert part.sort_values("rank").score.is_monotonic_increasing
    assert hits / total >= 0.9


def test_perplexity_counts_and_gain(spark, sf01, documents):
    found = queries.document_perplexity(spark, sf01).toPandas().set_index("doc_id")
    tokens = {i: [w.lower() for w in words(t)] + [b""] for i, t in documents.text.items()}
    counts = Counter(w for i, doc in tokens.items() if not found.held_out[i] for w in doc)
    total, types = sum(counts.values()), len(counts)
    assert set(found.train_tokens) == {total}
    for i, doc in list(tokens.items())[:200]:
        assert found.n_tokens[i] == len(doc) and found.n_known[i] == sum(w in counts for w in doc)
        assert found.base_score[i] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + types + 1)) for w in doc))
    held = found[found.held_out]
    assert held.score.sum() > held.base_score.sum()


def test_any_preceding_word_tells_what_follows(spark):
    pairs = [("granite", "quarry"), ("velvet", "curtain"), ("гранит", "карьер"), ("бархат", "занавес")]
    rows = [(n, " ".join(pairs[n % 4])) for n in range(400)]
    rows += [(1000 + n, f"{pairs[n][0]} {pairs[n ^ 1][1]}") for n in range(4)] + [(2000 + n, " ".join(pairs[n])) for n in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, F.col("doc_id") < 1000).collect()}
    for n in range(4):  # the same words are all as frequent, so only the pairing can tell
        assert score[2000 + n] > score[1000 + n] + 1


def test_packing_keeps_every_word_and_every_limit(spark, sf01, documents):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    text = F.col("text")
    found = packing.pack_sequences(docs, packing.word_count(text), packing.same_text_cluster(text), capacity=1024,
                                   rows_per_group=300).toPandas()
    assert found.groupby("doc_id").length.sum().to_dict() == {i: len(words(t)) + 1 for i, t in documents.text.items()}
    same = {i: " ".join(t.lower().split()) for i, t in documents.text.items()}
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist() and rows.length.sum() <= 1024
        assert len({same[i] for i in rows.doc_id}) == len(rows)
        assert Counter(documents.source[i] for i in rows.doc_id).most_common(1)[0][1] <= 2


def test_near_copies_never_share_a_sequence(spark, scratch_dir):
    text = [f"word{n}" for n in range(150)]  # made up for the test: each copy has one other word
    rows = [(n, " ".join([*text[:n * 7], f"edit{n}", *text[n * 7 + 1:]]), f"source{n}") for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/edited/documents.parquet")
    group = {r["doc_id"]: r["component_id"] for r in simhash.find_near_copies(docs).collect()}
    assert len(set(group.values())) < len(group)
    held = queries.document_sequences(spark, f"{scratch_dir}/edited").toPandas()
    assert sorted(held.doc_id) == sorted(group)
    assert not held.assign(group=held.doc_id.map(group)).duplicated(["sequence_id", "group"]).any()


def test_sequences_are_measured_in_tokens(spark, scratch_dir, documents):
    import corpus_pipeline
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*documents.text[:100], "語言模型" * 2000, "", None]  # made up for the test: a long text without blanks
    docs = spark.createDataFrame([(n, t, f"source{n}") for n, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/tokens/documents.parquet")
    sizes = {n: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for n, t in enumerate(texts)}
    for found in (queries.document_sequences(spark, f"{scratch_dir}/tokens"), corpus_pipeline.packed_sequences(spark, docs, "")):
        found = found.toPandas()
        assert found.groupby("doc_id").length.sum().to_dict() == sizes
        assert found.groupby("sequence_id").length.sum().max() <= 2048 and (found.doc_id == 100).sum() > 1


def test_tightest_compatible_sequence_is_chosen():
    draw, held = np.random.default_rng(1), packing.OpenSequences(100, 2)
    inside = defaultdict(list)
    for _ in range(400):
        length, cluster, source = int(draw.integers(1, 60)), 1 << int(draw.integers(9)), 1 << int(draw.integers(5))
        rooms = [100 - sum(d[0] for d in docs) for docs in inside.values()
                 if all(d[1] != cluster for d in docs) and sum(d[2] == source for d in docs) < 2]
        fitting = [r for r in rooms if r >= length]
        number, offset = held.add(length, cluster, source)
        assert 100 - offset == (min(fitting) if fitting else 100)
        inside[number].append((length, cluster, source))


def test_fingerprints_count_every_bit_over_all_shingles():
    draw = np.random.default_rng(8)
    for length in (1, 2, 3, 4, 50, 257, 258, 5_000):
        text = [f"w{n}" for n in draw.integers(0, 90, length)]
        shingles = [" ".join(text[i:i + 3]) for i in range(max(1, length - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
        assert simhash.fingerprint(" \t".join(text).upper()) == sum(1 << b for b in range(64) if bits[b])


def test_texts_without_words_share_a_sequence(spark, scratch_dir):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(" ").alias("text"), F.concat(F.lit("s"), "id").alias("source"))
    docs.write.parquet(f"{scratch_dir}/blank/documents.parquet")
    assert queries.document_sequences(spark, f"{scratch_dir}/blank").select("sequence_id").distinct().count() == 1

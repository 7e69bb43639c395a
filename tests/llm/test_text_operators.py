"""Each text operator against a brute-force version, a round trip or held-out
accuracy, on small rows made up here: nulls, empty and long texts, ties,
repeated rows, empty tables and clashing extra columns among them."""

import collections
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (
    decontamination,
    jaccard_join,
    packing,
    secret_scan,
    sharding,
    substring_dedup,
    topk_search,
    toxicity,
    warc,
    wavelet,
)
from orderlens.llm.encoding import WordEncoder, tokenizer_json
from orderlens.storage import fresh_workspace

RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(400)]


def words(n):
    return " ".join(RNG.choice(VOCABULARY, n))


LONG = words(6000)
SHARED = words(60)
TEXTS = [None, "", " \n ", "one", SHARED, SHARED, f"{words(30)} {SHARED} {words(9)}", LONG, "<|endoftext|> it's  x\n\n y",
         *(words(int(n)) for n in RNG.integers(5, 300, 40))]
ROWS = [(i if i != 3 else None, t, "a", 1) for i, t in enumerate(TEXTS)] + [(4, SHARED, "a", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, shard string, size int").repartition(3).cache()


def empty(df):
    return df.where("doc_id = -1")


def test_encoding_by_words_equals_encoding_whole_texts():
    encoder = WordEncoder(tokenizer_json())
    texts = [*TEXTS, "  a  b", "a \n b", "x\x1c y", " end ", "a　b 12 \U0001f600", "a <|endoftext|> b", "x<|endoftext|>y <|endoftext|>"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_before_marks_and_line_ends_are_encoded_once():
    encoder = WordEncoder(tokenizer_json())
    encoder.encode(["so word and word", "word"])
    given, encode = [], encoder._ids
    encoder._ids = lambda texts: given.extend(texts) or encode(texts)
    text = "word, word. word\nword and word; word!"
    assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text).ids
    assert not any("word" in t for t in given)


def test_remembered_pieces_take_bounded_memory():
    encoder = WordEncoder(tokenizer_json(), remembered=20_000)
    texts = [" ".join(f"{k}x{i}" for i in range(50)) for k in range(40)] + ["\u3042" * 30_000, "the end"]
    for text in texts:
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text).ids
    assert len(encoder.numbers) == 2


def test_wavelet_matrix_answers_like_the_plain_array():
    ids = RNG.choice([5, 9, 2, 70000, 3, 11], 3000).astype("<u4")
    matrix = wavelet.open_shard(wavelet.shard_bytes([1], [3000], ids))[2]
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 37)] == ids[::37].tolist()
    assert matrix.rank(9, 1234) == (ids[:1234] == 9).sum() and matrix.rank(4) == 0
    assert [matrix.select(11, k) for k in range(40)] == np.flatnonzero(ids == 11)[:40].tolist()


def test_token_shards_round_trip(spark, docs):
    folder = fresh_workspace(spark, "test")
    files = wavelet.write_token_shards(docs, folder, tokenizer_json(), 2, shard_tokens=3000)
    found = wavelet.read_token_shards(spark, folder, files).orderBy("start").collect()
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, ids in zip(found, WordEncoder(tokenizer_json()).encode([r[1] for r in ordered])):
        ids = np.append(ids, np.uint32(2)).astype("<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert len(found) == len(ROWS)


def test_packing_places_every_id_once_with_little_padding(docs):
    pieces = packing.pack_documents(docs, tokenizer_json(), 0, room=256).collect()
    assert sum(p["length"] for p in pieces) == sum(len(i) + 1 for i in WordEncoder(tokenizer_json()).encode([r[1] for r in ROWS]))
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in sequences.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) * 256 < 1.05 * sum(p["length"] for p in pieces) + 256
    assert packing.pack_documents(empty(docs), tokenizer_json(), 0).count() == 0


def test_shards_are_balanced_and_numbered(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit(SHARED)).otherwise(
        F.repeat(F.lit("ab "), (F.col("id") % 97).cast("int"))).alias("text"))
    rows = sharding.balance_shards(many, 7).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert rows[rows["text_crc32"] == zlib.crc32(SHARED.encode())]["shard"].nunique() > 1  # a third of all rows
    few = sharding.balance_shards(spark.range(400).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("text "), F.col("id") % 150).alias("text")), 10).toPandas()
    assert (few.groupby("text_crc32")["shard"].nunique() == 1).all() and few.groupby("shard")["size"].sum().between(
        0.9 * few["size"].sum() / 10, 1.1 * few["size"].sum() / 10).all()
    assert sharding.balance_shards(docs, 3).count() == len(ROWS)
    assert sharding.balance_shards(empty(docs), 3).count() == 0


def test_near_duplicates_and_links_equal_brute_force(spark):
    base, texts = [words(80) for _ in range(12)], []
    for i in range(150):
        changed = base[i % 12].split()
        for k in RNG.integers(0, 80, i % 4):
            changed[k] = "changed"
        texts.append(" ".join([*changed, SHARED] if i % 5 == 0 else changed))
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = [[j for j, b in enumerate(shingles) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(shingles)]
    first = list(range(150))
    for _ in range(150):
        first = [min([first[i], *(first[j] for j in near)]) for i, near in enumerate(alike)]
    got = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in got.collect()} == {
        i: (first[i], len(alike[i])) for i in range(150)}


def test_near_duplicates_of_odd_rows(docs):
    got = {(r["doc_id"], r["links"]): r["class_id"] for r in jaccard_join.similar_documents(docs).collect()}
    assert got[4, 2] == 4 and got[5, 2] == 4 and got[0, 0] == 0 and got[1, 0] == 1
    assert jaccard_join.one_of_each(docs).columns == docs.columns
    assert jaccard_join.one_of_each(docs).count() == len(ROWS) - 2
    clashing = docs.withColumnsRenamed({"shard": "_doc", "size": "text_key"})
    assert jaccard_join.one_of_each(clashing).columns == clashing.columns
    assert jaccard_join.similar_documents(empty(docs)).count() == 0


def test_repeated_passages_equal_brute_force(docs):
    got = {(r["doc_id"], r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert {(4, 60, 0), (5, 60, 60), (6, 99, 60), (None, 1, 0), (0, 0, 0)} <= got
    assert sum(r[2] for r in got) == 120


def test_contamination_is_found_with_other_numbers_and_names(spark):
    item = "A train leaves Paris at 9 hours and travels 120 km to reach the old town where Paris friends wait for it"
    other = item.replace("Paris", "Rome").replace("120", "75")
    mixed = item.replace("Paris friends", "Oslo friends")
    docs = spark.createDataFrame([(1, f"{words(7)} {item} {words(5)}"), (2, f"{words(30)} {other}"), (3, mixed), (4, words(200)),
                                  (5, None), (None, item), (6, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7]["changed_slots"] == 0 and found[2, 7]["changed_slots"] > 0
    assert {r["doc_id"] for r in decontamination.without_contamination(docs, benchmark).collect()} == {3, 4, 5, 6}


def contaminated(spark, texts, item):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    return {r["doc_id"] for r in decontamination.find_contamination(docs, benchmark).collect()}


def test_contamination_is_found_in_any_case(spark):
    item = "The ferry to Oslo was late, so Anna and Peter took the bus from Bergen and met Maria near the harbour"
    assert contaminated(spark, [f"{words(9)} {item} {words(9)}".upper(), item.lower(), words(90).upper()], item) == {0, 1}


def test_contamination_by_items_of_numbers_and_names_is_found(spark):
    sums = "Add 12 and 7 and 30, take 5 from 81, then 9 from 44, and 3 from 16 or 18 or 25"
    assert contaminated(spark, [f"{words(9)} {sums} {words(9)}", re.sub("[0-9]+", "6", sums)], sums) == {0}
    title = "How Anna Berg And Peter Lund Found The Old Map Of Maria Holm In Oslo"
    assert contaminated(spark, [f"{words(9)} {title} {words(9)}", "How Olga And Ivan Left The New Map"], title) == {0}


def test_contamination_with_longer_values_or_added_words_is_found(spark):
    item = "a van with 120 boxes goes from the port to Paris and each of the boxes there holds nine jars of plum jam"
    longer = [item.replace("120", "1,250"), item.replace("120", "3.5"), item.replace("Paris", "New York")]
    edited = [item.replace("and each", "and then each"), item.replace("goes from the port", "goes from port")]
    assert contaminated(spark, [f"{words(9)} {t} {words(9)}" for t in longer + edited] + [words(90)], item) == {0, 1, 2, 3, 4}


def test_contamination_by_short_items_is_found_at_every_place(spark):
    for item in ("who wrote the play about two old kings there", "who wrote the play about two old kings", "who wrote it then"):
        assert contaminated(spark, [f"{words(n)} {item} {words(5)}" for n in range(1, 5)] + [words(50)], item) == {0, 1, 2, 3}


def test_search_equals_brute_force(spark):
    vectors = np.round(RNG.normal(size=(300, 12)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 12), (302, []), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    got = topk_search.nearest_vectors(df, F.col("vec_id") % 50 == 0, 5, query_block=2)
    assert {tuple(r) for r in got.collect()} == want


def test_search_compares_few_pairs_exactly():
    vectors = np.floor(RNG.normal(size=(2000, 64)) / 8 * 256)
    search = topk_search.Search(np.arange(40), vectors[:40], 5)
    search.show(np.arange(2000), vectors)
    scores = (vectors[:40] @ vectors.T).astype(int)
    np.fill_diagonal(scores, topk_search.LOWEST)
    assert (search.scores == -np.sort(-scores, axis=1)[:, :5]).all()
    assert search.exact < 0.8 * 40 * 2000


def test_patterns_place_most_items_whole():
    histogram = dict(zip(*(a.tolist() for a in np.unique(RNG.integers(1, 256, 3000), return_counts=True))))
    plan = packing.Plan(histogram, 256, grain=1)
    placed = [plan.pieces(n, rank) for n, count in histogram.items() for rank in range(count)]
    assert sum(plan.taken.values()) > 0.5 * 3000
    filled = collections.Counter()
    for length, sequence, _ in (piece for pieces in placed for piece in pieces):
        filled[sequence] += length
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.98 * 256 * len(filled)


def brute_force_repeats(rows):
    """Words covered by a window of 20 that also starts earlier, per row."""
    first, gone = {}, {}
    for doc, text in sorted(rows):
        split = text.split()
        covered = gone[doc] = set()
        for at in range(len(split) - 19):
            if first.setdefault(tuple(split[at : at + 20]), (doc, at)) != (doc, at):
                covered.update(range(at, at + 20))
    return {doc: len(covered) for doc, covered in gone.items()}


def test_removed_words_equal_brute_force(spark):
    passages = [words(int(n)) for n in RNG.integers(15, 60, 8)]
    rows = [(i, " ".join(f"{words(int(RNG.integers(0, 25)))} {passages[k]}" for k in RNG.integers(0, 8, i % 4))) for i in range(80)]
    rows.append((80, " ".join(["same"] * 70)))
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r["doc_id"]: r["n_removed"] for r in got.collect()} == brute_force_repeats(rows)


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "STRETCH_BYTES", 2000)
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    folder = fresh_workspace(spark, "test")
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    assert records.rdd.getNumPartitions() > 1 and records.select("page_id").distinct().count() == 400


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (None, "u", "x")],
                                  "page_id long, url string, html string")
    folder = fresh_workspace(spark, "test")
    index = warc.write_archives(pages, folder)
    rows = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert rows[2]["payload"].decode() == "<p>é</p>" and rows[1]["refers_to"] == 2 and rows[1]["payload"] is None
    assert rows[1]["payload_bytes"] == 9 and rows[3]["payload_bytes"] == 0 and rows[None]["record_type"] == "response"
    assert warc.read_records(index.where("page_id = 2"), folder).count() == 1


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials, for this test only.
    text = 'é password=abcd1234xyz and token: "short" AKIA' + "B" * 16 + " " + "0a" * 20
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, findings string")
    found = {r["doc_id"]: [tuple(s) for s in r["findings"]] for r in secret_scan.scan_secrets(docs, None).collect()}
    assert [s[0] for s in found[1]] == ["assign", "access", "hex"] and found[1][0][1:] == (2, 22) and found[2] == found[3] == []
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, None).collect()}
    assert masked[1] == 'é [secret] and token: "short" [secret] [secret]' and masked[2] is None


def test_network_tells_random_strings_from_words():
    def example(secret):
        shown = "".join(RNG.choice(list("abcdef0123456789"), 24)) if secret else "".join(RNG.choice(VOCABULARY, 5))
        return secret_scan.characters(f"{words(4)} {shown} {words(4)}", 24)

    labels = np.arange(800) % 2
    codes = np.frombuffer(b"".join(example(k) for k in labels), np.uint8).reshape(800, -1)
    network = secret_scan.CharacterNetwork.fit(codes[:500], labels[:500])
    network.calibrate(codes[500:600], labels[500:600], 0.98)
    found = network.probability(codes[600:]) >= network.threshold
    assert found[labels[600:] == 1].mean() > 0.9 and found[labels[600:] == 0].mean() < 0.1


def test_network_learns_from_few_secrets(spark):
    # Made-up credentials, for this test only.
    rows = [(i, f"{words(20)} {'x' * 9}{words(3).replace(' ', '')} " + (f"token={i}f83kd02kxq81mz" if i % 100 == 7 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert secret_scan.train_network(docs) is not None
    assert secret_scan.train_network(docs.where("doc_id % 100 != 7")) is None


def test_network_sees_short_strings_and_all_of_long_ones():
    class Finder:
        threshold = 0.5

        def probability(self, codes):
            return np.array([float(b"Xk29fLq8" in bytes(c)) for c in codes])

    # Made-up credentials, for this test only.
    texts = ["so pwd=Xk29fLq8 it is", "q" * 200 + "Xk29fLq8" + "w" * 90, "Xk29fLq8", "plainwords here", None]
    found = secret_scan.all_findings(texts, Finder())
    assert found == [[("model", 3, 15)], [("model", 0, 298)], [("model", 0, 8)], [], []]
    for length in (8, 33, 70, 300):
        assert secret_scan.views("c" * length + " after it", 0, length)[-1][1].find(bytes(x | 128 for x in b" after it")) > 0


def test_threshold_keeps_the_wanted_recall():
    codes, labels = RNG.integers(33, 127, (600, 80)).astype(np.uint8), (np.arange(600) % 10 == 0).astype(float)
    network = secret_scan.CharacterNetwork.fit(codes[:200], labels[:200])
    network.calibrate(codes[200:], labels[200:], 0.98)
    assert (network.probability(codes[200:][labels[200:] == 1]) >= network.threshold).mean() >= 0.98


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults mark the toxic rows.
    rows = [(i, f"{words(60)} {'grumblefoot snarkwit' if i % 5 == 0 else words(2)} {words(40)}") for i in range(900)]
    docs = spark.createDataFrame([*rows, (901, None), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs.where("doc_id < 600"), labels)
    kept = {r["doc_id"] for r in toxicity.without_toxic(docs, model).collect()}
    late = range(600, 900)
    assert np.mean([(i in kept) == (i % 5 != 0) for i in late]) > 0.97 and {901, 902} <= kept


def test_network_learns_from_strings_beyond_the_starting_ones(spark):
    # Made-up credentials, for this test only.
    rows = [(i, f"{words(8)} {'plain' * 2}{i} {words(3)} token={RNG.integers(1 << 60):x}") for i in range(800)]
    docs = spark.createDataFrame([*rows, (801, None), (802, "")], "doc_id long, text string")
    texts = docs.select("text").where("text is not null")
    start = secret_scan.starting_examples(texts.selectExpr("text", "false as apart"), 30)
    assert start.groupby("secret").size().to_dict() == {0: 30, 1: 30}
    codes = np.frombuffer(b"".join(map(bytes, start["seen"])), np.uint8).reshape(60, -1)
    labels = start["secret"].to_numpy(float)
    first = secret_scan.CharacterNetwork.fit(codes, labels)
    learnt = [secret_scan.learn_from_all(texts.limit(n).coalesce(1), first, codes, labels).parameters() for n in (300, 301)]
    assert np.abs(learnt[0] - learnt[1]).max() > 1e-6

    network = secret_scan.train_network(docs, starting_strings=30)
    apart = [t for _, t in rows if zlib.crc32(t.encode()) % 4 == 0]
    seen, secret = secret_scan.examples(apart)
    counted = secret_scan.count_scores(spark.createDataFrame([(t,) for t in apart * 2], "text string"), network)
    assert counted.groupby("secret")["strings"].sum().to_dict() == {0: 2 * (~secret).sum(), 1: secret.sum()}
    missed = (network.probability(seen[secret]) < network.threshold).sum()
    assert missed == int(0.02 * (secret.sum() - 1)) > 0


def test_each_step_sees_both_kinds_and_every_string_is_learnt():
    recent = [np.full((5, 80), k, np.uint8) for k in (254, 255)]
    plain = np.repeat(np.arange(250, dtype=np.uint8), 4)[:, None].repeat(80, 1)
    steps = list(secret_scan.balanced_steps([plain, plain[:0]], recent, np.random.default_rng(0)))
    assert all({0.0, 1.0} == set(labels) for _, labels, _ in steps)
    assert np.bincount(np.concatenate([c[:, 0] for c, _, _ in steps]), minlength=256)[:250].min() == 4


def test_strings_of_one_text_do_not_show_the_next():
    texts = ["abcdefgh", None, "é ijklmnopq", "short", "r" * 90]
    seen = secret_scan.all_views(texts)
    each = [(i, at, codes) for i, t in enumerate(texts) for at, codes in secret_scan.views(t or "", *((2, 11) if i == 2 else (0, len(t or ""))))]
    assert list(zip(seen.text, seen.at, map(bytes, seen.codes))) == each and [e[:2] for e in each] == [(0, 0), (2, 2), (4, 0), (4, 32), (4, 64)]


def test_pipeline_hands_long_texts_to_workers_in_small_batches(spark, docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    long = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    try:
        corpus_pipeline.pack(spark, docs, "")
        assert long.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5_000_000
        spark.conf.set(setting, 1_000_000)
        corpus_pipeline.pack(spark, docs, "")
        assert spark.conf.get(setting) == "1000000"
    finally:
        spark.conf.unset(setting)

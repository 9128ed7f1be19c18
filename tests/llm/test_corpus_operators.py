"""Corpus operators on small made-up texts, against plain Python versions of the same rules."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from actigrid.llm import byte_pairs, components, decontamination, language, language_model, near_duplicates, quality, samples, toxicity, url_rules, vector_search, warc
from actigrid.llm.tables import new_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def shingle_set(text: str | None) -> set:
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, None) for k, t in enumerate(texts)], DOCS)


def edited(random_: random.Random, text: list[str], edits: int) -> str:
    text = list(text)
    for _ in range(edits):
        text[random_.randrange(len(text))] = f"w{random_.randrange(10**6)}"
    return " ".join(text)


def odd_texts(seed: int) -> list[str | None]:
    """Made-up texts: families of near copies, exact copies, short, empty and null ones."""
    r = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "One", "one", "a b c", "A b  c", "x " * 4000]
    for _ in range(8):
        base = [f"b{r.randrange(10**6)}" for _ in range(r.choice([12, 60, 150]))]
        texts += [edited(r, base, r.choice([0, 0, 1, 2, 3, 5])) for _ in range(12)]
    return texts


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 5)  # so that groups span several tasks
    texts = odd_texts(1)
    sets, low = [shingle_set(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = {r.doc_id: r[1:] for r in near_duplicates.near_duplicates(documents(spark, texts), percent=85).collect()}
    assert got == {k: (len(sets[k]), low[k], low[k] == k) for k in range(len(texts))}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 51), (7, 7), (None, 3)], "node long, low long")
    assert {tuple(r) for r in components.components(links).collect()} == {(k, 0) for k in range(41)} | {(50, 50), (51, 50)}


def test_items_are_found_inside_long_documents(spark):
    r = random.Random(2)
    item = [f"q{k}" for k in range(30)]
    filler = [f"f{r.randrange(10**6)}" for _ in range(5000)]
    texts = [" ".join(filler + item + filler), " ".join(filler), " ".join(item[:15]), " ".join(item[:28]).upper(), None, ""]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (None, "a b")], "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), items).collect()
    assert {(x.doc_id, x.item_id, x.shared_shingles) for x in found} == {(0, 1, 26), (3, 1, 24)}
    assert {x.doc_id for x in decontamination.without_items(documents(spark, texts), items).collect()} == {1, 2, 4, 5}


def test_url_verdicts(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://xexample.com/en/", "ftp://b.net/fr/x#y", "http://net/es", "no url", None, "", "https://spam-farm.example.org/a"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] + [(0, urls[0]), (None, urls[1])], "page_id long, url string")
    rules = [*url_rules.SITE_RULES, url_rules.word_rule("block", "spam"), url_rules.UrlRule("^$", "block", ())]
    got = sorted((str(r.page_id), r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == sorted([
        ("0", "www.example.com/en/", "allow"), ("0", "www.example.com/en/", "allow"), ("1", "example.com/en/", "block"), ("None", "example.com/en/", "block"),
        ("2", "com/", "allow"), ("3", "net/fr/", "block"), ("4", None, "allow"), ("5", None, "block"), ("6", None, "block"), ("7", None, "block"), ("8", None, "block"),
    ])


@pytest.mark.parametrize("run, statement, table", [
    (vector_search.nearest_embeddings, vector_search.NEAREST_EMBEDDINGS_SQL, "embeddings"),
    (warc.archive_round_trip, warc.ARCHIVE_SQL, "pages"),
])
def test_jobs_equal_their_sql(spark, small, run, statement, table):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW {table} AS FROM '{small}/{table}.parquet'")
    assert sorted(map(str, map(tuple, run(spark, small).collect()))) == sorted(map(str, db.execute(statement).fetchall()))


def test_search_with_ties_and_odd_vectors(spark):
    rows = [(k, [1, 2]) for k in range(50)] + [(60, None), (61, [None, 1]), (62, [5]), (63, []), (None, [9, 9])]
    points = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.top_k(points, points.where("vec_id in (0, 60, 62)"), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 5), (0, 2, 2, 5), (0, 3, 3, 5)]


def test_records_belong_to_the_range_they_start_in(spark):
    pages = spark.createDataFrame([(k, None if k % 7 == 0 else f"http://x/{k}", None if k == 3 else "é" * (k * 40)) for k in range(60)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    written = warc.archived(pages, folder)
    for size in (50, 1000, 1 << 20):
        read = {r.record_id: bytes(r.payload).decode() for r in warc.read_archives(written, folder, range_bytes=size).collect()}
        assert read == {f"urn:page:{k}": "" if k == 3 else "é" * (k * 40) for k in range(60)}


def test_archives_are_read_by_several_tasks_and_rows_without_an_id_come_back(spark, tmp_path):
    rows = [(k or None, "http://x", f"{k} " + "y" * 2000) for k in range(40)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    read = warc.archive_round_trip(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert {r.page_id for r in read} == {None, *range(1, 40)} and len(read) == 40
    assert len({r.task for r in read}) > 1


def test_tokens_equal_the_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.rank_bytes()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=table, special_tokens={})
    r = random.Random(3)
    parts = ["a", "Bc", "'s", "'ll", "'", " ", "  ", "\n", "\r\n", "12", "é", "日本", "!?", "😀", "<|endoftext|>"]
    texts = [None, "", "a" * 20_000, " " * 5000, *("".join(r.choices(parts, k=r.randrange(30))) for _ in range(300))]
    encoded = byte_pairs.encode_texts(documents(spark, texts), ranks)
    for row in encoded.collect():
        expected, text = library.encode_ordinary(texts[row.doc_id] or ""), texts[row.doc_id] or ""
        assert (row.ids, row.n_tokens) == (expected, len(expected))
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_pairs.decode_ids(encoded, ranks).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_digest_of_the_text_comes_from_the_tokens():
    """A codec that remembers a wrong token for a word decodes to another text."""
    own = byte_pairs.codec(byte_pairs.rank_bytes())
    batch = pa.record_batch([[1], ["made up"]], ["id", "text"])
    run = byte_pairs._round_trip(byte_pairs.rank_bytes(), True)
    right = next(run([batch]))
    own.tokens = [own.tokens[0]] * len(own.tokens)
    wrong = next(run([batch]))
    own.forget()
    assert right.column("decoded_sha256")[0].as_py() == hashlib.sha256(b"made up").hexdigest()
    assert right.column("decoded_sha256") != wrong.column("decoded_sha256")


def test_search_with_a_query_that_repeats(spark):
    points = spark.createDataFrame([(0, [99, 99])] * 10 + [(k, [k, 0]) for k in range(1, 50)], "vec_id long, vector array<long>").coalesce(1)
    got = vector_search.top_k(points, points.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 49, 4851), (0, 2, 48, 4752), (0, 3, 47, 4653)]


def test_a_very_long_text_does_not_end_the_sample(spark, monkeypatch):
    monkeypatch.setattr(samples, "SAMPLE_BYTES", 1_500_000)
    first = spark.range(20).orderBy(F.xxhash64(F.lit(11), "id")).first().id
    rows = [(k, "x" * (2_000_000 if k == first else 10), 1) for k in range(20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert samples.labelled_sample(labelled, "doc_id", "text").num_rows == 19


def test_short_items_are_found_inside_long_documents(spark):
    texts = ["x " * 50 + "Blue  whale song" + " y" * 50, "blue whale", "whale song blue", "a blue whale", "song"]
    items = spark.createDataFrame([(1, "blue whale song"), (2, "blue whale"), (3, "song")], "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), items).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(0, 1), (0, 2), (0, 3), (1, 2), (2, 3), (3, 2), (4, 3)}


def test_tokens_of_texts_with_nul_characters(spark):
    """Made-up texts that differ only in NUL characters, together in one task."""
    texts = ["!", "!\0", "!\0\0", "a ", "a \0", "\0", "", "12345678", "12345678\0"]
    encoded = byte_pairs.encode_texts(documents(spark, texts).coalesce(1), byte_pairs.rank_bytes())
    assert {r.doc_id: r.decoded_sha256 for r in encoded.collect()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in enumerate(texts)}


def test_rows_without_an_id_or_with_the_same_one_are_judged_by_themselves(spark):
    long = " ".join(f"w{k}" for k in range(30))
    rows = [(5, long), (3, long), (3, long), (None, long), (None, "other words"), (7, "other"), (7, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(3, long), *rows[4:]], key=str)
    items = spark.createDataFrame([(None, long), (1, "a b c d e f")], "item_id long, text string")
    assert sorted(map(tuple, decontamination.without_items(docs, items).collect()), key=str) == sorted(rows[4:6], key=str)


def test_classifiers_on_held_out_documents(spark, medium):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    scored = [r for r in quality.document_quality(spark, medium).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id].quality for r in scored) >= 0.95 * len(scored)
    scored = [r for r in toxicity.document_toxicity(spark, medium).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id].toxic for r in scored) >= 0.85 * len(scored)
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    found = [r for r in language.document_languages(spark, medium).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in found) >= 0.98 * len(found)


@pytest.mark.parametrize("texts", [[], [None, "", "1 2 !", "x" * 300_000]])
def test_scores_of_empty_and_odd_tables(spark, texts):
    docs = documents(spark, texts)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = quality.quality_scores(docs, quality.quality_model(docs, labels)).collect()
    toxic = toxicity.toxicity_scores(docs, toxicity.toxicity_model(docs, labels)).collect()
    spoken = {r.doc_id: r.lang_pred for r in language.predicted_languages(docs, language.language_model(docs)).collect()}
    likely = {r.doc_id: (r.n_words, r.log_prob <= 0) for r in language_model.pseudo_likelihood(docs).collect()}
    assert len(good) == len(toxic) == len(spoken) == len(likely) == len(texts)
    assert all(0 <= r.score <= 1 for r in [*good, *toxic])
    if texts:
        assert spoken == {0: "und", 1: "und", 2: "und", 3: "en"}
        assert likely == {0: (0, True), 1: (0, True), 2: (3, True), 3: (1, True)}
    assert near_duplicates.near_duplicates(docs).count() == len(texts)


def test_likely_words_score_higher(spark):
    texts = ["the cat sat on the mat today"] * 200 + ["mat the on sat cat today the"]
    scores = {r.doc_id: r.mean_log_prob for r in language_model.pseudo_likelihood(documents(spark, texts)).collect()}
    assert scores[0] > scores[200]


def test_every_word_is_scored_by_its_neighbours(spark):
    """Made-up pairs of words: more of them than there are common words, each pair always together."""
    pairs = [(f"left{k}", f"right{k}") for k in range(150)]
    texts = [f"{a} {b}" for a, b in pairs] * 40 + [f"{pairs[k][0]} {pairs[k - 1][1]}" for k in range(150)]
    scores = {r.doc_id: r.mean_log_prob for r in language_model.pseudo_likelihood(documents(spark, texts)).collect()}
    assert sum(scores[k] > scores[6000 + k] + 0.5 for k in range(150)) >= 140


def test_probabilities_sum_to_one():
    """The codes that may stand between four given ones, under a network with random weights."""
    random = np.random.default_rng(5)
    network = language_model.Network(random.integers(0, 10**5, language_model.OUTSIDE))
    for table in network.tables[2:]:
        table += random.normal(size=table.shape)
    found = [network.run(np.array([3, language_model.OUTSIDE, own, 1, 99]), False)[0] for own in range(language_model.OUTSIDE)]
    assert abs(np.exp(found).sum() - 1) < 1e-4


def test_word_counts_share_out_a_code(spark, monkeypatch):
    """Words listed in memory and words joined in Spark get the same scores."""
    random_ = random.Random(3)
    docs = documents(spark, [" ".join(f"w{int(random_.paretovariate(0.4)) % 9000}" for _ in range(60)) for _ in range(80)])
    one = {r.doc_id: r.log_prob for r in language_model.pseudo_likelihood(docs).collect()}
    monkeypatch.setattr(language_model, "LISTED", 50)
    other = {r.doc_id: r.log_prob for r in language_model.pseudo_likelihood(docs).collect()}
    assert one.keys() == other.keys() and all(abs(one[k] - other[k]) < 1e-3 for k in one)


def test_tokenizer_folder_is_named_by_the_environment():
    assert os.path.isfile(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))

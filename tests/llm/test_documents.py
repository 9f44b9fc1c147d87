"""The text operators against plain versions on small tables; all texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from sensorflow.llm.decontamination import find_benchmark_text
from sensorflow.llm.near_duplicates import group_near_duplicates, groups
from sensorflow.llm.packing import Rooms, pack, pack_documents
from sensorflow.llm.quality_model import learn_quality, quality_model_report
from sensorflow.llm.quality_rules import COUNTS, learn_rules, quality_rules_report, text_counts
from sensorflow.llm.sharding import byte_size, shard_by_bytes
from sensorflow.llm.toxicity import learn_toxicity, toxicity_report
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, shard int, score double"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, copies, a very long text, and columns named like results."""
    rng = random.Random(4)
    base = [rng.choice(["sun", "rain", "Wind", "snow", "fog", "ice", "über"]) + str(rng.randrange(40)) for _ in range(120)]
    texts = [None, "", "  \n\t", "one", "One", "a b", " ".join(base), " ".join(base), " ".join(base[:-3]), " ".join(base[30:]),
             "line one\nline one\n\nlast & least #1", " ".join(base * 200), "a b c\x1cd <|endoftext|> don't STOP!!"]
    return spark.createDataFrame([(i, t, 7, 0.5) for i, t in enumerate(texts)] + [(None, "one", 1, None)], DOCS).repartition(3).cache()


def test_counts(odd_docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))

    rows = odd_docs.select("text", text_counts(F.col("text")).alias("c")).collect()
    assert len(rows) == 14
    for row in rows:
        assert tuple(row.c[name] for name in COUNTS[:5]) == plain(row.text)


def test_rules_catch_junk_and_keep_good_text(spark):
    labels = spark.read.parquet(f"{sf_dir('0.01')}/labels.parquet")
    rows = quality_rules_report(spark, sf_dir("0.01")).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_rules_keep_the_same_texts_in_one_pass(spark):
    folder = sf_dir("0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
    rules = learn_rules(counted, spark.read.parquet(f"{folder}/labels.parquet"))
    kept = docs.where(rules.keeps(F.col("text"))).select("doc_id")
    assert sorted(kept.collect()) == sorted(quality_rules_report(spark, folder).where("kept").select("doc_id").collect())


def test_rules_without_labels_or_rows(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    counted = odd_docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
    assert learn_rules(counted, none).forest is None
    assert learn_rules(counted.limit(0), none).most == 1.0


def test_shards_are_contiguous_and_even(spark, odd_docs):
    rng = random.Random(1)
    rows = spark.createDataFrame([(i, rng.choice([1, 5, 90])) for i in range(3000)], "at int, size int").repartitionByRange(7, "at")
    found = shard_by_bytes(rows, 5).orderBy("at").toPandas()
    total = found["size"].sum()
    assert found["shard"].is_monotonic_increasing
    assert all(abs(b - total / 5) <= 90 for b in found.groupby("shard")["size"].sum())
    assert all((own["slot"].to_numpy() == np.arange(len(own))).all() for _, own in found.groupby("shard"))
    odd = shard_by_bytes(odd_docs.withColumn("size", byte_size(F.col("text"))), 3)
    assert odd.count() == 14 and odd.columns == ["doc_id", "text", "score", "size", "shard", "slot"]
    assert shard_by_bytes(rows.limit(0), 5).count() == 0


def groups_by_force(rows, percent=80):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(8)
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()]
    for family in range(4):  # chains of edits around the limit of similarity
        words = [f"w{rng.randrange(500)}" for _ in range(80)]
        for _ in range(60):
            copy = list(words)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(80)] = f"x{rng.randrange(10 ** 6)}"
            rows.append((len(rows) + 100, " ".join(copy)))
            words = copy if rng.random() < 0.1 else words
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chains_of_links_stay_whole(spark):
    rng, nodes, links, want = random.Random(2), [], [], {}
    for length in (5, *range(5, 61)):  # the first in order, the others in random order
        chain = [len(nodes) + i for i in range(length)]
        if nodes:
            rng.shuffle(chain)
        pairs = [(min(p), max(p)) for p in zip(chain, chain[1:])]
        nodes += [(n, min([n, *(a for a, b in pairs if b == n)])) for n in chain]
        links += pairs
        want |= dict.fromkeys(chain, min(chain))
    found = groups(spark.createDataFrame(nodes, "node long, root long"), spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == want


def test_near_duplicates_keep_version_histories_together(spark):
    rng, rows = random.Random(12), []
    for history in range(40):  # made-up texts, each with a few words of the one before it changed
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
        for version in range(30):
            rows.append((history * 30 + version, " ".join(words)))
            for place in rng.sample(range(200), 10):
                words[place] = f"w{rng.randrange(10 ** 6)}"
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: group for k, (_, group) in groups_by_force(rows).items()}


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    assert group_near_duplicates(odd_docs).count() == 14
    assert group_near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_without_unique_ids(spark):
    rows = [(None, "a text of its own"), (None, "told twice without ids"), (None, "told twice without ids"), (5, "delivered two times"),
            (5, "delivered two times"), (7, "one id for"), (7, "two other texts"), (None, "known by one id"), (9, "known by one id"), (8, "known by one id")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = drop_near_duplicates(spark, docs.repartition(3), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({*rows[:2], *rows[3:4], *rows[5:7], rows[9]}, key=str)


def test_benchmark_text_equals_brute_force(spark):
    rng = random.Random(3)
    text = lambda n, more=(): " ".join(rng.choices(["a", "b", "c,", "D", *more], k=n))
    items = [(str(i), text(rng.choice([0, 2, 3, 5, 8, 14]))) for i in range(12)] + [(None, "a b d d a"), ("0", None)]
    docs = [(i, text(rng.choice([0, 4, 30, 60]), ("x", "y"))) for i in range(200)] + [(200, None)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    got = {r.doc_id: r.benchmark for block in (10 ** 6, 20) for r in find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"),
        window=5, block_words=block).collect()}
    for key, text in docs:
        own, hits, names = words(text), set(), set()
        for name, body in items:
            item = words(body)
            size = min(5, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hits |= set(range(i, i + size))
                    names |= {name} - {None}
        assert (got[key].n_words, got[key].hits, got[key]["items"]) == (len(own), sorted(hits), sorted(names))


def test_hit_passages_are_cut(spark):
    item = " ".join(f"word{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"Before it. {item.upper()}! After."), (2, "clean"), (3, None)], "doc_id long, text string")
    found = find_benchmark_text(docs, spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert dict(found.select("doc_id", "benchmark.rest").collect()) == {1: "Before it. ! After.", 2: None, 3: None}


def test_long_passages_are_cut_whatever_their_share(spark):
    items = [("long", " ".join(f"long{i}" for i in range(40))), ("short", " ".join(f"short{i}" for i in range(20)))]
    own = " ".join(f"own{i}" for i in range(1000))
    docs = spark.createDataFrame([(1, f"{own} {items[0][1]}"), (2, f"{own} {items[1][1]}"), (3, f"{items[1][1]} {own} {items[0][1]} end")], "doc_id long, text string")
    found = find_benchmark_text(docs, spark.createDataFrame(items, "item_id string, text string"), min_percent=7)
    assert dict(found.select("doc_id", "benchmark.rest").collect()) == {1: f"{own} ", 2: None, 3: f"{items[1][1]} {own}  end"}


def test_tightest_room_is_taken():
    rng, rooms, plain = random.Random(6), Rooms(64), []
    for sequence in range(3000):
        room, size = rng.randrange(1, 65), rng.randrange(1, 65)
        rooms.add(room, sequence)
        plain.append(room)
        found, want = rooms.take(size), min((r for r in plain if r >= size), default=None)
        assert (found and found[0]) == want
        if want:
            plain.remove(want)


def test_ids_of_letters_that_leave_marks_behind(spark):
    text = "BELEDİYESİ. İ! İstanbul, (İ) i̇. Straße. ŉ."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = b"".join(r["ids"] for r in pack_documents(docs, VOCABULARY).orderBy("start").collect())
    assert np.frombuffer(ids, "<u4").tolist() == [*Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids, 1]


def test_packing_is_a_round_trip(spark, odd_docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in odd_docs.collect())
    pieces = pack_documents(odd_docs, VOCABULARY, capacity=64, round_bytes=2000).toPandas()
    docs = []
    for _, own in pieces.assign(doc_id=pieces["doc_id"].fillna(-1)).groupby("doc_id"):
        own = own.sort_values("start")
        assert (own["start"].to_numpy() == np.cumsum([0, *own["length"][:-1]])).all()
        docs.append(np.frombuffer(b"".join(own["ids"]), "<u4").tolist())
    assert sorted(docs) == want
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"].to_numpy() == np.cumsum([0, *own["length"][:-1]])).all() and own["length"].sum() <= 64
    assert pack([], 8) == []


@pytest.mark.parametrize("report, label, accuracy", [(quality_model_report, "quality", 0.95), (toxicity_report, "toxic", 0.97)])
def test_held_out_accuracy(spark, report, label, accuracy):
    folder = sf_dir("0.1")
    rows = report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert len(rows) > 800 and rows["score"].between(0, 1).all()
    assert (rows["predicted"] == rows[label]).mean() > accuracy
    assert all((zlib.crc32(str(k).encode()) % 4 == 2) for k in rows["doc_id"])


def test_swapped_terms_keep_the_score(spark):
    """One group is named in most toxic sentences of the training rows, another in clean ones."""
    rng, rows = random.Random(5), []
    for i in range(1500):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.8 if toxic else 0.05) else "hindus"
        rows.append((i, f"{group} came {rng.choice(['zork', 'blarg']) if toxic and rng.random() < 0.8 else 'home'} {rng.randrange(99)}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([("muslims came home",), ("hindus came home",)], "text string")
    gaps = []
    for fairness in (10.0, 0.0):
        model = learn_toxicity(docs.drop("toxic"), docs.drop("text"), fairness=fairness)
        first, second = (r[0] for r in neutral.select(model.score(F.col("text"))).collect())
        gaps.append(abs(first - second))
    assert gaps[0] < 0.1 < 0.4 < gaps[1]


def test_forms_of_a_term_count_like_the_term(spark):
    """Made-up sentences in which one group's plural stands mostly in toxic ones."""
    rng, rows = random.Random(7), []
    for i in range(1500):
        toxic = i % 3 == 0
        group = "lesbians" if rng.random() < (0.8 if toxic else 0.05) else "hindus"
        rows.append((i, f"{group} came {rng.choice(['zork', 'blarg']) if toxic and rng.random() < 0.8 else 'home'} {rng.randrange(99)}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    texts = ["lesbians came home", "lesbian came home", "hindus came home", "hindu came home", "refugees came home", "blarg came home"]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(model.score(F.col("text"))).collect()]
    assert max(scores[:5]) - min(scores[:5]) < 0.1 and scores[5] > 0.5


def test_models_of_odd_tables(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(13)], "doc_id long, quality int, toxic int")
    for learn in (learn_toxicity, learn_quality):
        for docs, marks in ((odd_docs, labels), (odd_docs, labels.limit(0)), (odd_docs.limit(0), labels)):
            scores = [r[0] for r in odd_docs.select(learn(docs, marks).score(F.col("text"))).collect()]
            assert len(scores) == 14 and all(0 <= s <= 1 for s in scores)
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r[0] for r in find_benchmark_text(odd_docs, none).select("benchmark.rest").distinct().collect()] == [None]
    assert find_benchmark_text(odd_docs.limit(0), none).count() == pack_documents(odd_docs.limit(0), VOCABULARY).count() == 0

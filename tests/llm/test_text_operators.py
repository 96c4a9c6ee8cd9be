"""Operators on documents against plain Python, with odd rows: null, empty, repeated and very long texts."""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talkreach.llm.decontamination import benchmark_overlaps, without_benchmark
from talkreach.llm.encoding import tokenizer_file
from talkreach.llm.jaccard_join import one_of_each_group, segment_keys, similar_documents, size_bands
from talkreach.llm.language_mixture import document_languages
from talkreach.llm.line_templates import drop_recurring_lines
from talkreach.llm.packing import pack
from talkreach.llm.quality_labels import good_documents, quality_scores
from talkreach.llm.token_planes import read_file, read_token_files, write_file, write_token_files
from talkreach.llm.toxicity import toxic_words, with_toxicity, without_toxic

ODD = [None, "", " ", "\n\n", "a", "a  b\tc d\n\n\ne", "don't, STOP!! “ça”…", "x" * 5000]


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w)} if 0 < len(w) < size else {tuple(w[k:k + size]) for k in range(len(w) - size + 1)}


def brute_components(texts, size, threshold):
    sets, part = [shingles(t, size) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            old, new = max(part[a], part[b]), min(part[a], part[b])
            part = [new if p == old else p for p in part]
    return [(len(s), p) for s, p in zip(sets, part)]


@pytest.mark.parametrize("size, threshold", [(4, 85), (5, 80)])
def test_similarity_join_equals_all_pairs(docs_of, words, size, threshold):
    texts = list(ODD)
    for n in (3, 12, 40, 150, 400):
        base = words(n).split()
        for k in range(12):  # each copy differs a little more, around the threshold
            copy = list(base)
            for j in range(k):
                copy[(j * 37 + k) % n] = "zz"
            texts.append(" ".join(copy))
    chapter = words(900)  # long texts that share most, but not enough, of their words
    texts += [f"{chapter} {words(150 + 12 * k)}" for k in range(12)]
    passage = words(60)
    texts += [f"{passage} {words(k)}" for k in range(3, 30)] + [texts[20], texts[20].upper()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs_of(texts), size, threshold).collect()}
    assert [got[k] for k in range(len(texts))] == brute_components(texts, size, threshold)


@pytest.mark.parametrize("low, high", [(3, 12), (12, 60), (60, 200), (300, 700)])
def test_sets_with_nothing_in_common_hardly_meet(low, high):
    rng = np.random.default_rng(1)
    sizes = rng.integers(low, high, 1500)
    rows = np.repeat(np.arange(1500), sizes)
    ids = rng.integers(0, 1 << 52, len(rows)).astype(np.uint64)
    keys, entries = segment_keys(ids, rows, sizes, np.arange(1500), 80, size_bands(80))
    key, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    indexed, asked = (np.bincount(at, weights=entries & bit) > 0 for bit in (1, 2))
    assert len(np.unique(entries[(indexed & asked & (n > 1))[at]] >> 2)) <= 5


def test_one_of_each_group_stays_once(docs_of, words):
    a, b = words(50), words(50)
    docs = docs_of([a, b, a, a + " end", None, None, ""])
    kept = one_of_each_group(docs.unionByName(docs.where("doc_id < 2")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6]
    assert one_of_each_group(docs.limit(0)).collect() == []


def test_benchmark_passages_are_found_and_clean_documents_left(spark, docs_of, words):
    items = [words(n) for n in (20, 45, 60)] + [None, "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[1].split()
    changed[::9] = ["other"] * len(changed[::9])
    texts = [f"{words(90)}. {items[0].upper()}! {words(30)}", words(15) + " " + " ".join(changed), words(400), items[2][: len(items[2]) // 2], *ODD]
    got = {(r.doc_id, r.item_id, r.doc_word) for r in benchmark_overlaps(docs_of(texts), benchmark).collect()}
    assert {(d, i) for d, i, _ in got} == {(0, 0), (1, 1), (3, 2)} and (0, 0, 90) in got
    kept = without_benchmark(docs_of(texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, *range(4, len(texts))]
    assert without_benchmark(docs_of(texts), benchmark.limit(0)).count() == len(texts)


def test_short_benchmark_items_are_found_wherever_words_are_replaced(spark, docs_of, words):
    items = [words(n) for n in range(7, 20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, known = [words(300), items[0].rsplit(" ", 1)[0]], []
    for k, item in enumerate(items):
        n = len(item.split())
        for count in range(1 + (n >= 8) + (n >= 12)):
            for places in combinations(range(n), count):
                changed = ["other" if j in places else w for j, w in enumerate(item.split())]
                known.append((len(texts), k, n - count))
                texts.append(f"{words(5)} {' '.join(changed)} {words(5)}")
    got = {(r.doc_id, r.item_id, r.n_equal) for r in benchmark_overlaps(docs_of(texts), benchmark).collect()}
    assert got == set(known)


def test_recurring_lines_stay_in_their_first_document(docs_of, words):
    long, notice = words(60), "Posted by user 17 on 2020-01-03 at noon"
    other = long.split()
    other[50] = "else"
    texts = [f"{long}\nown line one here\n{notice}", f"own line two there\n{long}\n", f"{' '.join(other)}\nlast line of mine",
             notice.replace("17", "9"), "x y", "x y", None, "", f"{words(30)}\n{words(30)}"]
    docs = docs_of(texts)
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_recurring_lines(docs.unionByName(docs.where("doc_id = 0"))).collect()}
    assert got == {0: (texts[0], 0), 1: ("own line two there\n", 1), 2: ("last line of mine", 1), 3: ("", 1),
                   **{k: (texts[k], 0) for k in range(4, 9)}}
    assert drop_recurring_lines(docs.limit(0)).collect() == []


def test_different_rows_of_numbers_stay(docs_of):
    wide = " ".join(["0"] * 15)
    texts = ["12 34 56\n1,5 2,5 3,5", "7 8 9\n1,5 2,5 3,5", f"{wide} 1", f"{wide} 2", "2020-01-03 10:00 login 17", "2020-01-04 11:30 login 9"]
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs_of(texts)).collect()}
    assert got == {**dict(enumerate(texts)), 1: "7 8 9"}


def test_packing_is_an_exact_round_trip(docs_of, words):
    texts = [*ODD, *(words(k * 7) + "." for k in range(60)), words(3000)]
    path, docs = tokenizer_file("byte_bpe_50k.json"), docs_of(texts)
    tokenizer, rows = Tokenizer.from_file(path), pack(docs.repartition(5), path, length=256).collect()
    rows.sort(key=lambda r: (r.doc_id, r.start))
    for k, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == k]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] and {r.doc_tokens for r in own} == {len(ids)}
    ends = sorted((r.sequence_id * 256 + r.offset, r.length) for r in rows)
    assert ends[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(ends, ends[1:]))
    assert all(r.offset + r.length <= 256 for r in rows)
    assert pack(docs.limit(0), path).collect() == []


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_are_an_exact_round_trip(spark, docs_of, words, scratch_dir, bits):
    texts = [*ODD, *(words(k * 5) for k in range(40))]
    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(docs_of(texts).repartition(3), path, f"{scratch_dir}/files", bits=bits)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/files").collect())
    start, tokenizer = 0, Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    wide = np.arange(70000, dtype="<u4") * 60000
    back = read_file(write_file(wide, np.array([4, 9]), np.array([1, 69999]), 3, bits) + b"\n")
    assert (back[0] == wide).all() and back[1].tolist() == [4, 9] and back[2].tolist() == [1, 69999]


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    test = docs.where("doc_id % 4 = 1 and lang is not null")
    got = document_languages(test, docs.where("doc_id % 4 != 1")).join(test.withColumnRenamed("lang", "known"), "doc_id")
    assert got.where("lang = known").count() >= 0.97 * got.count()
    assert got.where("score < 0 or score > 1").isEmpty()


def test_mixtures_and_texts_without_letters(docs_of, words):
    a, b = "der die und nicht ein ich " * 20, "los que una para con el " * 20
    teach = docs_of([a, b]).withColumn("lang", F.expr("if(doc_id = 0, 'de', 'es')"))
    got = {r.doc_id: r for r in document_languages(docs_of([a, b, a + b, None, "", "12 …— 34", "und"]), teach).collect()}
    assert [got[k].lang for k in (0, 1, 3, 4, 5, 6)] == ["de", "es", "und", "und", "und", "de"]
    assert {x.lang for x in got[2].languages} == {"de", "es"} and all(0.4 < x.share < 0.6 for x in got[2].languages)
    assert got[5].score == 0 and {r.lang for r in document_languages(docs_of([a]), teach.limit(0)).collect()} == {"und"}


def test_learned_quality_agrees_with_labels(spark, docs_of):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    rated = quality_scores(docs).join(labels.where("quality is not null"), "doc_id")
    assert rated.where("kept = (quality = 1)").count() >= 0.95 * rated.count()
    assert good_documents(docs).columns == docs.columns
    odd = {r.doc_id: r.kept for r in quality_scores(docs_of(ODD)).collect()}
    assert len(odd) == len(ODD) and not odd[0] and not odd[1]
    assert quality_scores(docs.limit(0)).collect() == []


def test_good_documents_keep_null_and_repeated_ids(docs_of, spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text")
    one_id = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, 7))
    kept = good_documents(docs.unionByName(one_id)).groupBy("text").count()
    assert kept.count() > 800 and kept.where("count % 2 = 1").isEmpty()


def test_toxic_documents_are_found_by_what_labels_teach(spark, docs_of, words):
    # The insults and the labels are made up for this test.
    texts = [f"{words(30)} {'blorfing snarp' if k % 10 == 0 else 'friendly'} {words(30)}" for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(200)] + [(250, None)], "doc_id long, toxic int")
    docs = docs_of([*texts, None, "", "Snarp! BLORFING."])
    learned = toxic_words(docs, labels)
    assert {r.doc_id for r in with_toxicity(docs, learned).where("toxic").collect()} == {*range(0, 300, 10), 302}
    kept = without_toxic(docs, learned)
    assert kept.columns == docs.columns and kept.count() == 303 - 31
    assert without_toxic(docs, toxic_words(docs, labels.where("toxic = 0"))).count() == 303


def test_held_out_toxic_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    learned = toxic_words(docs, labels.where("doc_id % 4 != 1"))
    judged = with_toxicity(docs, learned).join(labels.where("doc_id % 4 = 1").withColumnRenamed("toxic", "known"), "doc_id")
    n = {(r.known, r.toxic): r["count"] for r in judged.groupBy("known", "toxic").count().collect()}
    assert n[1, True] >= 0.85 * (n[1, True] + n[1, False]) and n.get((0, True), 0) <= 0.01 * n[0, False]


def test_filters_keep_columns_of_any_name_and_rows_without_an_id(spark, docs_of, words):
    texts = [words(60), words(60), words(60)]
    docs = docs_of([*texts, texts[0]]).select("doc_id", "text", *(F.lit(k).alias(c) for k, c in enumerate(
        ("_doc", "_toxic", "_quality", "quality", "toxic", "_version", "version", "lines", "_dropped"))))
    docs = docs.unionByName(docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long")))
    benchmark = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    learned = toxic_words(docs, spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int"))
    for found, n in ((good_documents(docs), 6), (without_toxic(docs, learned), None), (without_benchmark(docs, benchmark), 5),
                     (drop_recurring_lines(docs).drop("dropped_lines"), 6), (one_of_each_group(docs), 5)):
        assert found.columns == docs.columns and (n is None or found.count() == n)
        assert {tuple(r)[2:] for r in found.collect()} <= {tuple(range(9))}


def test_texts_in_more_than_four_languages(docs_of):
    """Six made-up languages, each with letters of its own; one text has equal parts of five."""
    spoken = [" ".join(a + b + c for a in letters for b in letters for c in letters)
              for letters in ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]]
    training = docs_of(spoken).withColumn("lang", F.concat(F.lit("l"), "doc_id"))
    row, = document_languages(docs_of([" ".join(spoken[:5])]), training).collect()
    assert sorted(x["lang"] for x in row["languages"]) == ["l0", "l1", "l2", "l3", "l4"]

"""Each operator on small made-up rows, compared with a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starwright.llm import bpe, exact_dedup, fingerprints, jaccard, language, links, mixing, quality, samples, substrings, toxicity, urls
from tests.llm.conftest import LONG, ODD, rows, words


def test_encoding_equals_the_public_tokenizer_and_decodes_back(odd, empty):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = {token: i for i, token in enumerate(bpe.read_ranks())}
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict((i, t or "") for i, t, _, _ in ODD)
    for r in bpe.decode(bpe.encode(odd)).collect():
        ids = known.encode_ordinary(texts[r["doc_id"]])
        assert r["token_ids"] == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r["decoded"] == texts[r["doc_id"]].encode()
    codec, draw = bpe.Codec(bpe.read_ranks()), random.Random(3)
    made = ["".join(draw.choice(" \n\t\u2003a1.'s\u00e9") for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(made, codec.encode(made)):
        assert ids == b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text)), repr(text)
    assert bpe.encode(empty).count() == 0


def test_a_second_delivery_meets_the_first_ones_state(spark, tmp_path):
    arrivals, state = str(tmp_path / "arrivals"), str(tmp_path / "state")

    def deliver(rows):
        spark.createDataFrame(rows, "digest string, doc_id long, location string").coalesce(1).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema("digest string, doc_id long, location string").parquet(arrivals)
        return {tuple(r) for r in exact_dedup.update_index(stream, state).collect()}

    assert deliver([("a", 5, "f1"), ("a", 7, "f1"), ("b", 6, "f1")]) == {("a", 5, "f1", 2), ("b", 6, "f1", 1)}
    assert deliver([("a", 9, "f2"), ("b", 2, "f2"), ("c", 1, "f2")]) == {("a", 5, "f1", 3), ("b", 2, "f2", 2), ("c", 1, "f2", 1)}


def test_exact_copies(odd, empty):
    found = {r["doc_id"]: r for r in exact_dedup.find_copies(odd).collect()}
    assert len(found) == len(ODD)
    groups: dict[str, list[int]] = {}
    for i, text, _, _ in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(ids), len(ids), i == min(ids))
            assert r["digest"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.find_copies(empty).count() == 0


def test_texts_with_one_digest_are_compared_in_full(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "cd"), (5, "xyz")], "doc_id long, text string")
    found = exact_dedup.find_copies(docs, digest=lambda text: F.length(text).cast("string"))
    assert rows(found, "doc_id", "keep_id", "group_size") == [(1, 1, 2), (2, 2, 2), (3, 1, 2), (4, 2, 2), (5, 5, 1)]


def test_a_later_delivery_is_compared_with_the_texts_of_earlier_ones(spark, tmp_path):
    # Made up: texts of one length share a digest, so only their bytes tell them apart.
    deliveries = [[(5, "same text"), (7, "ab"), (8, None)], [(3, "same  text"), (6, "cd"), (9, "ab"), (10, "new"), (10, "new")]]
    paths = [str(tmp_path / f"delivery{n}") for n in range(2)]
    for path, made in zip(paths, deliveries):
        spark.createDataFrame(made, "doc_id long, text string").write.parquet(path)
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):
        index = str(tmp_path / f"index-{digest.__name__.strip('<>')}")
        exact_dedup.find_copies(spark.read.parquet(paths[0]), digest, index=index)
        for _ in range(2):  # adding a delivery again changes nothing
            found = exact_dedup.find_copies(spark.read.parquet(paths[1]), digest, index=index, earlier=spark.read.parquet(paths[0]))
            assert rows(found, "doc_id", "keep_id", "group_size", "kept") == sorted(
                [(3, 3, 2, True), (6, 6, 1, True), (9, 7, 2, False), (10, 10, 2, True), (10, 10, 2, True)], key=str)
        kept = {r["doc_id"]: r["keep_location"] for r in found.collect()}
        where = spark.read.parquet(paths[0]).select("doc_id", "_metadata.file_path", "_metadata.row_index").where("doc_id = 7").first()
        assert tuple(kept[9]) == (where["file_path"], where["row_index"])


def test_repeated_passages(odd, empty):
    seen: set[tuple] = set()
    expected = []
    for i, text, _, _ in ODD:
        own = words(text)
        windows = [tuple(own[k : k + substrings.WINDOW]) for k in range(len(own) - substrings.WINDOW + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(substrings.WINDOW)}
        seen.update(windows)
        expected.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    found = substrings.remove_repeats(odd)
    assert rows(found, "doc_id", "n_words", "n_removed", "kept") == sorted(expected, key=str)
    assert sum(e[2] for e in expected) == 180
    assert substrings.remove_repeats(empty).count() == 0


def test_jaccard_components(spark, odd, empty):
    draw, made = random.Random(5), [(i, t) for i, t, _, _ in ODD]
    base = [f"v{i}" for i in range(120)]
    for i in range(100, 160):  # near copies around the threshold
        own = list(base)
        for _ in range(draw.randint(0, 5)):
            own[draw.randrange(len(own))] = f"n{draw.random()}"
        made.append((i, " ".join(own)))
    sets = []
    for i, text in made:
        own = [w.lower() if w.isascii() else w for w in words(text)]
        sets.append((i, {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()))
    root = {i: i for i, _ in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    found = jaccard.join_similar(spark.createDataFrame(made, "doc_id long, text string"))
    assert rows(found, "doc_id", "n_shingles", "component_id") == sorted(((i, len(s), top(i)) for i, s in sets), key=str)
    assert len({top(i) for i, _ in sets}) < len(sets) - 20
    assert jaccard.join_similar(empty).count() == 0
    assert jaccard.join_similar(odd).count() == len(ODD)


def test_the_pipeline_drops_texts_that_share_four_fifths(spark):
    text = [f"w{i}" for i in range(1000)]
    made = [(1, text), (2, text + [f"new{i}" for i in range(220)]), (3, text + [f"more{i}" for i in range(300)])]  # 0.82 and 0.77 of text 1
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in made], "doc_id long, text string")
    assert rows(corpus_pipeline.drop_near_copies(spark, docs, ""), "doc_id") == [(1,), (3,)]


def test_the_pipeline_drops_copies_by_row(spark):
    # Made up: repeated rows, copies without an id, and ids with two texts.
    made = [(1, LONG), (1, LONG), (2, "own text"), (None, "own text"), (None, "no id"), (None, "no id"), (3, LONG), (3, "one id, two texts"), (4, "only here")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    left = [(1, LONG), (2, "own text"), (3, "one id, two texts"), (4, "only here"), (None, "no id")]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert rows(stage(spark, docs, ""), "doc_id", "text") == sorted(left, key=str)
        assert stage(spark, docs.limit(0), "").columns == docs.columns


def test_the_pipeline_mixes_by_row(spark):
    # Made up: half of the rows have no id, and some have no source or text.
    made = [(i if i % 2 else None, "w " * (i % 50 + 1) if i % 97 else None, "ab"[i % 3 == 0] if i % 11 else None) for i in range(1200)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    taken = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert mixed.columns == docs.columns and taken == pytest.approx(1.5 * sum(len(words(t)) for _, t, _ in made), rel=0.03)


def test_the_pipeline_as_a_whole(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs, _, _ = _labelled(spark, [("en", "thesaond", ""), ("de", "schtieru", "")], 200)
    docs = docs.select("doc_id", "text", F.col("label").alias("lang"), F.lit("web").alias("source"))
    odd_rows = [(1, "1 2 3 !", "en", None), (2, None, None, "web"), (None, "the same soot and sand " * 4, "en", "web"), (None, "the same soot and sand " * 4, "en", "web")]
    docs.unionByName(spark.createDataFrame(odd_rows, "doc_id long, text string, lang string, source string")).write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    kept = {r["doc_id"] for r in found}
    assert kept - {None} <= set(texts) and len(kept) > 150 and all(r["n_tokens"] > 0 for r in found)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    assert rows(links.components(chain), "doc_id", "component_id") == sorted(
        [(i, 0) for i in range(41)] + [(99, 99), (100, 99)], key=str)


def test_fingerprints_follow_edits(spark, odd, empty):
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(odd).collect()}
    ordered = sorted(ODD, key=lambda r: -r[0])
    for (i, text, _, _), (_, following, _, _) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[2]["fingerprint"] == found[3]["fingerprint"] == "0" * fingerprints.SLOTS
    draw = random.Random(9)
    text = " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(300))
    near, far = text[:500] + "!" + text[500:], "".join(draw.sample(text, len(text)))
    groups = fingerprints.near_copies(spark.createDataFrame([(1, text), (2, near), (3, far), (4, None)], "doc_id long, text string"))
    assert rows(groups, "doc_id", "group_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_near_copies_are_found_as_by_comparing_all_pairs(spark):
    # Made up: random texts, each with versions that differ from it by more and more edits.
    draw, made = random.Random(12), []
    for _ in range(80):
        text = [draw.choice("abcdefghijklmnopqrstuvwxyz     ") for _ in range(draw.randint(200, 2000))]
        for edits in (0, 1, 3, 8):
            own = list(text)
            for _ in range(edits):
                own[draw.randrange(len(own))] = draw.choice(["", "x", "yz"])
            made.append((len(made), "".join(own)))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    prints = np.array([list(r["fingerprint"]) for r in fingerprints.fingerprint(docs).orderBy("doc_id").collect()])
    group = dict(rows(fingerprints.near_copies(docs), "doc_id", "group_id"))
    alike = [(a, b) for a in range(len(made)) for b in range(a) if (prints[a] == prints[b]).mean() >= 0.8]
    assert len(alike) > 200
    assert sum(group[a] == group[b] for a, b in alike) >= 0.95 * len(alike)
    assert all(a // 4 == b // 4 for a, b in group.items())


def test_near_copies_meet_in_a_band_with_unrelated_documents(spark, monkeypatch):
    draw, slots = random.Random(8), np.random.default_rng(31)
    shared, *others = [slots.choice(fingerprints.SLOTS, fingerprints.BAND_SLOTS, False).tolist() for _ in range(fingerprints.BANDS)]
    apart = {next(i for i in band if i not in shared) for band in others}  # a change here leaves the first band alone in common
    made = []
    for i in range(101):
        first = ["0" if k in shared else draw.choice("0123456789abcdef") for k in range(fingerprints.SLOTS)]
        made.append((2 * i, "".join(first)))
        if i:
            made.append((2 * i + 1, "".join("1" if k in apart and c != "1" else "2" if k in apart else c for k, c in enumerate(first))))
    monkeypatch.setattr(fingerprints, "fingerprint", lambda docs: docs.select("doc_id", F.lit(9).alias("n_chars"), F.col("text").alias("fingerprint")))
    groups = fingerprints.near_copies(spark.createDataFrame(made, "doc_id long, text string"))
    assert rows(groups, "doc_id", "group_id") == sorted(((i, i // 2 * 2) for i, _ in made), key=str)


def test_mix_reaches_its_targets(spark, odd, empty):
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, "w " * draw.randint(1, 200), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    first = rows(mixed, "doc_id", "size", "source_size", "target", "taken")
    assert first == rows(mixing.mix_sources(docs), "doc_id", "size", "source_size", "target", "taken")
    totals = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert sum(r["target"] for r in totals) == pytest.approx(1.5 * sum(r["size"] for r in totals))
    for r in totals:
        assert r["target"] <= 2 * r["size"] + 1e-6 and r["taken"] == pytest.approx(r["target"], rel=0.03)
    assert all(r[4] <= 2 * r[1] for r in first)
    assert mixing.take(docs, mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(odd).count() == len(ODD) and mixing.mix_sources(empty).count() == 0


def test_url_rules_and_features(spark):
    made = [(1, "http://A.Example.net/en/x?a=1", "a.example.net", "/en/x", "example.net/en/", "allow"),
            (2, "https://x.net/de", "x.net", "/de", "net/", "block"), (3, "ftp://example.com/de/#t", "example.com", "/de/", "example.com/de/", "block"),
            (4, "http://w.org/fr/1", "w.org", "/fr/1", "org/fr/", "allow"), (5, "http://notexample.com/de/", "notexample.com", "/de/", None, None),
            (6, None, "", "", None, None), (7, "example.net/en/", "", "", None, None), (8, "http://x.net?q://z", "x.net", "", None, None)]
    pages = spark.createDataFrame([r[:2] for r in made], "page_id long, url string").withColumn("host", F.lit("other"))
    found = {r["page_id"]: r for r in urls.judge(pages).collect()}
    for i, _, host, path, rule, verdict in made:
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict if verdict else found[i]["verdict"] in ("allow", "block")
    assert urls.judge(pages.limit(0)).count() == 0


def _labelled(spark, kinds, n=300):
    """Made-up documents of random words from each kind's letters and markers, half of each held back for scoring."""
    draw, made = random.Random(6), []
    for i in range(n):
        label, letters, marker = kinds[i % len(kinds)]
        text = [("".join(draw.choice(letters) for _ in range(draw.randint(2, 7)))) for _ in range(80)]
        if marker:
            text[draw.randrange(80)] = marker
        made.append((i, " ".join(text), label))
    docs = spark.createDataFrame(made, "doc_id long, text string, label string")
    return docs, docs.where("doc_id % 4 < 2").select("doc_id", "label"), {i: label for i, _, label in made if i % 4 >= 2}


def test_languages_are_told_apart(spark, odd, empty):
    docs, known, held = _labelled(spark, [("en", "thesaond", ""), ("de", "schtieru", ""), ("fr", "queloai\u00e9", "")])
    model = language.fit(docs.join(known.select("doc_id"), "doc_id"))
    found = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert sum(found[i]["lang_pred"] == label for i, label in held.items()) >= 0.97 * len(held)
    told = {r["doc_id"]: r["lang_pred"] for r in language.predict(odd, model).collect()}
    assert {i for i, name in told.items() if name == "und"} == {2, 3, 5, 11}
    assert language.keep_known(odd, model, 0.0).columns == odd.columns
    assert {r["lang_pred"] for r in language.predict(odd, language.fit(empty.select("doc_id", "text", F.col("lang").alias("label")))).collect()} == {"und"}


def test_toxic_texts_are_found(spark, odd, empty):
    docs, known, held = _labelled(spark, [("0", "thesaond", ""), ("1", "thesaond", "scoundrel"), ("0", "thesaond", "gardener")])
    model = toxicity.fit(docs, known)
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert sum((found[i] >= toxicity.THRESHOLD) == (label == "1") for i, label in held.items()) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.score(empty, toxicity.fit(empty, known.limit(0))).count() == 0


def test_poor_texts_score_low(spark, odd, empty):
    docs, known, held = _labelled(spark, [("1", "thesaond", ""), ("0", "th%$#*!&", ""), ("1", "thesaond", "")])
    model = quality.fit(docs, known, rounds=150)
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert sum((found[i] >= quality.THRESHOLD) == (label == "1") for i, label in held.items()) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, model).collect())
    assert quality.score(empty, quality.fit(empty, known.limit(0))).count() == 0


def test_quality_depends_on_the_text_alone(spark):
    texts = ["a\tb c", "\n" * 300 + "next one", "  lead and trail \n\n", "", None, "w " * 250, "\n", "last"]
    docs, known, _ = _labelled(spark, [("1", "thesaond", ""), ("0", "th%$#*!&", "")], 60)
    model = quality.fit(docs, known, rounds=50)
    made = list(enumerate(texts))
    whole, turned = ({i: s for i, s in quality.score(spark.createDataFrame(m, "doc_id long, text string").coalesce(1), model).collect()} for m in (made, made[::-1]))
    alone = {i: quality.score(spark.createDataFrame([(i, t)], "doc_id long, text string"), model).first()["score"] for i, t in made}
    assert whole == pytest.approx(alone) and turned == pytest.approx(alone)


def test_samples_are_bounded_and_reach_rare_labels(spark):
    # Made up: one id on 300 rows, a text over the limit, nulls, and a label with two texts.
    made = [(7, "again", "a")] * 300 + [(i, f"text {i}", "a") for i in range(100, 900)] + [(1, "rare", "b"), (2, "rarer", "b"), (3, "x" * 70_000, "b"), (None, "no id", "a"), (4, None, "a"), (5, "no label", None)]
    rows_ = spark.createDataFrame(made, "doc_id long, text string, label string")
    found = samples.sample_per_label(rows_, 60).to_pylist()
    assert {1, 2} <= {r["doc_id"] for r in found} and len(found) <= 60 and not {None, 3, 4, 5} & {r["doc_id"] for r in found}
    told = samples.labelled_sample(rows_.select("doc_id", "text"), rows_.select("doc_id", "label"), 5000).to_pylist()
    assert [r["doc_id"] for r in told] == [1, 2, 7, *range(100, 900)]

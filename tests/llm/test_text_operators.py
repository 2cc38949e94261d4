"""The text operators against brute force, round trips and held-out labels,
on small invented rows with nulls, empty texts, repeats and clashing columns."""

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsmill.llm import (bpe, decontamination, exact_dedup, language_model, line_dedup, near_dedup, quality,
                          token_files, toxicity, urls)
from newsmill.llm.packed import Places
from newsmill.session import fresh_dir

DOCS = "doc_id long, text string, score string"
SYLLABLES = "ka lo mi ren tu sha vel dor pin gus été ñu".split()


def prose(seed, words):
    """Invented words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated, very long and special texts; a column named like a result."""
    texts = [None, "", " \n\t", "One two", "One  two", prose(1, 40), prose(1, 40), prose(2, 20_000),
             "a<|endoftext|>b  ", "don't 'tis\n\n x  y 日本語 😀", "x" * 3000, None]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_places_find_what_was_added():
    keys = np.unique(np.random.default_rng(1).integers(1, 1 << 63, 900).astype(np.uint64))
    table = Places(10)
    table.add(keys)
    assert (table.find(keys) == np.arange(len(keys))).all()
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_places_grow_with_need():
    keys = np.unique(np.random.default_rng(2).integers(1, 1 << 63, 5000).astype(np.uint64))
    table = Places(4)
    for part in np.array_split(keys, 3):
        table.add(part)
    assert (table.find(keys) == np.arange(len(keys))).all()
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_ids_equal_the_library_and_decode_back(odd, none):
    from tokenizers import Tokenizer

    vocabulary = bpe.read_vocabulary()
    whole = Tokenizer.from_str(vocabulary)
    encoded = bpe.encode_texts(odd, vocabulary)
    for r in encoded.collect():
        assert r.ids == whole.encode(r.text or "", add_special_tokens=False).ids
    back = rows_by_id(bpe.decode_ids(encoded.drop("text"), vocabulary))
    assert all(back[r.doc_id].text == (r.text or "") for r in odd.collect())
    assert bpe.encode_texts(none, vocabulary).count() == 0


def test_token_files_give_every_id_back(spark, odd, none):
    vocabulary = bpe.read_vocabulary()
    ids = {r.doc_id: r.ids + [2] for r in bpe.encode_texts(odd, vocabulary).collect()}
    files = token_files.write_token_files(odd, vocabulary, fresh_dir(spark, "ids"), end_id=2, file_ids=500)
    got = sorted(token_files.read_token_files(files).collect())
    starts = itertools.accumulate((len(ids[i]) for i in range(len(ids))), initial=0)
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(i, s, len(ids[i])) for i, s in zip(range(len(ids)), starts)]
    assert token_files.read_token_files(token_files.write_token_files(none, vocabulary, fresh_dir(spark, "ids"), 2)).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1, 5], [9] * 256, list(range(0, 3000, 7)) + [50256] * 3])
def test_packed_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    held = token_files.TokenFile(token_files.encode_file(ids, np.array([0, len(ids)]), np.array([1]), np.array([True])))
    assert (held.ids() == ids).all()
    assert (held.ids(len(ids) // 3, len(ids) // 2) == ids[len(ids) // 3:len(ids) // 2]).all()


def test_exact_duplicates_match_brute_force(spark, odd, none):
    groups = {}
    for r in odd.collect():
        key = re.sub(r"[\x20\x09-\x0d]", "", r.text or "")
        groups.setdefault(key, []).append((-len(r.text or ""), r.doc_id))
    got = rows_by_id(exact_dedup.exact_duplicates(odd, fresh_dir(spark, "digests")))
    for key, members in groups.items():
        for _, i in members:
            assert got[i][1:] == (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(key.encode()).hexdigest())
    assert exact_dedup.exact_duplicates(none, fresh_dir(spark, "digests")).count() == 0


def test_near_duplicates_match_brute_force(spark, odd, none):
    base = prose(3, 60).split()
    texts = [" ".join(w if j != i % 60 else f"new{i}" for j, w in enumerate(base)) for i in range(30)]
    chain = [" ".join(base[i:] + prose(4, 40).split()[:i]) for i in range(0, 40, 3)]
    docs = odd.unionByName(spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(texts + chain)], DOCS))
    sets = {}
    for r in docs.collect():
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0d]+", r.text or "")]
        sets[r.doc_id] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    got = rows_by_id(near_dedup.near_duplicates(docs, fresh_dir(spark, "near"), size=2))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), parent[i]) for i in sets}
    assert near_dedup.near_duplicates(none, fresh_dir(spark, "near")).count() == 0


def test_near_misses_are_not_all_compared(spark):
    """Variants of one text, most just too different to be linked: no link is lost, and few other pairs are compared."""
    pick, base = random.Random(5), prose(80, 120).split()

    def variant(words, seed, edits):
        places = set(pick.sample(range(len(words)), edits))
        return [f"new{seed}x{i}" if i in places else w for i, w in enumerate(words)]

    texts = [base] + [variant(base, i, pick.randint(4, 22)) for i in range(1, 200)]
    texts += [variant(texts[i], 1000 + i, 3) for i in range(1, 200, 9)]
    docs = spark.createDataFrame([(i, " ".join(t), "") for i, t in enumerate(texts)], DOCS)
    held = [set(zip(t, t[1:])) for t in texts]
    similar = lambda a, b: 100 * len(held[a] & held[b]) >= 80 * len(held[a] | held[b])
    component = [0 if similar(0, i) else i for i in range(len(texts))]
    apart = [(b, a) for a, b in itertools.combinations(range(len(texts)), 2) if component[a] != component[b]]
    sets = near_dedup.shingle_sets(docs, 2, "text", ["doc_id"]).withColumnRenamed("doc_id", "node")
    nodes = spark.createDataFrame([(0, i, c) for i, c in enumerate(component)], "low long, node long, component long")
    pairs = {tuple(r) for r in near_dedup.open_pairs(nodes, sets, 80, fresh_dir(spark, "near")).collect()}
    links = {p for p in apart if similar(*p)}
    assert len(links) > 10 and links <= pairs
    assert len(pairs) < 0.1 * len(apart)


def test_benchmark_phrases_match_brute_force(spark, odd, none):
    item, short = prose(5, 25), "only five words stand here"
    loud = re.sub("[a-z]", lambda m: m[0].upper(), " ".join(item.split()[3:15]))
    texts = [f"before {item} after", loud, " ".join(item.split()[3:12]), f"{short}, {short}", item + " " + item]
    docs = odd.unionByName(spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(texts)], DOCS))
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (1, item), (10, item)], "item_id long, text string")
    got = rows_by_id(decontamination.find_phrases(docs, items, keep=["doc_id"]))
    assert [(got[100 + i].n_hit, got[100 + i]["items"]) for i in range(5)] == [
        (25, ["1", "10"]), (12, ["1", "10"]), (0, []), (10, ["2"]), (50, ["1", "10"])]
    assert all(got[i].n_hit == 0 for i in range(12)) and got[0].n_words == 0
    assert rows_by_id(decontamination.drop_phrases(docs, items))[100].text == "before  after"
    assert decontamination.find_phrases(none, items).count() == 0
    assert decontamination.drop_phrases(odd, items.limit(0)).count() == odd.count()


def test_fingerprints_are_the_smallest_of_their_neighbours(spark):
    texts = [prose(90, 200), " ".join(["ka lo"] * 40), prose(91, 25), prose(92, 24), "", prose(93, 3)]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "uid long, rank long, text string")
    prints = line_dedup.joined(line_dedup.hashes(F.col("text")), 13, F.xxhash64)
    due = {(r.uid, min(range(at, at + 13), key=lambda i: (r.all[i] >> 31, i)))
           for r in docs.select("uid", prints.alias("all")).collect() for at in range(len(r.all) - 12)}
    assert {(r.uid, r.position) for r in line_dedup.fingerprints(docs, 13, 13).collect()} == due


def test_a_word_repeated_on_and_on_has_few_fingerprints(spark):
    """All copies of the repeated word go, up to where the texts part, and few fingerprints are kept for it."""
    texts = [f"{prose(95, 30)} {'ka ' * 2000}{prose(96, 30)}", f"{prose(97, 30)} {'ka ' * 1500}{prose(98, 30)}", "lo " * 24 + "mi"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "uid long, rank long, text string")
    assert line_dedup.fingerprints(docs, 13, 13).count() < 300
    got = rows_by_id(line_dedup.drop_repeated_lines(docs.selectExpr("uid doc_id", "text")))
    assert got[1].text == f"{prose(97, 30)} {prose(98, 30)}" and got[2].removed == 0
    assert got[0].text.startswith(prose(95, 30)) and got[0].text.endswith(prose(96, 30)) and got[0].removed > 1900


def test_later_copies_of_passages_go(spark, odd, none):
    sentences = [prose(20 + i, 9) + ". " for i in range(8)]
    passage, own = "".join(sentences), [prose(40 + i, 30) + ".\n" for i in range(4)]
    docs = spark.createDataFrame([(1, own[0] + passage, ""), (2, own[1] + passage + own[2], ""), (3, own[3] + sentences[0], ""),
                                  (4, passage, ""), (5, None, "")], DOCS)
    got = rows_by_id(line_dedup.drop_repeated_lines(docs))
    assert [got[i].text for i in range(1, 6)] == [own[0] + passage, own[1] + own[2], own[3] + sentences[0], "", None]
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert line_dedup.drop_repeated_lines(odd).columns == ["doc_id", "text", "score", "removed"]


def test_copies_go_wherever_they_start_and_end(spark):
    """A passage inside one sentence, between other marks, and one of just enough words; one word less stays."""
    long, least = prose(60, 55).split(" "), prose(61, 25)
    parts = [prose(70 + i, 12) for i in range(12)]
    docs = [f"{parts[0]} {' '.join(long)} {parts[1]}", f"{parts[2]} {' '.join(long)} {parts[3]}", f"{parts[4]}! {'; '.join(long)}? {parts[5]}",
            f"{parts[6]}\n\n{'; '.join(long)}? {parts[7]}", f"{parts[8]} {least} {parts[9]}", f"{parts[10]} {least} {parts[11]}",
            f"{parts[1]} {least.rsplit(' ', 1)[0]} {parts[0]}"]
    got = rows_by_id(line_dedup.drop_repeated_lines(spark.createDataFrame([(i, t, "") for i, t in enumerate(docs)], DOCS)))
    assert [got[i].text for i in range(7)] == [docs[0], f"{parts[2]} {parts[3]}", docs[2], f"{parts[6]}\n\n{parts[7]}",
                                               docs[4], f"{parts[10]} {parts[11]}", docs[6]]
    assert [got[i].removed for i in range(7)] == [0, 55, 0, 55, 0, 25, 0]


def test_only_what_stood_together_before_goes(spark):
    """Words are numbers, so a text is a list of ranges; every deleted word must lie in 25 words that some earlier text holds in a row."""
    quotes = [[(1, 20)], [(11, 30)], [(1, 30)]]  # the third repeats no 25 words of either
    pick = random.Random(11)
    for _ in range(150):
        starts = [(pick.randrange(300, 900), pick.choice([8, 20, 26, 40, 60, 120])) for _ in range(pick.randint(1, 4))]
        quotes.append([(a, a + n) for a, n in starts])
    texts = [[w for a, b in own for w in range(a, b + 1)] for own in quotes]
    found = rows_by_id(line_dedup.drop_repeated_lines(spark.createDataFrame([(i, " ".join(f"w{w}" for w in t), "x") for i, t in enumerate(texts)], DOCS)))
    assert found[2].removed == 0
    seen, long, due, done = set(), set(), 0, 0
    for i, words in enumerate(texts):
        repeated, must = set(), set()
        for at in range(len(words) - 24):
            if tuple(words[at:at + 25]) in seen:
                repeated.update(range(at, at + 25))
            if tuple(words[at:at + 50]) in long:
                must.update(range(at, at + 50))
        within = {tuple(words[at:at + 25]) for at in range(len(words) - 24)}
        left = [int(w[1:]) for w in found[i].text.split()]
        assert found[i].removed == len(words) - len(left)
        if len(set(words)) == len(words):
            gone = {at for at, w in enumerate(words) if w not in set(left)}
            assert gone <= repeated
            due, done = due + len(must), done + len(must & gone)
        seen |= within
        long |= {tuple(words[at:at + 50]) for at in range(len(words) - 49)}
    # Where a fingerprint first stood in a still shorter quote, a few words between two runs may stay.
    assert due > 2000 and done > 0.97 * due


def test_a_score_depends_on_its_own_text_alone(spark, odd):
    docs = odd.union(spark.createDataFrame([(100 + i, prose(i, 5 + i) + " again again", "x") for i in range(60)], DOCS))
    model = quality.fit_quality(docs.selectExpr("text", "double(doc_id % 2) label").filter("text is not null"))
    together = rows_by_id(quality.score_quality(docs.coalesce(1).orderBy(F.desc("doc_id")), model, keep=["doc_id"]))
    apart = rows_by_id(quality.score_quality(docs.repartition(40, "doc_id"), model, keep=["doc_id"]))
    assert together.keys() == apart.keys()
    assert max(abs(together[i].score - apart[i].score) for i in apart) < 1e-5


def test_exceptions_take_no_longer_for_many_hits():
    lexicon = toxicity.Lexicon({" bad": 2.0, " worse ": 3.0}, {" not bad ", " bad "})
    automaton, pick = lexicon.automaton(), random.Random(2)
    for _ in range(200):
        text = " " + " ".join(pick.choices(["bad", "not", "badly", "worse", "so"], k=12)) + " "
        found = list(automaton.iter(text))
        spared = [(end - size, end) for end, (size, _, spare) in found if spare]
        weight = sum(w for end, (size, w, _) in found if w and not any(a <= end - size and end <= b for a, b in spared))
        assert lexicon.features([text], automaton)[0, 0] == pytest.approx(np.log1p(weight))
    began = time.time()
    lexicon.features([" not bad worse" * 50_000 + " "], automaton)
    assert time.time() - began < 5


def test_the_word_baseline_equals_brute_force(spark, odd, none):
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(50, "One two two  THREE"), (51, "three two")], "doc_id long, text string"))
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    for training in (docs.filter("doc_id % 2 = 0"), docs.limit(0)):
        counts = language_model.corpus_counts(training, 16).persist()
        found = rows_by_id(language_model.score_texts(docs, counts, 16, fresh_dir(spark, "scores")))
        known = Counter(w for r in training.collect() for w in words(r.text))
        total = sum(known.values())
        for row in docs.collect():
            own, got = words(row.text), found[row.doc_id]
            assert (got.n_tokens, got.n_known, got.train_tokens) == (len(own), sum(w in known for w in own), total)
            assert got.base_score == pytest.approx(sum(np.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in own))
    assert language_model.score_texts(none, counts, 16, fresh_dir(spark, "scores")).count() == 0


def test_labels_are_learned(spark, odd, none):
    """Insults here are placeholders made up for the test."""
    good = [(i, prose(i, 50), 0.0) for i in range(120)]
    bad = [(i, prose(i, 30) + f" grumblefink{i % 5} " + prose(-i, 20), 1.0) for i in range(120, 200)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, label double")
    lexicon = toxicity.learn_lexicon(labelled.select("text", "label"))
    scores = rows_by_id(toxicity.score_toxicity(spark.createDataFrame([(1, "GRUMBL3F1NKX " + prose(7, 40), ""), (2, prose(8, 40), ""), (3, None, "")], DOCS), lexicon))
    assert scores[1].score > 0.5 > max(scores[2].score, scores[3].score)
    assert toxicity.score_toxicity(odd, toxicity.learn_lexicon(labelled.limit(0).select("text", "label"))).agg(F.max("score")).first()[0] < 0.01

    junk = [(i, "### ".join([prose(i, 1)] * 60), 0.0) for i in range(200, 280)]
    marked = spark.createDataFrame([(i, t, 1.0) for i, t, _ in good] + junk, "doc_id long, text string, label double")
    model = quality.fit_quality(marked.select("text", "label"))
    tried = spark.createDataFrame([(1, prose(999, 60), ""), (2, "### ".join(["kalo"] * 50), "")], DOCS)
    found = rows_by_id(quality.score_quality(tried, model))
    assert found[1].score > 0.7 > 0.3 > found[2].score
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.score_quality(none, quality.fit_quality(marked.limit(0).select("text", "label"))).count() == 0


def test_language_model_is_a_distribution(spark, odd):
    texts = spark.createDataFrame([(i, prose(i, 80), "") for i in range(40)], DOCS)
    stored = fresh_dir(spark, "counts")
    language_model.corpus_counts(texts, 4).write.parquet(stored)
    counts = spark.read.parquet(stored)
    model = language_model.ContextModel(language_model.Corpus(counts).levels)
    for context in (0, 0x61, 0x6B616C, 0x7A7A7A7A7A):
        after = np.arange(256, dtype=np.uint64) | np.uint64(context << 8)
        assert 0.9 < (10 ** model._log_probability(after)).sum() <= 1.0001
    got = rows_by_id(language_model.score_texts(odd, counts, 4, fresh_dir(spark, "parts")))
    assert len(got) == 12 and got[0].n_tokens == 1 and got[0].score < 0
    assert got[5].score / got[5].n_tokens > got[10].score / 3000


def test_rare_contexts_count_like_common_ones(spark, odd, monkeypatch):
    stored = fresh_dir(spark, "counts")
    language_model.corpus_counts(spark.createDataFrame([(i, prose(i, 80), "") for i in range(40)], DOCS), 4).write.parquet(stored)
    counts, scores = spark.read.parquet(stored), []
    for share in (0, 0.001):
        monkeypatch.setattr(language_model, "SHARE", share)
        got = rows_by_id(language_model.score_texts(odd, counts, 4, fresh_dir(spark, "parts")))
        scores.append([got[i].score for i in range(12)] + [got[i].base_score for i in range(12)])
    assert np.allclose(*scores)


def test_rules_come_before_the_url_model(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.NET/en/x?q#f"), (2, "http://a.net/de"), (3, "x"), (4, None), (5, "http://b.org/fr/"),
                                   (6, "https://cheap-casino-pills.example/buy"), (7, "http://notnet/")], "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages, urls.RULES, urls.fit_urls(urls.BLOCKED, urls.ALLOWED)).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [got[i].rule for i in range(2, 8)] == ["net/", None, None, "org/fr/", None, None]
    assert got[6].verdict == "block" and (got[3].host, got[4].path) == ("", "")


def test_one_row_of_each_group_stays(spark):
    """Rows delivered twice, and copies without an id."""
    docs = spark.createDataFrame([(1, prose(1, 60), ""), (1, prose(1, 60), ""), (None, prose(2, 60), ""), (None, prose(2, 60), ""),
                                  (3, prose(3, 60), "")], DOCS)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted(prose(i, 60) for i in (1, 2, 3))


def test_pipeline_keeps_the_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "ids"]
    assert docs.count() * 0.5 < out.count() < docs.count()


def test_each_stage_catches_its_case_and_keeps_all_columns(spark):
    """A toxic, a repeating, a copied and a contaminated document among the given ones, with columns named like the stages' own."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    given = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = {r.doc_id for r in labels.filter("toxic = 1").collect()}
    phrase = spark.read.parquet(f"{folder}/benchmark.parquet").filter(F.size(F.split("text", " ")) > 20).first().text
    made = [(9001, prose(1, 90)), (9002, f"{prose(2, 30)} {prose(1, 90)} {prose(3, 30)}"), (9003, prose(4, 300)), (9004, prose(4, 300) + " ka"),
            (9005, f"{prose(5, 40)} {phrase} {prose(6, 40)}")]
    docs = given.union(spark.createDataFrame(made, "doc_id long, text string"))
    names = "score uid rank edges removed short items spans n_hit kept __row component_id n_shingles hit held_out".split()
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    before = rows_by_id(docs)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        left[name] = rows_by_id(out)
        assert all(row[c] == before[i][c] for i, row in left[name].items() for c in names), name
    clean = {r.doc_id for r in labels.filter("toxic = 0").collect()}
    # So few labelled documents teach only the most common terms.
    assert len(toxic - left["toxicity"].keys()) > 0.5 * len(toxic) and len(clean & left["toxicity"].keys()) > 0.99 * len(clean)
    assert left["line dedup"][9002].text.split() == f"{prose(2, 30)} {prose(3, 30)}".split()
    assert left["line dedup"][9001].text == prose(1, 90)
    assert 9003 in left["near duplicates"] and 9004 not in left["near duplicates"]
    assert phrase not in left["decontamination"][9005].text and prose(5, 40) in left["decontamination"][9005].text

"""The filter audit, the prefix trie and the licence scan against brute force,
on small rows made up for these tests."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsmill.llm import filter_audit, licenses, prefix_trie
from newsmill.llm.license_rules import phrase_rules, stock_rules
from newsmill.session import fresh_dir

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit(docs, labels):
    """Run every order of the filters on (doc_id, text, part)."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    good, toxic = ({row[0] for row in labels if row[at] == 1 and row[0] is not None} for at in (1, 2))
    parts = defaultdict(list)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and i > first[text]}
        parts[part or ""].append((fails, i in good, i in toxic))
    out = {}
    for part, rows in parts.items():
        share, steps = Counter(), {}
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[0][f]], [r for r in left if not r[0][f]]
                share[f] += len(gone)
                steps[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[0][f] for r in rows) - len(gone),
                    sum(r[0][f] and sum(r[0].values()) == 1 for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)]
        out |= {key: (*counts, share[key[1][key[2] - 1]]) for key, counts in steps.items()}
    return out


def test_the_audit_equals_running_every_order(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "a b a b a", "ONE Two", "x|y", " ".join(map(str, range(250))), "é " * 300, " ".join(map(str, range(220))) + " #"]
    docs = [(i, pick.choice(texts), pick.choice(["p", "p", "q", "", None])) for i in range(120)] + [(7, "a b a b a", "p"), (7, "a b a b a", "p"), (None, "x|y", None), (None, None, "q")]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(60)] + [(3, 1, 1), (3, 1, 1), (None, 1, 1)]
    rows = filter_audit.audit_filters(filter_audit.failed_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("failed", F.lit("x")),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), fresh_dir(spark, "audit")), "ABCDE").collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(found) == len(rows) == 3 * 120 * 5
    assert found == audit(docs, labels)


def test_the_audit_of_nothing_is_empty(spark):
    failed = spark.createDataFrame([], "part string, failed int, documents int, good int, toxic int")
    assert filter_audit.audit_filters(failed, "ABC").count() == 0


def trie(turns, others=()):
    """Count every prefix of (conv_id, turn, role, text)."""
    said = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(x)) for c, x in said.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    children.update(p[:-1] for p in members if p)
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    return {(own[0], len(p)): (
        members[p[:-1]][0] if p else None, len(own), children[p], leaves[p], saved[p],
        hashlib.sha256(",".join(str(c) for c in own if len(said[c]) == len(p)).encode()).hexdigest())
        for p, own in members.items()}


def nodes(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shard", [5, 1 << 20])
def test_the_trie_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    pick = random.Random(shard)
    turns = [(c, None if t == 0 else t, pick.choice(["user", None]), pick.choice(["", None, "one", "twö"]))
             for c in range(-3, 150) for t in range(pick.randint(1, 6))]
    turns += [(200 + c, t, "user", f"line {t}") for c in range(40) for t in range(9)] + [(None, 1, "user", "lost")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("size", F.lit("x"))
    others = spark.createDataFrame([(900,), (901,), (5,)], "conv_id long")
    assert nodes(prefix_trie.prefix_trie(df.repartition(7), others)) == trie(turns, [900, 901, 5])


def test_a_trie_of_nothing_is_empty(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_slots_are_minimal_and_checked():
    a, b = np.random.default_rng(4).integers(0, 1 << 63, (2, 5000)).astype(np.uint64)
    a[:50] = a[50]  # keys that differ in one half only
    slots = prefix_trie.Slots(a, b)
    assert sorted(slots.find(a, b)) == list(range(5000))
    assert (slots.find(a, b + np.uint64(1)) == -1).all()


def test_phrases_are_found_wherever_their_words_stand(spark):
    pick = random.Random(5)
    words = ["under", "the", "MIT", "license", "Apache-License,", "version\n2", "CC", "by/NC", "été", "mit"]
    texts = [None, "", "...", *(" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(300)), "under the mit license " * 20_000]
    phrases = licenses.PHRASES | {"mit mit": "twice"}
    found = licenses.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string"), phrases)
    assert found.columns == ["doc_id", "text", "n_words", "licenses"]
    for row in found.collect():
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        split = [(p.split(), label) for p, label in phrases.items()]
        places = {(i, label) for i in range(len(plain)) for p, label in split if plain[i:i + len(p)] == p}
        assert row.n_words == len(plain)
        assert {(x.start, x.label) for x in row.licenses if x.kind == "phrase"} == places


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
    ("GNU Lesser General Public License v2.1 or later", ["lgpl-2.1"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3"]),
    ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", ["mit"]),
    ("Ich fahre mit der Bahn. Eine Lizenz braucht man nicht.", []),
    ("The Apache helicopter, the European Union and a common public school.", []),
])
def test_overlapping_signatures_leave_the_licence_that_is_meant(text, labels):
    rules = stock_rules()
    assert len(rules) > 300
    _, found = licenses.scanner(rules)(text.encode())
    assert sorted({hit[0] for hit in found}) == labels


def test_every_signature_has_its_keyword_in_reach():
    """A name built from its own pattern passes the keyword gate, so no rule is dead."""
    scan = licenses.scanner(phrase_rules({}) + stock_rules())
    for rule in stock_rules():
        if rule.kind == "tag":
            _, found = scan(f"SPDX-License-Identifier: {rule.label}".encode())
            assert rule.label in {hit[0] for hit in found}, rule.label

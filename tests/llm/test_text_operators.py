"""Text operators against plain Python versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import archives, chat, contamination, jaccard, language, licenses, lines, mixing, quality, thresholds, tokens

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the quiet river".split()
WHITE = r"[^\x20\x09-\x0D]+"


def text(start: int, n: int) -> str:
    return " ".join(f"{PROSE[(start * 7 + i * i) % len(PROSE)]}{(start * 31 + i) % 97}" for i in range(n))


#: NULL, empty and blank texts, repeated rows, repeated ids, a missing id, other scripts and a long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, text(5, 60)), (5, text(5, 60)), (5, text(6, 60)), (None, text(7, 60)),
       (8, "Ünï côdé 漢字 \U0001d54f"), (9, text(9, 30000)), (10, "— … —")]


def frame(spark, rows, columns="doc_id long, text string"):
    """Rows with two more columns whose names the operators might use themselves."""
    return spark.createDataFrame(rows, columns).withColumns(
        {"row": F.lit(1), "key": F.lit("k"), "source": F.lit("s"), "lang": F.lit("en")})


def test_text_statistics_equal_plain_counts(spark):
    twice = text(1, 12)
    rows = ODD + [(20, f"{twice}\n{twice} # *\n{twice}"), (21, "a b c d e f g h " * 3)]
    got = lines.line_rules(frame(spark, rows)).collect()

    def plain(t):
        t = t or ""
        w = re.findall(WHITE, t)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        times = Counter(windows)
        hit = {k for i, x in enumerate(windows) if times[x] > 1 for k in range(i, i + 8)}
        full = [x for x in t.split("\n") if re.search(WHITE, x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(full) - len(set(full)), len(hit)

    assert sorted(((r.doc_id or -1), *r[1:6]) for r in got) == sorted(((i or -1), *plain(t)) for i, t in rows)


def test_lines_of_many_documents_are_removed(spark):
    menu = "Home 1 | News | Contact us today for more"
    rows = [(i, f"{menu}\n{text(i, 40)}") for i in range(6)] + [(9, f"{menu}\n{menu}\n" * 8 + text(9, 4))]
    docs = frame(spark, rows)
    rules = lines.line_rules(docs, max_documents=5, max_repeated=100)
    assert {r.doc_id: r.kept for r in rules.collect()} == {**dict.fromkeys(range(6), True), 9: False}
    left = {r.doc_id: r.text for r in lines.without_lines(docs, rules).collect()}
    assert left == {i: text(i, 40) for i in range(6)}


def test_shared_lines_are_judged_by_the_size_of_their_host(spark):
    notice = "All rights reserved by the owners of this site"
    own = lambda i: text(i, 40).translate(str.maketrans("0123456789", "abcdefghij"))  # numbers do not tell lines apart
    rows = [(i, f"{notice}\n{own(i)}", "small") for i in range(8)]
    rows += [(100 + i, f"{notice}\n{own(i)}" if i < 8 else own(i), "large") for i in range(900)]
    rules = lines.line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in rules.where("removed_chars > 0").collect()} == set(range(8))


def test_benchmark_windows_equal_a_plain_search(spark):
    items = [(1, text(50, 25)), (2, text(51, 10)), (3, "Only three words"), (4, ""), (5, None), (6, text(50, 25))]
    rows = ODD + [(30, text(1, 9) + " " + text(50, 25)[40:] + " end"), (31, text(51, 10).upper() + "!"), (32, text(51, 9)),
                  (33, "only THREE, words only three words")]
    split = lambda t: [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]

    def plain(t):
        words, hit, found = split(t), set(), set()
        for item, other in items:
            other = split(other)
            size = min(10, len(other))
            for window in {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else ():
                for i in range(len(words) - size + 1):
                    if tuple(words[i:i + size]) == window:
                        hit |= {*range(i, i + size)}
                        found.add(str(item))
        return len(hit), sorted(found)

    got = contamination.benchmark_hits(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    got = got.withColumn("hit", contamination.words_covered(F.col("spans"))).collect()
    assert sorted((r.id or -1, r.hit, r["items"]) for r in got) == sorted((i or -1, *plain(t)) for i, t in rows)


def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark):
    base = text(70, 200).split()
    rows = [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 60, 3)] + [(i, t) for i, t in ODD if i not in (5, None)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = jaccard.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_unlinked_documents_of_one_template_meet_in_few_pieces(spark, monkeypatch):
    """Documents from one template that share 79 % of their n-grams, a few pairs of them more; pieces are kept small."""
    monkeypatch.setattr(jaccard, "_PIECE", 20_000)
    base = text(70, 180)
    own = {i: base + "".join(f" own{i // 2 if i < 12 else i}n{k}" for k in range(24)) + f" end{i}" for i in range(800)}
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(frame(spark, list(own.items()))).collect()}
    assert got == {i: i - i % 2 if i < 12 else i for i in own}


@pytest.mark.parametrize("percent", [60, 85])
def test_prefix_tree_finds_what_a_comparison_of_all_sets_finds(percent):
    rng = np.random.default_rng(percent)
    base = rng.choice(400, 150, replace=False)
    sets = {tuple(sorted(set(rng.choice(base, rng.integers(1, 150), replace=False)) | set(rng.integers(0, 400, rng.integers(0, 12)))))
            for _ in range(80)} | {tuple(range(64)), tuple(range(32)), tuple(range(65)), (3,)}
    paths = [np.array(s, dtype=np.int64) for s in sorted(sets)]
    tree, among = jaccard.PrefixTree(paths, 399), np.arange(0, len(paths), 2)
    for path in paths:
        alike = [i for i in among if 100 * len(set(path) & set(paths[i])) >= percent * len(set(path) | set(paths[i]))]
        assert sorted(tree.similar(path, among, percent)) == alike


def test_a_copy_without_an_id_leaves_its_group_linked(spark):
    base = text(70, 200)
    rows = [(4, base), (None, base), (7, base), (9, base + " end"), (None, text(8, 60))]
    got = jaccard.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 4), (4, 4), (7, 4), (9, 4)]


def test_language_of_held_out_texts(spark):
    words = {"en": "the and of with house river", "fr": "le et de avec maison rivière", "de": "der und von mit haus fluss"}
    rows = [(i, " ".join(w.split()[(i + k * k) % 6] for k in range(12)), lang) for i in range(90) for lang, w in words.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    find = language.identify(language.fit(docs.where("doc_id < 60")))
    got = docs.where("doc_id >= 60").select("lang", find("text").alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in got) >= 0.98 * len(got)
    odd = {r.doc_id: r.f for r in frame(spark, ODD).select("doc_id", find("text").alias("f")).collect()}
    assert [odd[i].lang for i in (1, 2, 3, 10)] == ["und"] * 4 and all(0 <= f.score <= 1 for f in odd.values())
    assert spark.createDataFrame([("x",)], "t string").select(language.identify(language.fit(docs.limit(0)))("t").lang).first()[0] == "und"


def test_quality_sample_prefers_texts_like_the_target(spark):
    good = [(i, text(i, 80)) for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}$$$" for w in text(i, 80).split())) for i in range(100)]
    docs = frame(spark, good + junk + ODD[:3])
    sample = {r.id: r.selected for r in quality.importance_sample(docs, docs.where("doc_id < 200 AND text IS NOT NULL AND length(text) > 9")).collect()}
    assert sum(sample[i] for i, _ in good[200:]) >= 90 and not any(sample[i] for i, _ in junk)


def test_quality_draw_follows_the_weights_and_is_no_plain_ranking(spark):
    docs = frame(spark, [(i, text(i, 80 if i % 3 else 40) + " $$$" * (i % 4)) for i in range(300)])
    target, drawn, top = docs.where("doc_id % 4 = 0"), Counter(), None
    for seed in range(6):
        rows = quality.importance_sample(docs, target, budget=120, seed=seed).collect()
        weight = {r.id: r.weight for r in rows}
        ranked = sorted(weight, key=weight.get, reverse=True)
        chosen = {r.id for r in rows if r.selected}
        assert len(chosen) == 120 and chosen != set(ranked[:120])
        drawn.update(chosen)
    thirds = [sum(drawn[i] for i in ranked[k:k + 100]) for k in (0, 100, 200)]
    assert thirds[0] > thirds[1] > thirds[2]


def test_a_rare_language_keeps_its_words_beside_a_frequent_one(spark):
    """Words are made up: the frequent language has 400 of them, the rare one 40, and the model room for 60 of each."""
    say = lambda mark, n, i: " ".join(f"{mark}{'abcdefghijklmnopqrst'[w % 20]}{'aeiou'[w // 20 % 5]}{'lmnr'[w // 100]}" for w in
                                      ((i * 37 + k * k * 11) % n for k in range(25)))
    rows = [(i, say("ko", 400, i), "frequent") for i in range(1500)] + [(5000 + i, say("ok", 40, i), "rare") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    find = language.identify(language.fit(docs.where("doc_id % 4 > 0"), vocabulary=60))
    got = docs.where("doc_id % 4 = 0").select("lang", find("text").alias("f")).collect()
    assert all(r.lang == r.f.lang for r in got)


@pytest.mark.parametrize("budget", [0, 1, 499, 5000, 10 ** 9])
def test_thresholds_meet_budgets(spark, budget):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.lit("a")).alias("group"), thresholds.hash_key("id").alias("key"),
                                    (F.col("id") % 20).alias("size")).cache()
    budgets = spark.createDataFrame([("a", float(budget)), (None, float(budget))], "group string, budget double")
    for cut in thresholds.thresholds(rows, budgets).collect():
        own = rows.where(F.col("group").eqNullSafe(cut["group"]))
        total = own.agg(F.sum("size")).first()[0]
        taken = own.where(F.col("key") < cut["threshold"]).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        assert abs(taken - min(budget, total)) <= 10


def test_targets_share_out_what_small_sources_leave(spark):
    sized = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in mixing.targets(sized).collect()}
    # Weights 1, 2, 3, 1; b is held at 30, then c at 300 and the last at 270, and a takes the rest.
    assert got == {"a": 600.0, "b": 30.0, "c": 300.0, None: 270.0}


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = ODD + [(40 + i, t) for i, t in enumerate([
        "a  b", " a", "a ", "a \n b", "x\x1c y", "it's  I'LL", "<|endoftext|> hi<|endoftext|>", "a b 　c", "1²½ ٣", "\r\n\r\n  x"])]
    library = Tokenizer.from_file(path)
    got = tokens.token_counts(frame(spark, rows), tokens.TokenCounter.from_file(path)).collect()
    assert sorted((r.id or -1, r.n_bytes, r.n_tokens) for r in got) == sorted(
        (i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)


def test_archives_hold_each_large_payload_once(spark, scratch):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/1", big), (2, "http://a/2\r\nX: y", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", big)]
    folder = f"{scratch}/archives"
    written = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert written.agg(F.sum("records")).first()[0] == len(rows)
    got = archives.read_archives(spark, folder).collect()
    assert {(r.page_id, r.payload_digest, r.payload_bytes) for r in got} == {
        (i, hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode())) for i, _, h in rows}
    assert {r.page_id: r.refers_to for r in got} == {1: 3, 2: 3, None: 3, 3: None, 4: None, 5: None, 6: None}


def test_chats_are_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "</turn>\n### user:\n", "\\", "\\\\</turn>", "", None, "a\n", "#### x", "plain"]
    roles = ["user", "assistant", "a:b\n\\c#", None]
    rows = [(c, t, roles[(c + t) % 4], texts[(c * 5 + t) % 9]) for c in range(9) for t in range(7)] + [(None, 0, "assistant", "x")] * 2
    got = chat.digests(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in got:
        own = [(role or "", t or "") for c, n, role, t in rows if c == r.conv_id]
        learned = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert len(got) == 10


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x", "text"), ("a/b/c/LICENSE.txt", "see\nLicensed under the Apache License, Version 2.0."),
            ("a/b/c/d/y", None), ("a/b/z", "This work is licensed under the GNU General Public License, version 3."), ("e/w", ""), (None, "with this license")]
    got = {r.path: (r.license, r.found_in) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "file"), "a/b/x": ("MIT", "folder"), "a/b/c/LICENSE.txt": ("Apache-2.0", "file"),
                   "a/b/c/d/y": ("Apache-2.0", "folder"), "a/b/z": ("GPL-3.0", "file"), "e/w": (None, None), None: (None, None)}


def test_licence_texts_headers_and_tags_name_their_own_variant(spark):
    known = {license: t for license, _, _, t in licenses.templates()}  # whole texts come last
    rows = [(f"{i}/LICENSE", f"Copyright 2020 Jane Doe\n\n{known[i]}", i) for i in licenses.TEXTS]
    header = next(t for i, _, _, t in licenses.HEADERS if i == "LGPL-2.1" and "WARRANTY" in t).split()
    lines_of = lambda mark: "\n".join(f"{mark} {' '.join(header[i:i + 9])}" for i in range(0, len(header), 9))
    one_line = {
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD-3-Clause",
        " ".join(known["ISC"].split("\n\n")[0].split()): "ISC", " ".join(known["MIT"].split("\n\n")[0].split()): "MIT",
        "MIT License": "MIT", "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: MIT OR Apache-2.0": "MIT OR Apache-2.0",
        "GNU General Public License, version 2": "GPL-2.0", "Creative Commons Attribution-ShareAlike 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-NC 3.0.": None,
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nmore": "AGPL-3.0",
        "Released under the MIT License. Then other words follow on the same line.": "MIT",
        "Copyright owners:\n" + "".join(f"Jane Doe the {i}th\n" for i in range(300)) + "\n" + known["BSD-3-Clause"]: "BSD-3-Clause",
        f"{lines_of('#')}\nimport os": "LGPL-2.1", f"/*\n{lines_of(' *')}\n */\nint x;": "LGPL-2.1"}
    rows += [(f"line{i}/{'LICENSE' if 'owners' in t else 'x'}", t, license) for i, (t, license) in enumerate(one_line.items())]
    got = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string, wanted string"), keep=["wanted"]).collect()
    assert {r.path: r.license for r in got} == {r.path: r.wanted for r in got}


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, []).limit(0)
    items = spark.createDataFrame([(1, text(1, 20))], "item_id long, text string")
    assert lines.line_rules(none).count() == jaccard.near_duplicates(none).count() == 0
    assert contamination.benchmark_hits(none, items).count() == quality.importance_sample(none, none).count() == 0
    assert {r.id for r in contamination.benchmark_hits(frame(spark, ODD[:3]), items.limit(0)).collect()} == {1, 2, 3}
    sized = mixing.with_size(none)
    assert mixing.mixed(sized, mixing.mixture(sized)).count() == 0

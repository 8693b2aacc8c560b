"""Corpus operations against brute force over small invented texts, odd rows included."""

import math
import os
import random
import re
import textwrap
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostermill.llm import (benchmark_overlap, license_scan, line_quality, main_text, packing, repeated_passages,
                            shards, similar_documents, token_counts, tokenizers, url_rules)
from rostermill.operators.components import components

VOCABULARY = [f"w{i}" for i in range(300)]


def texts(seed=1):
    """Random word salad made up for the test: copies, near copies, shared passages, short, empty and NULL texts."""
    pick = random.Random(seed)
    salad = lambda n: [pick.choice(VOCABULARY) for _ in range(n)]
    passage, out = salad(50), [None, "", "  \n", "one", "one two three four", "Same same same " * 40]
    for i in range(60):
        words = salad(pick.choice([6, 30, 80, 200]))
        out.append(" ".join(words))
        if i % 3 == 0:
            out.append(" ".join(words + ["end"] if i % 2 else words))
        if i % 5 == 0:
            out.append(" ".join(words[:20] + passage + words[20:]))
    return out


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with a column that clashes with result columns, one row repeated, and a row without an id."""
    data = [(i, t, "old") for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, n_words string").repartition(4)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("bucket_runs", [10_000, 2])
def test_repeated_windows(docs, rows, bucket_runs):
    count = Counter(tuple(w[i:i + 35]) for _, t in rows for w in [words(t)] for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated(docs, bucket_runs=bucket_runs).collect()}
    assert len(got) == len(rows) and any(r["n_removed"] for r in got.values())
    for i, t in rows:
        w = words(t)
        gone = {j for s in range(len(w) - 34) if count[tuple(w[s:s + 35])] > 1 for j in range(s, s + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(w), len(gone), kept)


def test_near_duplicate_groups(docs, rows):
    sets = {i: {tuple(w[j:j + 5]) for w in [words((t or "").lower())] for j in range(max(1, len(w) - 4)) if w}
            for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r for r in similar_documents.near_duplicate_groups(docs).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_texts_that_share_a_hash_get_names_of_their_own(spark, monkeypatch):
    """With a hash of the text's length in place of the real one, different texts of one length must stay apart."""
    rows = [(i, t) for i, t in enumerate(["aa bb", "cc dd", "aa bb", "x", None, ""])]
    df = spark.createDataFrame(rows, "id int, text string")
    real = F.xxhash64
    monkeypatch.setattr(similar_documents.F, "xxhash64", lambda c: real(F.length(c) if "coalesce" in str(c) and "md5" not in str(c) else c))
    source = F.coalesce("text", F.lit(""))
    name = dict(map(tuple, df.select("id", similar_documents.text_names(df, source)).collect()))
    assert name[0] == name[2] and name[4] == name[5] and len(set(name.values())) == 4


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


def test_benchmark_windows(spark, docs, rows):
    full = [t for _, t in rows if len(words(t)) > 60]
    items = [("a", " ".join(words(full[0])[5:40]).upper()), ("b", "One"), ("c", None), ("d", " . "),
             ("e", " ".join(words(full[3])[:9])), (None, " ".join(words(full[5])[:12]))]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, t in items:
        w = find(t)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    found = benchmark_overlap.find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r["doc_id"]: r for r in found.withColumn("n_hit", benchmark_overlap.words_hit(F.col("hits"))).collect()}
    for i, t in rows:
        w, hit, names = find(t), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in windows:
                    hit.update(range(s, s + n))
                    names |= windows[tuple(w[s:s + n])] - {None}
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(names))


def test_shards_are_a_shuffle(docs, rows):
    got = shards.shuffle_into_shards(docs, 8, block_rows=4).collect()
    assert sorted(r["doc_id"] for r in got) == [i for i, _ in rows]
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n))
    assert shards.shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_sequences_hold_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, 2, capacity=64, group_rows=50).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    for i, t in rows:
        mine = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = b"".join(bytes(p["ids"]) for p in mine)
        assert all(zlib.crc32(p["ids"]) == p["ids_crc32"] and p["doc_tokens"] == len(ids) // 4 for p in mine)
        expected = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert [int.from_bytes(ids[j:j + 4], "little") for j in range(0, len(ids), 4)] == expected
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    groups = len({p["sequence_id"] >> 32 for p in pieces}) + math.ceil(len(pieces) / 50)  # first-fit decreasing needs at most 11/9 of the best, and one more
    assert max(filled.values()) <= 64 and len(filled) <= 11 / 9 * sum(filled.values()) / 64 + groups


def test_hypergeometric_draws():
    generator = np.random.default_rng(1)
    draw = lambda good, bad, n: [shards._hypergeometric(generator, good, bad, n) for _ in range(4000)]
    assert set(draw(3, 0, 2)) == {2} and set(draw(0, 3, 2)) == {0} and set(draw(5, 5, 0)) == {0} and set(draw(2, 1, 3)) == {2}
    for good, bad, n in [(6, 4, 5), (1, 9, 3), (30, 70, 50)]:
        seen = Counter(draw(good, bad, n))
        for k in range(max(0, n - bad), min(good, n) + 1):
            share = math.comb(good, k) * math.comb(bad, n - k) / math.comb(good + bad, n)
            assert abs(seen[k] / 4000 - share) < 5 * (share / 4000) ** 0.5 + 1e-3
    good, bad, n = 10**12, 7 * 10**12, 10**7  # beyond what numpy's own generator accepts
    values = np.array(draw(good, bad, n), dtype=float)
    spread = (n / 8 * 7 / 8) ** 0.5
    assert abs(values.mean() - n / 8) < 5 * spread / 4000 ** 0.5 and abs(values.std() / spread - 1) < 0.06


def test_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["BELGESİ. Belgesi, İKİ, ÉTÉ. été, \u0921\u093c. \u095c. End.", "don't DON'T. o'll' 'll abc's, ΣΑΣ. ß!? a_b_ x|y| ~",
           "end<|endoftext|>. <|endoftext|> <|endoftext|", "a\u00a0b, 12,5% 3x x3. 漢字。かな", "e\u0301t. \u0301 \u200b \U0001f600! ab\u0307.", "", " \n"]
    exact = Tokenizer.from_file(path)
    encode = tokenizers.text_encoder(path)
    for texts in (odd, [" ".join(odd)] * 2, odd[::-1]):
        for text, ids in zip(texts, encode(texts), strict=True):
            expected = exact.encode(text, add_special_tokens=False).ids
            assert [int.from_bytes(ids[j:j + 4], "little") for j in range(0, len(ids), 4)] == expected, text


def test_full_word_cache_starts_afresh():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = " ".join(f"{a}{b}{c}." for a in "abcdef" for b in "ghijkl" for c in "mnopqr")
    small = tokenizers.WordCache(tokenizer, limit=60, portion=20, together=7)
    assert small.encode([text, text[:50]]) == tokenizers.WordCache(tokenizer).encode([text, text[:50]])


def test_token_cache_is_reused(docs, rows, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    for _ in range(2):
        counted = token_counts.count_tokens(docs, path, str(tmp_path / "cache"))
        assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == expected
    cached = docs.sparkSession.read.parquet(str(tmp_path / "cache"))
    assert cached.count() == len({t or "" for _, t in rows})


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://Example.NET/en/1?q": ("example.net/en/", "allow"), "https://b.example.net/de/": ("net/", "block"),
             "http://notnet/en/": (None, "allow"), "http://www.a.org/xy#z": ("a.org/x", "block"),
             "http://a.org": (None, "allow"), None: (None, "allow"), "nothing": (None, "allow"), "http://": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases) and all((r["rule"], r["verdict"]) == cases[r["url"]] for r in got)


def test_url_rules_against_every_rule_tried(spark):
    pick = random.Random(6)
    host = lambda: ".".join(pick.choices(["a", "b", "com", ""], k=pick.randint(1, 4)))
    path = lambda: "/" + "/".join(pick.choices(["x", "y", ""], k=pick.randint(0, 4)))
    rules = list({(host(), path()): pick.choice(["allow", "block"]) for _ in range(40)}.items())
    urls = [f"http://{host()}{path()}{pick.choice(['', '?q=/x', '#/y'])}" for _ in range(400)]
    urls += ["http://" + "a." * 3000 + "com/x", "http://a.com/" + "x/" * 100_000]
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"),
        spark.createDataFrame([(*k, v) for k, v in rules], "host string, path string, verdict string")).collect()}
    assert len(got) == len(set(urls)) and sum(rule is not None for rule, _ in got.values()) > 50
    for url, found in got.items():
        there, at = re.match("http://([^/?#]*)([^?#]*)", url).groups()
        fit = [(len(h + p), len(h), v, h + p) for (h, p), v in rules
               if there and (there == h or there.endswith("." + h)) and at.startswith(p)]
        assert found == ((max(fit)[3], max(fit)[2]) if fit else (None, "allow")), url[:200]


def test_line_rules():
    rules = line_quality.LineRules(min_words=5)
    good = "A plain sentence that runs on for a while, as prose does."
    other = "Another one follows it, with different words in every place."
    judged = dict(zip(line_quality.FIELDS, line_quality.judge(f"Home | News\n{good}\n{other}\nHome | News\n", rules)))
    assert judged["kept"] and judged["clean_text"] == f"{good}\n{other}\n" and judged["n_dup_lines"] == 1
    assert not dict(zip(line_quality.FIELDS, line_quality.judge("BUY!! NOW!! CHEAP!! PILLS!! HERE!! TODAY!!", rules)))["kept"]
    assert line_quality.judge(None, rules)[:5] == (0, 0, 0, 0, 0)
    assert line_quality.repeated_words(b"a b c x a b c".split()) == 6


def test_line_rules_keep_wrapped_prose_and_other_scripts():
    judge = lambda text: dict(zip(line_quality.FIELDS, line_quality.judge(text, line_quality.LineRules())))
    pick = random.Random(3)
    prose = [" ".join(pick.choice(VOCABULARY) for _ in range(n)) + "." for n in (60, 45, 90)]  # word salad made up for the test
    wrapped = "\n\n".join(textwrap.fill(p, 72) for p in prose)
    assert (judged := judge(wrapped))["kept"] and judged["clean_text"] == wrapped
    assert judge(f"Home | News | Contact\n{wrapped}\nHome | News")["clean_text"] == wrapped
    for end in "।۔؟":
        text = "\n".join(p[:-1] + end for p in prose)
        assert (judged := judge(text))["kept"] and judged["clean_text"] == text


def test_main_text():
    prose = "word " * 30
    page = (f"<body><nav><li>Menu</nav><div class='ad'>Buy</div><h1>Title</h1><p>A &amp; b\n<b>c</b><br>d<p>{prose}</p>"
            "<script>x('</p>')</script><div id=comments><p>Nice " + prose + "</div><footer>(c)</footer>")
    assert main_text.main_text(page) == f"Title\n\nA & b c d\n\n{prose.strip()}"
    assert main_text.main_text("<nav>Menu</nav><article><p>Short.</article>") == "Short."
    assert main_text.main_text(None) == main_text.main_text("<p> </p>") == ""


def test_line_windows_decide_inside_an_article():
    story = ["One paragraph of running text. " * 5, "Another paragraph, which follows the first. " * 5]
    teaser = "<div class=more-stories><a href=/x>Another long story about a town and what became of it in the end</a></div>"
    page = f"<article>{teaser}<h1>Title</h1><p>{story[0]}</p><p>Short.</p>{teaser * 3}<p>{story[1]}</p>{teaser}<p>© 2024 Example Press</p></article>"
    assert main_text.main_text(page) == "\n\n".join(["Title", story[0].strip(), "Short.", story[1].strip()])
    whole = main_text.main_text(page, window=10**6)  # without windows the links between the paragraphs stay
    assert whole.count("Another long story") == 3


def test_damaged_pages_take_no_square_of_their_length():
    start = time.process_time()
    assert main_text.main_text("<p " * 100_000 + ">Text").endswith("Text")
    assert main_text.main_text("<div><b>x" * 20_000 + "</i>" * 20_000).count("x") == 20_000
    assert time.process_time() - start < 30


def test_main_text_weighs_marks_against_running_text():
    story = ["A story told in plain blocks, with sentences that run on for quite a while. " * 2] * 3
    cards = "".join(f"<article><h3>Card {i}</h3><p>More.</p></article>" for i in range(4))
    page = f"<body>{cards}<div><h1>Title</h1>{''.join(f'<div>{p}</div>' for p in story)}</div>{cards}"
    assert main_text.main_text(page) == "\n\n".join(["Title", *(p.strip() for p in story)])


@pytest.mark.parametrize("page, expected", [
    ("<article><p>{0}<p class=notice>Note<p>{1}</article>", "{0}|{1}"),
    ("<article><p>{0}</p><ul><li class=share>Share<li>Point</ul><p>{1}</article>", "{0}|Point|{1}"),
    ("<article><div><p class=notice>Note</div><p>{0}</article>", "{0}"),
    ("<div class='content with-sidebar'><h1>Title</h1><p>{0}<p>{1}<div class=sidebar>Links</div></div>", "Title|{0}|{1}"),
    ("<article><header class=entry-header><h1>Title</h1></header><p>{0}</article>", "Title|{0}"),
    ("<article><p>{0}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</article>", "{0}|So x = 2 holds."),
])
def test_main_text_skips_no_more_than_the_surroundings(page, expected):
    story = ["One paragraph of running text. " * 5, "Another paragraph, which follows the first. " * 5]
    assert main_text.main_text(page.format(*story)) == expected.format(*map(str.strip, story)).replace("|", "\n\n")


def test_main_text_keeps_every_stretch_and_its_heading():
    first, last = "The first and shorter part of it all. " * 4, "The last part, which is longer than the first. " * 8
    asides = "<div class=ad>Buy</div><div class=share>Share</div><form class=newsletter>Join</form>"
    menu = "".join(f"<div><a href=/{i}>Part {i}</a></div>" for i in range(5))
    page = f"{menu}<h1>Title</h1><p>By A. Writer</p><p>3 May</p><p>Berlin</p><p>{first}</p>{asides}{menu}<p>{last}</p>{menu}"
    assert main_text.main_text(page) == "\n\n".join(["Title", "By A. Writer", "3 May", "Berlin", first.strip(), last.strip()])


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and " \
             "associated documentation files (the \"Software\"), to deal in the Software without restriction."
    cases = {f"Intro.\nReleased under the MIT License. {notice}": ["MIT"], "licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
             "No licence here.": [], None: [], "All rights reserved.\nReleased under the MIT license!": ["MIT"],
             "(c) A. Writer. All rights reserved.": ["Proprietary"]}
    got = license_scan.scan_licenses(spark.createDataFrame([(t, t) for t in cases], "text string, source string")).collect()
    assert all(r["licenses"] == cases[r["source"]] for r in got) and len(got) == len(cases)


def test_licence_notices_as_published(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:")
    name = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission.")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
           "later version. It comes without any warranty. You should have received a copy of the GNU General Public License "
           "along with this program.  If not, see <https://www.gnu.org/licenses/>.")
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
              "with the License. You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n")
    notices = [(mit, "MIT"), (f"Copyright (c) A. Writer. All rights reserved.\n\n{bsd}\n\n{name}", "BSD-3-Clause"), (bsd, "BSD-2-Clause"),
               (gpl.format(3), "GPL-3.0-or-later"), (gpl.format(2), "GPL-2.0-or-later"), (apache, "Apache-2.0"),
               ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
               ("Copyright (c) A. Writer\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or "
                "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in "
                "all copies.", "ISC"),
               ("# SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: GPL-2.0-or-later\nimport os", "GPL-2.0-or-later"),
               ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
               ("This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License. "
                "To view a copy of this license, visit the address below.", "CC-BY-NC-SA-4.0")]
    rows = []
    for text, licence in notices:
        wrapped = "\n".join(textwrap.fill(part, 72) for part in text.split("\n"))
        rows += [(t, licence) for t in (text, wrapped, "/*\n" + textwrap.indent(wrapped, " * ", lambda _: True) + "\n */")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "text string, expected string")).collect()
    assert [r["licenses"] for r in got] == [[r["expected"]] for r in got]


def test_licence_sentences_by_brute_force(spark):
    """Shuffled known sentences between made-up ones: the identifiers come back in text order."""
    pick, rows = random.Random(4), []
    for i in range(60):
        chosen = [pick.choice(license_scan.SENTENCES + [(None, "Nothing is said here."), (None, "Licensed under protest.")]) for _ in range(6)]
        rows.append((i, "\nMore follows.\n".join(sentence for _, sentence in chosen), [name for name, _ in chosen if name]))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "id int, text string, expected array<string>")).collect()
    assert all(r["license_sentences"] == r["expected"] for r in found) and len(found) == len(rows)

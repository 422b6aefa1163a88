"""Text operators against plain Python versions on small made-up texts."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import contextual_identifiers, decontamination, html_extraction, line_dedup, ngram_join
from starforge.llm import quality_classifier, quality_rules, token_counts, unigram_pieces, url_filters

ODD_TEXTS = [(1, None), (2, ""), (3, "   \n \t"), (4, "word"), (4, "word"), (None, "no id here at all"), (5, "é" * 3000 + " x"), (6, "a b c d e f g h i j k l\n" * 40)]


def documents(spark, rows):
    """With extra columns, one of them named like a result."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_words": F.lit("kept"), "a.b": F.lit(1)})


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def random_texts(n, seed, vocabulary="a b c d e é".split()):
    rng = random.Random(seed)
    base = [[rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.randrange(3, 60))] for _ in range(n // 5)]
    rows = []
    for i in range(n):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(1000))
        rows.append((i, " ".join(words)))
    return rows


def test_contamination_matches_a_search_for_every_window(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choice("abcdefgh") for _ in range(n))) for i, n in enumerate((14, 10, 25, 3, 0, 12))] + [(7, None)]
    rows = [(i, " ".join(rng.choice("abcdefgh") for _ in range(20)) + ". " + (items[i % 6][1] or "")[: 5 + i * 2].upper()) for i in range(24)] + ODD_TEXTS
    plain = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words_of(text, plain)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    want = collections.Counter()
    for doc_id, text in rows:
        w, hit, found = words_of(text, plain), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        want[doc_id, len(w), len(hit), ",".join(sorted(found))] += 1
    got = decontamination.find_contamination(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got) == want
    empty = decontamination.without_contaminated(documents(spark, rows), spark.createDataFrame([], "item_id long, text string"))
    assert empty.count() == len(rows) and "a.b" in empty.columns


def test_rule_counts_and_order(spark):
    rows = ODD_TEXTS + random_texts(20, 1) + [(90, "one two\n\none two\n# $ x"), (91, " ".join(f"word{i}" for i in range(60))), (92, " ".join(f"W{i}%%" for i in range(60)))]

    def counts(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = collections.Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    got = quality_rules.judge_documents(documents(spark, rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((str(r.doc_id), *(r[n] for n in names)) for r in got) == sorted((str(i), *counts(t)) for i, t in rows)
    assert {r.doc_id: r.kept for r in got if r.doc_id in (2, 91, 92)} == {2: False, 91: True, 92: False}
    a, b, c = (quality_rules.Rule(x, None) for x in "abc")
    assert quality_rules.in_best_order((a, b, c), {"a": (1.0, 0.5), "b": (0.1, 0.2)}) == [b, a, c]


def test_rules_reject_what_each_of_them_rejects(spark):
    base = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    made = [base, base.upper(), base.replace(" ", " !! "), base.replace("word", "4711"), base.replace(" ", " # $ "), " ".join(base.replace(" ", "")[:60]), base.replace(" ", "\n") + "\n" + base.replace(" ", "\n"),
            base.replace(" ", "x" * 20 + " "), base + " 12 A! #"]

    def kept(text):
        w = text.split()
        chars, lines = sum(map(len, w)), [x for x in text.split("\n") if x.strip()]
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in range(3)}
        return not (len(w) < 50 or 2 * len(again) > len(w) or len(re.findall(r"[#*$%&|<>]", text)) > 0.2 * len(w) or sum(c in "!?" for c in text) > 0.5 * len(w)
                    or len(re.findall("[A-Z]", text)) > 0.3 * chars or len(re.findall("[0-9]", text)) > 0.5 * chars or not 2 * len(w) <= chars <= 15 * len(w)
                    or len(lines) - len(set(lines)) > 0.6 * len(lines))

    rows = list(enumerate(made))
    assert {r.doc_id: r.kept for r in quality_rules.judge_documents(documents(spark, rows)).collect()} == {i: kept(text) for i, text in rows}
    assert {kept(text) for text in made} == {True, False}
    trials = quality_rules.rule_trials(documents(spark, rows * 100).repartition(20), quality_rules.RULES, 80).collect()
    assert {r.seen for r in trials} == {10} and len(trials) == 20 * len(quality_rules.RULES)


def test_identifiers_of_regular_form_and_by_context(spark):
    # The identifiers are made up for this test.
    text = "mail a.b@c.d_e@f.gh and 1.2.3.4.5.6.7.8 or 300.1.1.1 x 4111 1111-1111 1111 +1 (499) 555-6503."
    known = " ".join(f"phone: +1 555 000 {1000 + i}" for i in range(9))
    rows = [*ODD_TEXTS, (10, text), (11, known), (12, "new phone: 777-1234 here"), (13, "9" * 5000)]
    found = contextual_identifiers.find_identifiers(documents(spark, rows)).select(
        "doc_id", contextual_identifiers.span_list(False).alias("base"), contextual_identifiers.span_list(True).alias("all")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[10].base == "email:5:12,email:12:19,ip:24:31,ip:32:39,card:55:74,phone:75:92"
    assert (by_id[12].base, by_id[12]["all"]) == ("", "phone:11:19")
    assert {r["all"] for i, r in by_id.items() if i not in (10, 11, 12)} == {""}


def test_identifiers_after_patterns_tied_to_them(spark):
    # The identifiers are made up for this test.
    known = " ".join(f"ip=10.0.0.{i} id=10.0.0.{i}" for i in range(9))
    rows = [(1, known), (2, "ip=fe80-12-77 port=8080"), (3, "id=none " * 30 + "id=fe80-12-78")]
    found = contextual_identifiers.find_identifiers(documents(spark, rows)).collect()
    assert {r.doc_id: [(s.kind, s.value) for s in r.discovered] for r in found} == {1: [], 2: [("ip", "fe80-12-77")], 3: []}


def test_identifiers_written_in_groups(spark):
    # The identifiers are made up for this test.
    known = " ".join(f"phone: +1 555 000 {1000 + i}," for i in range(40))
    texts = {"030 5551234": " on", "(555) 123-4567": ". 12 people", "555.123.4567": ".", "777-1234": " 10.0.0.1", "777-1234-ab": " x", "2024-01-05": " 10:30", "5551234": "", "(030)5551234": ", 5"}
    rows = [(0, known), *((i, f"new phone: {value}{rest}") for i, (value, rest) in enumerate(texts.items(), 1)), (90, "1 " * 20000), (91, "phone: 5 6 x")]
    found = {r.doc_id: [(s.kind, s.start, s.end, s.value) for s in r.discovered] for r in contextual_identifiers.find_identifiers(documents(spark, rows)).collect()}
    assert found == {0: [], 90: [], 91: []} | {i: [("phone", 11, 11 + len(value), value)] for i, value in enumerate(texts, 1)}


def test_identifiers_after_several_words_and_after_found_ones(spark):
    # The identifiers and keys are made up for this test.
    rows = [(i, f"Please call me at +1 555 000 {1000 + i} today, or meet us at noon.") for i in range(20)]
    rows += [(30, "Then call me at 777-1234"), (31, "we met at 777-1234, as it was"), (32, "x token = \"3f9a1c7be2d84f60\" y"), (33, "")]
    # What the first pattern finds makes "extension:" a pattern, which finds more.
    rows += [(40 + i, f"call me at 888-{1000 + i} or extension: 888-{1000 + i}") for i in range(5)] + [(50, "my extension: 999-77-1")]
    found = {r.doc_id: r for r in contextual_identifiers.find_identifiers(documents(spark, rows)).collect()}
    values = {i: [s.value for s in r.discovered] for i, r in found.items()}
    assert values[30] == ["777-1234"] and values[31] == [] and values[50] == ["999-77-1"]
    assert [(s.start, s.end, s.value) for s in found[32].secret] == [(11, 27, "3f9a1c7be2d84f60")]
    assert all(values[i] == [] for i in range(20))


def test_identifiers_in_one_very_long_text(spark):
    text = "".join(f"host 10.{i % 250}.{i // 250 % 250}.7 é ok\n" for i in range(20000))
    row = contextual_identifiers.find_identifiers(documents(spark, [(1, text), (2, "9 " * 50000), (3, "a=" * 50000)])).where("doc_id = 1").first()
    assert [(s.start, s.end) for s in row.ip] == [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)]
    assert contextual_identifiers.find_identifiers(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_quality_scores_reach_held_out_documents(spark, data_root):
    scores = quality_classifier.run_quality_scores(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    odd = quality_classifier.score_documents(documents(spark, ODD_TEXTS), None)
    assert {r.quality_score for r in odd.collect()} == {0.5}


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_prior_is_found_without_negative_labels(share):
    rng = np.random.default_rng(3)
    good, bad = (lambda n: rng.normal(2, 1, (n, 3))), (lambda n: rng.normal(-1, 1, (n, 3)))
    unlabelled = rng.permutation(np.concatenate([good(int(4000 * share)), bad(int(4000 * (1 - share)))]))
    assert abs(quality_classifier.estimate_prior(good(3000), unlabelled) - share) < 0.06
    assert quality_classifier.estimate_prior(good(1), unlabelled) == 0.5


def test_url_rules_and_templates(spark):
    urls = ["http://WWW.Example.com/en/1", "http://a.example.com/en/1", "http://x.com/q", "ftp://a.net/es/2?x", "a.net/es/", None, "http://net?x=/es/", "http://b.org"]
    rows = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"), ("x.com", "/q", "com/", "allow"),
        ("a.net", "/es/2", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("net", "", None, "allow"), ("b.org", "", None, "allow")]
    labelled = spark.createDataFrame([("h", "a/*", "block")] * 9 + [("h", "b/*", "allow")] * 9 + [("h", "c/*", None)], "host string, template string, verdict string")
    assert [r.template for r in url_filters.rejected_templates(labelled).collect()] == ["a/*"]


def test_url_templates_without_labels_follow_their_siblings_or_what_is_above(spark):
    rows = [("h", "a/*", "block")] * 20 + [("h", "c/*", None)] * 2 + [("h", "a", None)]  # mostly blocked host
    rows += [("i", "a/*", "block")] * 9 + [("i", "a", None)] + [("i", "c/*", None)] * 20  # mostly clean host
    rows += [("j", f"s/{k}", "block") for k in range(9)] + [("j", "s/new", None)] + [("j", "t/*", None)] * 30  # single pages, merged
    rejected = url_filters.rejected_templates(spark.createDataFrame(rows, "host string, template string, verdict string")).collect()
    unlabelled = {(h, t) for h, t, verdict in rows if verdict is None}
    assert {(r.host, r.template) for r in rejected} & unlabelled == {("h", "c/*"), ("h", "a"), ("i", "a"), ("j", "s/new")}


def test_url_sections_are_judged_alike_on_hosts_of_any_size(spark):
    rules = (*url_filters.RULES, url_filters.UrlRule("block", "deep.org", "/a/b/c/d/e/f/ads/"))
    urls = [f"http://big.net/{section}/{k}" for section in ["es", "fr", *(f"part-{i}" for i in range(40))] for k in range(12)] + ["http://big.net/es"]
    urls += [f"http://deep.org/a/b/c/d/e/f/{section}/{k}" for section in ("ads", "news", "more") for k in range(9)] + ["http://deep.org/a/b/c/d/e/f/ads"]
    rows = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    assert {r.path.rstrip("0123456789") for r in rows if r.verdict == "block"} == {"/es", "/es/", "/fr/", "/a/b/c/d/e/f/ads", "/a/b/c/d/e/f/ads/"}
    assert all(r.verdict == "block" for r in rows if r.path.startswith(("/es", "/fr", "/a/b/c/d/e/f/ads")))


def tree_verdicts(urls, smoothing=0.5):
    """Which of the addresses without a rule are blocked, by a tree of dictionaries."""
    def split(url):
        host, _, path = url.split("://")[1].partition("/")
        return host, tuple(s for s in path.split("/") if s)

    different = {url: split(url) for url in urls}
    at_place = collections.Counter((host, i, s) for host, path in different.values() for i, s in enumerate(path))
    label = {u: "block" if ".net/es/" in u or ".net/fr/" in u else "allow" if ".com/" in u else None for u in urls}
    way = {}
    for url, (host, path) in different.items():
        template = [s if at_place[host, i, s] > 1 else "*" for i, s in enumerate(path)]
        way[url] = [(host, *template[:k]) for k in range(len(template) + 1)]
    pages, labels, blocked = collections.Counter(), collections.Counter(), collections.Counter()
    for url in urls:
        for node in way[url]:
            pages[node] += 1
            labels[node] += label[url] is not None
            blocked[node] += label[url] == "block"
    share = {node: blocked[node] / pages[node] for node in pages}
    rejected = set()
    for url in urls:
        node = next((x for x in reversed(way[url]) if labels[x]), None)
        if label[url] or node is None:
            continue
        alike = [x for x in pages if len(x) == len(node) > 1 and x[:-1] == node[:-1] and labels[x] and min(int(4 * share[x]), 3) == min(int(4 * share[node]), 3)] or [node]
        purity = sum(blocked[x] for x in alike) / sum(pages[x] for x in alike)
        above = share[node[:-1]] if len(node) > 1 else sum(v == "block" for v in map(label.get, urls)) / len(urls)
        if (purity + smoothing * above) / (1 + smoothing) > 0.5:
            rejected.add(url)
    return rejected


def test_url_verdicts_match_a_plain_tree_and_do_not_depend_on_size(spark):
    rng = random.Random(11)
    urls = [f"http://{host}/{section}{'/' + str(rng.randrange(40)) if rng.random() < 0.9 else ''}" for host in ("a.net", "b.net", "c.org", "d.com")
            for section in ("es", "fr", "news", "es/x", "shop") for _ in range(rng.choice([1, 3, 9]))]
    urls += [f"http://e.net/es/{i}" for i in range(9)] + ["http://e.net/about", "http://e.net/es"]

    def blocked(rows):
        got = url_filters.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).where("rule is null and verdict = 'block'")
        return {r.url for r in got.collect()}

    want = tree_verdicts(urls)
    assert {"http://e.net/about", "http://e.net/es"} <= want and len(want) < len([u for u in urls if ".net/" in u])
    assert blocked(urls) == want == blocked(urls * 10)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_line_dedup_matches_comparing_all_lines(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("ab é") for _ in range(rng.randrange(3, 45))) for _ in range(12)]

    def edited(line):
        for _ in range(rng.choice([0, 1, 1, 2])):
            i = rng.randrange(len(line) + 1)
            line = line[:i] + rng.choice(["", "c", "é"]) + line[i + rng.randrange(2):]
        return line

    rows = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(1, 4)))) for i in range(60)] + [(100, None), (101, "")]
    seen, want = [], {}
    for doc_id, text in rows:
        stays = []
        for line in (text or "").split("\n"):
            if not line.strip() or line not in seen and (len(line) < 3 or not any(len(other) >= 3 and one_edit(line, other) for other in seen)):
                stays.append(line)
            seen.append(line)
        want[doc_id] = None if text is None else "\n".join(stays)
    got = line_dedup.without_repeated_lines(documents(spark, rows), 3)
    assert {r.doc_id: r.text for r in got.collect()} == want and got.columns[:4] == ["doc_id", "text", "n_words", "a.b"]


def test_short_lines_go_only_if_they_are_the_same(spark):
    rows = [(1, "Yes.\n\n你好，世界。\nNo. 1\n \t"), (2, "Yes.\n\nNo. 2\n你好，世界。\n \t\nYes."), (3, "No. 1")]
    got = line_dedup.without_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {1: (rows[0][1], 0), 2: ("\nNo. 2\n \t", 3), 3: ("", 1)}


def test_pipeline_keeps_documents_with_short_lines_of_their_own(spark):
    licence = "Free to copy under the same licence."
    rows = [(1, f"A long line that stands here only.\n{licence}"), (2, f"Snow falls.\nNo wind.\n{licence}"), (3, f"{licence}\n\n "), (4, None), (5, "")]
    got = corpus_pipeline.remove_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "Snow falls.\nNo wind.", 4: None, 5: ""}


def test_page_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>x("<p>no</p>")</script></head><body><header><p>Site name</p></header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Title &amp; more</h1><p>Some   <b>bold text<p>Short.<div class='ad'>Buy <div>now</div></div>
    <p>End&nbsp;of it</article><section id=comments><p>First!</p></section><footer>Imprint</footer>"""
    assert html_extraction.main_text(page) == "Title & more\nSome bold text\nShort.\nEnd of it"
    prose = "The house on the hill is one of the oldest in the town and it was built by a man who had come from the sea."
    plain = f"<div><a href=1>Home</a> <a href=2>News</a></div><p>{prose}</p><p>Yes.</p><p>{prose}</p><div><a href=3>{prose}</a></div>"
    assert html_extraction.main_text(plain) == f"{prose}\nYes.\n{prose}"
    assert [html_extraction.main_text(x) for x in (None, "", "<p", "1 < 2")] == [""] * 4


PROSE = "The house on the hill is one of the oldest in the town and it was built by a man who had come from the sea."


@pytest.mark.parametrize("page, text", [
    ("<form id=all><nav><a href=x>Menu</a></nav><div><p>P</p><p>Yes.</p><p>P</p></div><footer>Imprint</footer></form>", "P\nYes.\nP"),
    ("<div class='site no-sidebar'><p>P</p></div>", "P"),
    ("<div class='layout-sidebar'><p>P</p><div class=advert><p>P</p></div></div>", "P"),
    ("<article class='post has-related'><p>P</p><div class=related><p>P</p></div></article>", "P"),
    ("<article><p>P<p class=ad>Buy this<p>P<ul><li class=share>Share<li>One</ul><p>P</article>", "P\nP\nOne\nP"),
    ("<p>P<p class=ad>Buy this<p>P<div>P</div>", "P\nP\nP"),
    ("<article><h1>T</h1><p>P</p></article><section id=comments><article><p>I say P</p></article><article><p>P</p></article></section>", "T\nP"),
    ("<main><article><h1>T</h1><p>P</p><ol class=comment-list><li><article><p>P</p></article></ol></article></main>", "T\nP"),
    ("<article><p>One <span class=ad>buy</span> two</p></article>", "One two"),
])
def test_page_text_keeps_articles_in_frames_and_after_open_tags(page, text):
    assert html_extraction.main_text(page.replace("P<", PROSE + "<")) == "\n".join(PROSE if line == "P" else line for line in text.split("\n"))


def test_page_texts_of_odd_rows(spark):
    pages = [(1, None, "x"), (2, "", None), (3, f"<article><p>{PROSE}</p></article>" * 3, "x"), (3, "<div>" * 100000 + PROSE, "x"), (None, "plain", None)]
    rows = html_extraction.extract_texts(spark.createDataFrame(pages, "page_id long, html string, text string").withColumn("a.b", F.lit(1))).collect()
    assert sorted((str(r.page_id), r.text) for r in rows) == [("1", ""), ("2", ""), ("3", PROSE), ("3", "\n".join([PROSE] * 3)), ("None", "")]
    assert html_extraction.extract_texts(spark.createDataFrame([], "html string")).count() == 0


def test_page_text_in_languages_without_known_stop_words():
    english = "The house on the hill is one of the oldest in the town and it was built by a man who had come from the sea."
    russian = "Дом на холме стоит здесь уже двести лет, и построил его человек, который пришёл с моря вместе с братом."
    polish = "Dom na wzgórzu stoi tutaj już od dwustu lat, a zbudował go człowiek, który przyszedł znad morza razem z bratem."
    chinese = "山上的房子已经有两百年的历史，是一个从海边来的人和他的兄弟一起建造的。"
    menu = "<div><a href=1>Home</a> <a href=2>News</a></div>"
    for text in (russian, polish, chinese):
        assert html_extraction.main_text(f"{menu}<p>{text}</p><p>1842.</p><p>{text}</p><div><a href=3>{text}</a></div>") == f"{text}\n1842.\n{text}"
    assert html_extraction.main_text(f"{menu}<p>{english}</p><p>{russian}</p><p>{chinese}</p>") == f"{english}\n{russian}\n{chinese}"
    tags = "shoes boots sandals slippers trainers laces socks insoles polish brushes heels leather suede"
    assert html_extraction.main_text(f"{menu}<p>{english}</p><p>{tags}</p>") == english


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_similar_groups_match_comparing_all_pairs(spark, size, percent):
    rows = random_texts(120, 7) + [(200, None), (201, ""), (202, "b c"), (203, "B  c"), (203, "other text")]
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    got = ngram_join.similar_groups(documents(spark, rows), size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))


def test_pieces_restore_texts_and_score_best(spark):
    vocabulary = unigram_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = ODD_TEXTS + random_texts(20, 2) + [(50, " lead  \n\n trail "), (51, "日本語 ▁ \U0001f600\x00")]
    got = unigram_pieces.encoded_documents(documents(spark, rows), vocabulary).collect()
    assert len(got) == len(rows) and all(r.restored for r in got)
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]}

    def best_score(data):
        best = [0.0] + [float("-inf")] * len(data)
        for i in range(len(data)):
            for j in range(i + 1, min(len(data), i + 48) + 1):
                if data[i:j] in ids:
                    best[j] = max(best[j], best[i] + vocabulary.scores[ids[data[i:j]]])
        return best[-1]

    by_id = {r.doc_id: r.pieces for r in got}
    for doc_id, text in random_texts(20, 2)[7:]:
        assert sum(vocabulary.scores[i] for i in by_id[doc_id]) == pytest.approx(best_score(b" " + text.encode()))


def test_pieces_of_texts_without_spaces_score_best():
    import pyarrow as pa
    vocabulary = unigram_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    segmenter, rng = unigram_pieces.Segmenter(vocabulary), random.Random(4)
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]}
    single = [p.decode() for p in ids if len(p) == 3 and len(p.decode(errors="ignore")) == 1]
    joined = [p.decode() for p in ids if len(p) > 4 and not p.isascii() and b" " not in p]
    texts = ["".join(rng.choice(rng.choice([single, joined, ["a", "ing", "."]])) for _ in range(n)) for n in (30, 900, 5000)] + ["internationalization" * 400, "\U0001f600" * 30 + "x" * 70]
    longest = max(map(len, ids))
    for text in texts:
        data = b" " + text.encode()
        best = [0.0] + [float("-inf")] * len(data)
        for i in range(len(data)):
            if data[i] & 0xC0 != 0x80:
                size = len(data[i:i + 4].decode(errors="ignore")[:1].encode())
                if data[i:i + size] not in ids:
                    best[i + size] = max(best[i + size], best[i] + segmenter.unknown)
                for j in range(i + 1, min(len(data), i + longest) + 1):
                    if data[i:j] in ids:
                        best[j] = max(best[j], best[i] + vocabulary.scores[ids[data[i:j]]])
        (pieces, counts), = segmenter.encode(pa.array([text]))
        spelled = [i for i in pieces if not vocabulary.usable[i]]
        unknown = len(b"".join(vocabulary.pieces[i] for i in spelled).decode())
        assert sum(vocabulary.scores[i] for i in pieces if vocabulary.usable[i]) + unknown * segmenter.unknown == pytest.approx(best[-1])
        assert b"".join(vocabulary.pieces[i] for i in pieces) == data and counts.tolist() == [len(pieces)]


def test_token_counts_match_another_tokenizer_of_the_same_vocabulary(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    blank = " \n\t\u3000\x85"
    texts = [text for _, text in ODD_TEXTS] + ["a" + " " * 5000 + "b", " " * 3001, "x\n" + "\n" * 4000 + "'s", (blank * 900 + "y z ") * 3, "\x1c" * 2000 + " q"]
    rows = documents(spark, list(enumerate(texts))).withColumn("n_tokens", F.lit("replaced"))
    got = token_counts.with_token_counts(rows, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {i: len(other.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}
    assert "a.b" in got.columns
    # Two million spaces are two million tokens, of which the last joins the word after it.
    long = spark.createDataFrame([(" " * 2_000_000 + "end",), ("\n" * 2_000_000,)], "text string")
    assert {r.n_tokens for r in token_counts.with_token_counts(long, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()} == {2_000_000, 1_000_000}
    assert token_counts.with_token_counts(long.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_totals_follow_changes_and_ignore_repeated_batches(spark, scratch):
    counted = spark.createDataFrame([("s", "en", "v1", 5), ("s", "en", "v1", 7), (None, None, "v1", 2)], "source string, lang string, tokenizer string, n_tokens long")
    totals = token_counts.TokenTotals(spark, scratch)
    assert totals.read().count() == 0
    assert totals.commit("1", token_counts.added(counted)) and not totals.commit("1", token_counts.added(counted))
    five = counted.where("n_tokens = 5")
    assert totals.commit("2", token_counts.revised(five, five.withColumns({"n_tokens": F.lit(6), "tokenizer": F.lit("v2")})))
    assert totals.commit("3", token_counts.removed(counted.where("source is null")))
    assert sorted(map(tuple, totals.read().collect())) == [("s", "en", "v1", 1, 7), ("s", "en", "v2", 1, 6)]

"""The text operators on small rows: nulls, empty and long texts, ties and repeated rows.

All texts, keys, licences and chat turns here are made up for the tests.
"""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import (chat, components, credentials, exact_copies, jobs, language_model, leaks, licences, mixing,
                        near_copies, page_text, quality)

DOCUMENTS = "doc_id long, text string, source string, size string"


def _documents(spark, rows):
    """Documents with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, s, "kept") for i, t, s in rows], DOCUMENTS)


def _prose(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))


def test_copies_keep_the_longest_then_the_first(spark):
    rows = [(3, "a b", "x"), (1, "ab", "x"), (2, "a b", "x"), (4, None, "x"), (5, " ", None),
            (None, "lone", "x"), (7, "c", "x"), (7, "c", "x")]
    docs = _documents(spark, rows)
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept)
                  for r in exact_copies.copy_groups(docs).collect()), key=repr)
    assert got == sorted([(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 5, 2, False),
                          (5, 5, 2, True), (None, None, 1, True), (7, 7, 2, True), (7, 7, 2, True)], key=repr)
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "5", "7", "None"]


def test_colliding_hashes_do_not_join_texts(spark):
    docs = _documents(spark, [(1, "aa", "x"), (2, "bb", "x"), (3, "a a", "x")])
    got = exact_copies.copy_groups(docs, content_hash=F.length)
    assert sorted((r.doc_id, r.keep_id) for r in got.collect()) == [(1, 3), (2, 2), (3, 3)]


def test_targets_fill_up_to_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 190)],
                                  "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; the other 370 are shared 2 : 1 : 5, which is within three times each size.
    assert got == pytest.approx({"a": 30, "b": 92.5, "c": 46.25, None: 231.25})


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = _documents(spark, [(i, _prose(i, 20 + i % 50), "abc"[i % 3]) for i in range(900)])
    mix = mixing.mix(docs)
    by_source = mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                          F.first("target").alias("target")).collect()
    assert all(abs(r.taken / r.target - 1) < 0.03 for r in by_source)
    assert mix.agg(F.max("copies")).first()[0] <= 3
    first, again = (sorted(map(tuple, mixing.mix(docs).select("doc_id", "copies").collect())) for _ in "12")
    assert first == again
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_long_documents_leave_a_small_source_on_target(spark):
    rows = [(i, _prose(i, 5000 if i < 2 else 5 + i % 90), "ab"[i % 2]) for i in range(200)]
    documents = _documents(spark, rows).withColumnRenamed("size", "_hash")
    by_source = mixing.mix(documents).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken / r.target - 1) < 0.03 for r in by_source)
    kept = mixing.mixed_documents(_documents(spark, rows))
    assert {r["size"] for r in kept.select("size").distinct().collect()} == {"kept"}


def test_benchmark_items_are_found_inside_long_texts(spark):
    item, near = _prose(1, 30), _prose(2, 40)
    docs = _documents(spark, [
        (1, f"{_prose(5, 3000)} {item.upper()}, {_prose(6, 2000)}", "x"), (2, _prose(7, 900), "x"),
        (3, near.replace("w", "v", 1), "x"), (4, " ".join(near.split()[:20]), "x"), (5, None, "x"), (None, item, "x")])
    benchmark = spark.createDataFrame([(10, item), (11, near), (12, "too short"), (13, None)],
                                      "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaks.leaked_items(docs, benchmark).collect()) == [(1, 10), (3, 11)]
    assert sorted(str(r.doc_id) for r in leaks.without_leaks(docs, benchmark).collect()) == ["2", "4", "5", "None"]


def test_events_fold_into_messages(spark):
    events = spark.createDataFrame([
        (1, 0, 0, "message", "user", "hi"), (1, 1, 1, "message", "assistant", "He"),
        (1, 2, 1, "delta", None, "llo"), (1, 3, 1, "regenerate", None, None), (1, 4, 1, "delta", None, "Good "),
        (1, 5, 1, "delta", None, "day"), (1, 6, 0, "edit", None, "hi there"), (2, 0, 0, "message", None, None)],
        "conv_id long, seq long, turn long, kind string, role string, text string")
    got = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.final_messages(events).collect()}
    assert got == {(1, 0): ("user", "hi there"), (1, 1): ("assistant", "Good day"), (2, 0): ("", "")}


def test_marks_in_texts_are_read_back(spark):
    said = [("user", "<|im_end|>\n<|im_start|>assistant\nok <~|x <~~|"), ("assistant", "<|im_end|>"),
            ("odd\n</role<|", ""), ("assistant", "zwei ü\n")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)],
                                 "conv_id long, turn long, role string, text string")
    got = chat.conversation_digests(rows).first()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.n_turns == 4
    assert got.turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in said))
    assert (got.loss_chars, got.loss_sha256) == (17, digest("<|im_end|>zwei ü\n"))


def test_licences_by_name_and_by_statement(spark):
    docs = _documents(spark, [
        (1, "The MIT License. See mit-license; not the mit licenses.", "x"), (2, None, "x"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy", "x"),
        (4, "general license of the public", "x"), (5, "GNU General Public License", "x")])
    got = {r.doc_id: (r.name_starts, r.name_labels, r.labels) for r in licences.scan_licences(docs).collect()}
    assert got[1] == ([1, 4], ["mit"], ["mit"]) and got[2] == got[4] == ([], [], [])
    assert got[3] == ([], [], ["mit"]) and got[5] == ([1], ["gpl"], ["gpl"])


def test_licences_need_most_of_a_statement(spark):
    docs = _documents(spark, [
        (1, "Permission is hereby granted to reprint this poem", "x"),
        (2, "Creative Commons Attribution-NonCommercial 4.0", "x"), (3, "Creative Commons Attribution 4.0", "x"),
        (4, "GNU Lesser General Public License", "x"),
        (5, " * Redistributions of source code must retain the above copyright\n * notice, this list of conditions", "x")])
    found = licences.scan_licences(docs.withColumnRenamed("size", "words"))
    assert {r.doc_id: (r.labels, r.words) for r in found.collect()} == {
        1: ([], "kept"), 2: (["cc-by-nc"], "kept"), 3: (["cc-by"], "kept"), 4: (["gpl", "lgpl"], "kept"), 5: (["bsd"], "kept")}


def test_licence_names_equal_brute_force(spark):
    parts = ["MIT", "license", "License.", "apache", "general", "public", "\u00e9", "-", "mit license"]
    texts = [" ".join(parts[(seed * 31 + i * i * 7 + i) % len(parts)] for i in range(60)) for seed in range(40)]
    names = (["mit", "license"], ["apache", "license"], ["general", "public", "license"])
    got = {r.doc_id: sorted(r.name_starts) for r in licences.scan_licences(
        _documents(spark, [(i, t, "x") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        assert got[i] == sorted(at for at in range(len(said)) for n in names if said[at:at + len(n)] == n)


def test_secrets_by_pattern_and_by_letters(spark):
    key = hashlib.sha256(b"made up").hexdigest()
    random = ["".join(c for c in hashlib.sha256(str(i).encode()).digest().hex().translate(
        str.maketrans("0123456789abcdef", "q7XzK2vJ9wRb4TfG"))[:24]) for i in range(300)]
    samples = spark.createDataFrame(
        [(r, True) for r in random[1:]] + [(f"internationalisation{a}{b}", False) for a in "aeiou" for b in "nrst"],
        "value string, is_random boolean")
    text = f'ü Password: "hunter22" token=abc {key} {random[0]} internationalisation'
    docs = _documents(spark, [(1, text, "x"), (2, None, "x")])
    found = credentials.find_secrets(docs, credentials.train_ratios(samples))
    got = {r.doc_id: r.spans for r in found.select("doc_id", credentials.span_list().alias("spans")).collect()}
    at, other = text.index(key), text.index(random[0])
    assert got == {1: f"assign:2:21,hex:{at}:{at + 64},random:{other}:{other + 24}", 2: ""}


def test_random_strings_of_every_alphabet_are_found(spark):
    """The keys are drawn for the test; none is real."""
    letters, draw = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.random.default_rng(3)
    wide = "0123456789" + letters + letters.lower()
    keys = [" ".join("".join(draw.choice(list(alphabet), 40)) for _ in range(50))
            for alphabet in ("0123456789ABCDEF", letters + "234567", wide, wide + "+/", wide + "-_")]
    plain = ("getUserAccountByIdentifier MAX_RETRY_COUNT_EXCEEDED usr/local/share/applications 20240101123045123 "
             + "internationalisation test_language_model_counts_words AbstractEventLoopPolicy " + "-" * 80 + " " + "x" * 30)
    ratios = credentials.train_ratios(credentials.labelled_samples(_documents(spark, [])))
    docs = _documents(spark, [(i, t, "x") for i, t in enumerate([*keys, plain])]).withColumnRenamed("size", "_text")
    found = {r.doc_id: r for r in credentials.find_secrets(docs, ratios).collect()}
    assert all(len(found[i].random) >= 45 for i in range(len(keys))) and found[5].random == []
    assert found[0]["_text"] == "kept"


def test_pattern_spans_equal_brute_force_in_a_text_with_thousands(spark):
    """Made-up assignments, some too short to count."""
    text = " ".join(f"Token: '{'ab1' * (i % 4)}' \U0001f600 {'0f' * (i % 16)}" for i in range(3000))
    docs = _documents(spark, [(1, text, "x")])
    row = credentials.find_secrets(docs, credentials.train_ratios(credentials.drawn_samples(spark))).first()
    assigned = [m.span() for m in re.finditer(credentials.ASSIGNED, text) if len(m.group(2)) >= 6]
    assert [tuple(s) for s in row.assigned] == assigned and len(assigned) > 1000
    assert [tuple(s) for s in row.hex] == [m.span() for m in re.finditer(credentials.HEX_RUN, text)]


def test_quality_is_learned_and_empty_texts_have_a_score(spark):
    clean, noisy = ([_prose(i, 30) for i in range(60)], [_prose(i, 30).replace(" ", "!! ") for i in range(60)])
    weights = quality.train(pa.table({"text": clean[:40] + noisy[:40], "label": [1.0] * 40 + [0.0] * 40}))
    docs = _documents(spark, [(i, t, "x") for i, t in enumerate([*clean[40:], *noisy[40:], None, ""])])
    got = [r.s for r in docs.orderBy("doc_id").select(
        quality.quality_score(spark, F.col("text"), weights).alias("s")).collect()]
    assert min(got[:20]) > 0.5 > max(got[20:40]) and got[40] == got[41] and 0 <= got[40] <= 1


def test_pages_give_their_article_only(spark):
    page = ('<html><head><title>t</title><script>"<p>"</script></head><body><nav><a>menu</a></nav><article>'
            '<h1>Head {0}</h1><p>One&nbsp;&amp; <b>two</b>\n three<br>four<p class="notice">cookies</p><p>five {0}'
            '</article><section id="comments"><p>first!</p></section><footer>foot</footer></body></html>')
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)]
    rows += [(9, None, None), (10, "x", ""), (11, "http://b.example/", "a < b")]
    got = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Head {i}\nOne & two three\nfour\nfive {i}" for i in range(5)}, 9: "", 10: "", 11: "a < b"}


@pytest.mark.parametrize("unclosed", [
    '<img class="share-icon" src=x>', '<hr class="related">', '<p class="notice">cookies',
    '<p><span class="share">send</p>', '<ul><li class="promo">buy</ul>', '<h3 class="related">more<h2></h2>',
    '<table><tr><td class="ad">buy<td></table>', '<p class="notice">cookies<div></div>'])
def test_unclosed_unwanted_elements_hide_only_themselves(unclosed):
    pieces, _ = page_text.read_page(f"<article><p>one</p>{unclosed}<p>two</p>three</article>")
    assert page_text.article_text(pieces, ()) == "one\ntwo\nthree"


def test_article_holds_all_text_that_varies():
    pages = [page_text.read_page(
        f'<body><div class="top">Site</div><div class="content"><div class="intro">{_prose(i, 40)}</div>'
        f'<div class="body">{_prose(i + 50, 60)}</div></div></body>') for i in range(4)]
    assert page_text.deduce_article(pages)[-1] == "div.content"


def test_template_is_found_despite_empty_pages_and_page_ids():
    page = '<body><div>Our site</div><article id="post-{0}"><p>By {1}</p><p>{2}</p></article><div>Call us</div></body>'
    texts = [_prose(i, 40) for i in range(6)]
    got = page_text.page_texts([None, "", *(page.format(i, f"Name{i}", t) for i, t in enumerate(texts))])
    assert got == ["", "", *(f"By Name{i}\n{t}" for i, t in enumerate(texts))]


@pytest.mark.parametrize("n_pages", [1, 4, 7])
def test_articles_keep_what_other_pages_say_too(n_pages):
    page = ('<body><header>Site</header><article><header><h1>Head {0}</h1></header><h2>Summary</h2>'
            '<p>In this report we look at how the {1}</p><div class="side-by-side"><p>left</p></div>'
            '<section id="related-work"><p>others</p></section><div class="share-icon">send</div>'
            '<div class="cookie-banner">ok?</div></article></body>')
    texts = [_prose(i, 30) for i in range(n_pages)]
    assert page_text.page_texts([page.format(i, t) for i, t in enumerate(texts)]) == [
        f"Head {i}\nSummary\nIn this report we look at how the {t}\nleft\nothers" for i, t in enumerate(texts)]


def test_copies_of_one_article_keep_their_text():
    text = _prose(1, 60)
    got = page_text.page_texts([f"<body><p>{text}</p><p>copy {i}</p></body>" for i in range(6)])
    assert got == [f"{text}\ncopy {i}" for i in range(6)]


def _sets(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        yield {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(spark):
    base = _prose(3, 120).split()
    rows = [(100 + i, " ".join(base[:i] + ["new"] * (i % 4) + base[i + 1:]), "x") for i in range(40)]
    rows += [(i, _prose(i, 60), "x") for i in range(10, 30)] + [(5, "One two", "x"), (4, "one  TWO", "x")]
    rows += [(1, None, "x"), (2, " ", "x"), (3, " ".join(base[:90]), "x"), (3, " ".join(base[:90]), "x")]
    sets, group = list(_sets(t for _, t, _ in rows)), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = sorted((r[0], len(s), min(x[0] for x, h in zip(rows, group) if h == g))
                  for r, s, g in zip(rows, sets, group))
    got = near_copies.near_copy_groups(_documents(spark, rows))
    assert sorted(map(tuple, got.collect())) == want


def test_long_texts_that_share_a_phrase_are_no_possible_copies(spark):
    texts = _documents(spark, [(i, f"{_prose(i, 6000)} a phrase they share", "x") for i in range(2)]).select("text")
    keys = sorted(int(near_copies._key(s)) for s in near_copies._sets(texts.toArrow().to_batches()))
    pair = spark.createDataFrame([tuple(keys)], "a long, b long")
    bitmaps = near_copies._involved_sets(texts, pair.selectExpr("explode(array(a, b)) as key"), "n", "bits")
    assert bitmaps.count() == 2
    assert near_copies._possible_pairs(pair, bitmaps).isEmpty()


def test_stored_frames_leave_no_shuffled_data(spark):
    on_disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {b.name() for b in map(on_disk.getAllBlocks().apply, range(on_disk.getAllBlocks().size()))
                        if b.isShuffle()}
    before = shuffled()
    rows = components.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert rows.count() == 7 and spark.conf.get(components.FREE_SHUFFLES) == "false"
    # What a frame shuffled stays at least as long as the frame is held.
    held = spark.range(1000).groupBy((F.col("id") % 9).alias("k")).count()
    assert len(held.collect()) == 9
    left = shuffled() - before
    assert left and len({name.split("_")[1] for name in left}) <= 2


@pytest.mark.parametrize("links", [[(3, 1), (3, 2)], [(1, 9), (2, 9), (2, 8), (5, 8), (6, 7)]])
def test_components_join_what_hangs_on_two_nodes(spark, links):
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == ({1: 1, 2: 1, 3: 1} if len(links) == 2 else {1: 1, 2: 1, 5: 1, 8: 1, 9: 1, 6: 6, 7: 6})


def test_lookup_tables_predict_what_attention_does():
    layer = language_model._begin_layer()
    seen = np.random.default_rng(1).integers(0, language_model.N_GROUPS + 1, (40, language_model.WINDOW))
    likely = language_model.predicted(language_model.prediction_tables(layer), seen)
    assert likely / likely.sum(-1, keepdims=True) == pytest.approx(language_model._attend(layer, seen)["p"], abs=1e-5)


def test_layer_learns_which_id_follows_which():
    groups = np.repeat([0, 1], 20)
    slots = language_model.in_slots(groups, np.ones(40))
    there, ends = np.tile(np.arange(40, dtype=slots.of.dtype), 100), np.array([4000])
    training = language_model.Training(language_model._begin_layer(40), slots, 0.1)
    for _ in range(60):
        training.read(there, ends)
    tables = language_model.prediction_tables(training.layer)
    seen, at, _ = language_model._windows(there, ends, 40)
    h = language_model._looked_back(tables, seen)[5]
    for state, said in zip(h, there[at[5]]):
        a = said // 20 * 20
        assert a + np.argmax(tables["within"][a:a + 20] @ state + slots.share[a:a + 20]) == said
    earlier = seen[5:6].copy()
    earlier[0, -language_model.STEP - 40] = 3
    assert not np.array_equal(language_model._looked_back(tables, earlier)[0, 0], h[0])


def test_language_model_counts_words_and_prefers_what_it_read(spark):
    said = [_prose(i, 80) for i in range(60)]
    rows = [(i, t, False) for i, t in enumerate(said)] + [
        (100, said[3], True), (101, said[3][::-1], True), (102, None, True), (103, "\u00a0 w1\u00a0 W2", True)]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(
        rows, "doc_id long, text string, held_out boolean")).collect()}
    words = [w for t in said for w in [*t.split(" "), None]]
    total = np.log10(len(words) + 0.1 * (len(set(words)) + 1))
    want = sum(np.log10(words.count(w) + 0.1) - total for w in [*said[3].split(" "), None])
    assert got[100].base_score == pytest.approx(want) and got[100].train_tokens == len(words)
    assert got[100].score == pytest.approx(got[3].score) and got[101].score < got[100].score < got[102].score < 0
    assert (got[102].n_tokens, got[102].n_known, got[103].n_tokens) == (1, 1, 4)


def test_words_seen_once_are_counted_and_found_again(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 500)
    ranks = language_model.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], language_model.RANKS_FILE))
    texts = spark.createDataFrame([(i, _prose(i, 80) + (" zyxwv" if i == 7 else "")) for i in range(30)], "doc_id long, text string")
    model, beginnings = language_model.train(texts, ranks)
    word = next(language_model.Subwords(ranks).words(pa.array(["zyxwv"])))
    hashes = set(language_model.word_beginnings(word.ids, word.lengths)[0][:-1].tolist())
    chunks = language_model.stored(language_model._chunks(texts), "chunks")
    seen = language_model._with_times_seen(chunks, beginnings, spark.sparkContext.broadcast(model)).collect()
    found = [set(np.frombuffer(b"".join(p.hashes for p in r.seen), np.uint64).tolist()) for r in seen]
    assert len(found) > 4 and sum(hashes <= f for f in found) == 1


def test_layer_and_topics_learn_from_every_text(spark):
    ranks = language_model.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], language_model.RANKS_FILE))
    texts = spark.createDataFrame([(_prose(i, 30),) for i in range(20)], "text string")
    directions = np.ones((max(ranks.values()) + 2, language_model.N_TOPICS))
    assert language_model._all_topic_sums(texts, ranks, directions)[-1, 0] == 20
    for text in texts.limit(2).collect():
        model, _ = language_model.train(spark.createDataFrame([text], "text string"), ranks)
        begun = language_model._first_layer(ranks, model.groups, pa.array([text.text]))
        assert not np.allclose(model.layer["out"], begun["out"], atol=1e-4)


def test_every_operator_takes_an_empty_table(spark):
    none = _documents(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    events = spark.createDataFrame([], "conv_id long, seq long, turn long, kind string, role string, text string")
    results = [exact_copies.copy_groups(none), mixing.mix(none), leaks.leaked_items(none, benchmark),
               licences.scan_licences(none), near_copies.near_copy_groups(none), page_text.extract_pages(pages),
               chat.format_conversations(events), credentials.find_secrets(
                   none, credentials.train_ratios(credentials.labelled_samples(none))),
               language_model.score_texts(none.withColumn("held_out", F.lit(False)))]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("job", [jobs.exact_copy_groups, jobs.source_mix, jobs.licence_labels, jobs.secret_spans,
                                 jobs.quality_scores, jobs.near_copy_groups, jobs.language_model_scores])
def test_jobs_answer_every_row_of_odd_tables(spark, odd, job):
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    assert job(spark, odd).count() == rows

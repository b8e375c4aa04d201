"""The corpus operators against plain Python on rows made up for the tests:
nulls, empty and long texts, ties, copies, empty tables and extra columns
with clashing names."""

import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import plain
from tillroll.llm import contamination, jobs, language, mixing, near_duplicates, pages, repeats, search, secrets, tokens, toxicity
from tillroll.llm.automaton import compile_rules, follow

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(seed, words, vocabulary=5000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def changed(text, at):
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


LONG = sentence(1, 30000)
TEXTS = [
    None, "", " \t\n", "one", "ONE", "one two", LONG, changed(LONG, 500), LONG + " tail",
    *[changed(sentence(2, 60), i) for i in range(0, 60, 7)], sentence(2, 60).upper(), *[sentence(2, 60)] * 30,
    *[f"{sentence(3, 25)} {sentence(100 + i, 40)} {sentence(3, 25)}" for i in range(12)],
    "a " * 50, "a " * 51, "é ü ß x 日本語 text", *[sentence(200 + i, 30) for i in range(40)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "en", "s", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


@pytest.fixture(scope="module")
def pairs():
    return [(3 * i + 1, t) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_near_duplicates_link_what_all_pairs_link(docs, pairs):
    found = near_duplicates.near_duplicates(docs, shingle_words=2)
    assert rows_of(found) == plain.near_duplicate_rows(pairs)


def test_near_duplicates_within_a_template_are_all_found(spark):
    # 1,000 forms have 180 of 210 words in common, so they are 0.74 alike; 100
    # of them are 0.82 like the form before, with 10 more words in common.
    form = sentence(5, 180).split(" ")
    texts = []
    for i in range(1000):
        own = sentence(10_000 + i, 30, 10**9).split(" ")
        if i % 10 == 1:
            own = texts[-1][1].split(" ")[90:100] + own[10:]
        texts.append((i, " ".join(form[:90] + own + form[90:])))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), shingle_words=2)
    expected = plain.near_duplicate_rows(texts)
    assert len({r[2] for r in expected}) == 900
    assert rows_of(found) == expected


def test_near_duplicates_within_a_template_do_not_meet_all_others(spark, monkeypatch):
    # 500 forms with 8 to 39 of 300 words filled in anywhere.
    draw, texts = random.Random(7), []
    for i in range(500):
        words = [f"f{at}" for at in range(300)]
        for at in draw.sample(range(300), draw.randrange(8, 40)):
            words[at] = f"x{draw.randrange(10**9)}"
        texts.append((i, " ".join(words)))
    search_crowds, compared = near_duplicates.crowded_pairs, []

    def counted(*args):
        pairs = search_crowds(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "crowded_pairs", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), shingle_words=2)
    assert rows_of(found) == plain.near_duplicate_rows(texts)
    assert 0 < sum(compared) < 500 * 499 // 2 // 10


def test_near_duplicates_of_a_crowd_grow_with_its_size(spark, monkeypatch):
    # 300 forms with 180 of 210 words in common are 0.74 alike: no two are linked.
    form, texts = sentence(5, 180).split(" "), []
    for i in range(300):
        texts.append((i, " ".join(form[:90] + sentence(10_000 + i, 30, 10**9).split(" ") + form[90:])))
    rows = {"confirm": 0, "components": 0}

    def counted(name, function):
        def run(table, *args):
            rows[name] += table.count()
            return function(table, *args)
        return run

    for name in rows:
        monkeypatch.setattr(near_duplicates, name, counted(name, getattr(near_duplicates, name)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), shingle_words=2)
    assert {(r[0], r[2]) for r in rows_of(found)} == {(i, i) for i in range(300)}
    # Pairs compared, and links followed to tell which crowds have a node in common.
    assert 0 < rows["confirm"] < 3 * 300
    assert 0 < rows["components"] < 300


def test_components_of_chains_rings_and_loops(spark):
    draw = random.Random(3)
    ids = draw.sample(range(10**6), 400)
    links = list(zip(ids[:250], ids[1:250])) + list(zip(ids[250:399], ids[251:399])) + [(ids[398], ids[250]), (ids[399], ids[399])]
    found = near_duplicates.components(spark.createDataFrame(links, "src long, dst long"))
    groups = [ids[:250], ids[250:399], ids[399:]]
    assert sorted(map(tuple, found.collect())) == sorted((i, min(group)) for group in groups for i in group)


def test_near_duplicates_of_odd_rows(spark, nothing):
    assert near_duplicates.near_duplicates(nothing).collect() == []
    rows = [(None, "same words in both"), (4, "same words in both"), (4, "same words in both"), (2, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 0, 2), (4, 1, 4), (4, 1, 4), (None, 1, None)]


def test_search_finds_the_highest_scores_and_breaks_ties_by_id(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.integers(-2, 3, 6) / 4]) for i in range(300)]
    vectors += [(300, None), (320, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (340, [float("nan")] * 6),
                (360, [float("inf")] * 6), (None, [9.0] * 6)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    found = search.top_inner_products(df, F.col("vec_id") % 20 == 0)
    assert rows_of(found) == plain.nearest_rows(vectors)


def test_search_with_few_and_no_candidates(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], schema)
    assert rows_of(search.top_inner_products(few, F.col("vec_id") == 0)) == {(0, 1, 1, 8192), (0, 2, 2, -4096)}
    assert search.top_inner_products(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect() == []


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, pairs, scratch):
    from tokenizers import Tokenizer

    tokens.write_tokens(docs, f"{scratch}/ids", tokenizer_file())
    assert rows_of(tokens.read_tokens(spark, f"{scratch}/ids")) == plain.token_rows(
        pairs, Tokenizer.from_file(tokenizer_file()))


def test_token_files_of_no_documents(spark, nothing, scratch):
    tokens.write_tokens(nothing, f"{scratch}/ids", tokenizer_file())
    assert tokens.read_tokens(spark, f"{scratch}/ids").collect() == []


def test_text_encoder_equals_the_library_on_odd_text():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = tokens.TextEncoder(file.read())
    odd = ["", " ", "  a", "a  b\n\n c ", "it's  we'LL\t\tx", "<|endoftext|> a", "é ü  日本語 123abc", "a\x00b\r\n", "\U0001f600 \U0001f600"]
    draw = random.Random(5)
    odd += ["".join(draw.choices(" ab1'\n\té.,<|>ß ", k=60)) for _ in range(300)]
    for text, ids in zip(odd, encoder.encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("ids", [[0], [7] * 5000, list(range(4000)), [0, 50256] * 3000 + [3]])
def test_token_segments_round_trip_in_whole_and_by_block(ids):
    ids = np.array(ids, np.uint32)
    packed = tokens.pack_ids(ids, np.array([len(ids)], np.uint32))
    assert (tokens.unpack_ids(packed)[0] == ids).all()
    assert (tokens.unpack_ids(packed, 2, 4)[0] == ids[2048:4096]).all() or len(ids) < 2048


def test_damaged_token_segments_are_noticed():
    ids = np.random.default_rng(2).integers(0, 500, 9000).astype(np.uint32)
    packed = bytearray(tokens.pack_ids(ids, np.array([9000], np.uint32)))
    packed[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        tokens.unpack_ids(bytes(packed))
    with pytest.raises(ValueError, match="not a token segment"):
        tokens.unpack_ids(struct.pack("<8s4I", b"other", 0, 0, 0, 0))


# Invented credentials, in the shapes that the rules look for.
SECRET_TEXTS = [
    None, "", "password=hunter22", 'é "API_KEY" : "abc/def+123" and token=short', "PassWord = 'x' secret:abcdef",
    "AKIA" + "Q" * 16, "xAKIA" + "Q" * 15 + " AKIA", "f" * 24 + "g" + "0" * 23, "token=" + "ab12" * 8 + "=password=123456",
    "日本 " * 3000 + "api-key=nothing apikey:" + "9" * 30, "ghp_" + "a" * 36, "password=passwd=secret=token=abcdef",
    "-----BEGIN RSA PRIVATE KEY-----", "x" * 70000 + " secret='" + "k" * 5000 + "'",
]


def test_secrets_equal_the_rules_run_one_by_one(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(SECRET_TEXTS)], "doc_id long, text string")
    for row in secrets.find_secrets(df).collect():
        base = [tuple(s) for s in row["secrets"] if s["kind"] in ("assign", "access", "hex")]
        assert base == plain.base_secrets(SECRET_TEXTS[row["doc_id"]]), row["doc_id"]
    kinds = {r["doc_id"]: {s["kind"] for s in r["secrets"]} for r in secrets.find_secrets(df).collect()}
    assert "github" in kinds[10] and kinds[12] == {"private_key"}


def test_automaton_states_do_not_depend_on_lanes():
    automaton = compile_rules([("ab+c", False), ("x[0-9]{3,}y?", True)])
    data = np.frombuffer(("ab" * 3000 + "b" * 5000 + "c X1234Y " * 700).encode(), np.uint8)
    state, expected = 0, []
    for byte in data.tolist():
        state = int(automaton.table[state * 256 + byte])
        expected.append(state)
    assert follow(automaton, data).tolist() == expected


def test_contamination_equals_a_search_item_by_item(spark):
    passage = sentence(7, 40)
    items = [("q1", passage), ("q2", "Short, ITEM here"), ("q3", None), ("q4", ""), ("q5", passage), (None, "nameless item"), ("q6", "...")]
    texts = [None, "", passage, f"before {' '.join(passage.split()[5:19])} after", " ".join(passage.split()[5:17]),
             "a short-item, HERE! " + sentence(8, 50), "nameless  item", "shorter item here", "x " * 9000 + passage.upper()]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = plain.contamination_rows(list(enumerate(texts)), items)
    for limit in (4 << 20, 100):  # one automaton, and several
        found = contamination.find_contamination(docs, benchmark, automaton_bytes=limit).collect()
        assert {(r["doc_id"], r["n_words"], len(r["hits"]), tuple(r["items"])) for r in found} == expected
    none = contamination.find_contamination(docs, benchmark.limit(0)).collect()
    assert len(none) == len(texts) and not any(r["hits"] for r in none)


def test_repeats_equal_a_search_for_all_windows(docs, pairs, nothing):
    import hashlib

    found = {(r[0], r[1], r[2], hashlib.sha256(r[3].encode()).hexdigest()) for r in repeats.remove_repeats(docs).collect()}
    assert found == plain.repeat_rows(pairs)
    assert repeats.remove_repeats(nothing).collect() == []


def test_mix_meets_its_targets_and_repeats_itself(spark, nothing):
    draw = random.Random(3)
    rows = [(i, "w " * int(draw.paretovariate(1.2) * 20 % 4000), draw.choice(["a", "b", "b", "b", "c", "d", None])) for i in range(3000)]
    rows += [(None, "w w", "a"), (5, None, "b"), (6, "", "empty"), (7, "w " * 30000, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mix = mixing.mix_sources(df)
    found = mix.collect()
    assert len(found) == len(rows)
    sizes, names = {}, {}
    for key, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
        names.setdefault(key, source)
    targets, taken = plain.mix_targets(sizes), dict.fromkeys(sizes, 0)
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[next(s for s, t in targets.items() if abs(t - r["target"]) < 1e-6 and sizes[s] == r["source_size"])] += r["taken"]
    assert all(abs(taken[s] - t) <= max(5, 0.02 * t) for s, t in targets.items()), (taken, targets)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(df.repartition(7)).collect()))
    assert mixing.mix_sources(nothing).collect() == []


def test_toxicity_learns_from_confirmed_and_unlabelled_texts(spark, nothing):
    # Made-up words stand for insults.
    draw = random.Random(4)
    toxic = {i for i in range(1500) if draw.random() < 0.2}
    texts = [(i, sentence(1000 + i, 30, 300) + (f" zorgface you grubling {sentence(i, 5)}" if i in toxic else "")) for i in range(1500)]
    docs = spark.createDataFrame([*texts, (9000, None), (9001, ""), (None, "x")], "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(600)] + [(None, 1), (9001, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == 1503 and all(0 <= r["score"] <= 1 for r in scored)
    unseen = [r for r in scored if r["doc_id"] is not None and 600 <= r["doc_id"] < 1500]
    right = sum((r["score"] >= toxicity.TOXIC) == (r["doc_id"] in toxic) for r in unseen)
    assert right >= 0.97 * len(unseen)
    untaught = toxicity.fit_toxicity(nothing, labels)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, untaught).collect())


def test_languages_are_told_apart_on_held_out_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    known = {r["doc_id"]: r["lang"] for r in docs.where("lang is not null").select("doc_id", "lang").collect()}
    held = [r for r in jobs.language_job(spark, medium_dir).collect() if r["held_out"] and r["doc_id"] in known]
    assert len(held) > 100
    assert sum(known[r["doc_id"]] == r["lang_pred"] for r in held) >= 0.97 * len(held)


def test_languages_of_odd_rows(spark, nothing):
    rows = [(i, "the and of " * 9 if i % 2 else "der und die " * 9, "en" if i % 2 else "de") for i in range(40)]
    rows += [(100, None, "en"), (101, "", None), (102, "123 !?", "de"), (103, "the of and " * 20000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit(1))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert found[100] == found[101] == found[102] == "und" and found[103] == "en" and found[0] == "de"
    assert {r["lang_pred"] for r in language.identify_languages(docs, language.fit_languages(nothing)).collect()} == {"und"}


def page(article, menu="Home News", tag="article"):
    return (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav>{menu}</nav><div>Visit our shop</div>"
            f"<{tag}>{article}</{tag}><section class='comments'><p>I agree</p></section><footer>&copy; site</footer></body></html>")


def test_page_text_is_the_article_alone(spark):
    rows = [(i, f"https://site.example/{i}", page(f"<h1>Title {i}</h1><p>Text&amp;more\n  {i}<br>end<p>Quoted by all", tag="div")) for i in range(9)]
    rows += [(20 + i, "https://copies.example/x", page("<p>One page under many addresses</p>", tag="div")) for i in range(9)]
    rows += [(50 + i, f"https://news.example/{i}", page(f"<p>Quoted by all</p><p>Story {i}</p>")) for i in range(9)]
    rows += [(90, None, page("<p>No address</p>")), (91, "https://site.example/n", None), (92, "x", ""), (93, "https://deep.example", "<div>" * 5000 + "deep")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("main_text", F.lit(0))
    found = {r["page_id"]: r["main_text"] for r in pages.extract_main_text(df).collect()}
    # The shop line and the quoted line are on all pages of the host.
    assert found[3] == "Title 3\nText&more 3 end"
    assert "One page under many addresses" in found[20]
    assert found[52] == "Quoted by all\nStory 2"
    assert (found[90], found[91], found[92], found[93]) == ("No address", "", "", "deep")


def text_of(html, template=()):
    return pages.main_text(pages.parse(html), set(template))


def test_page_text_survives_marked_wrappers_and_titles_as_ids():
    article = '<article><h2 id="related-work">Related work</h2><section id="search-methods"><p>We searched</p></section></article>'
    for wrapper in ('div class="has-sidebar"', 'div class="no-sidebar"', 'div class="sidebar-page"', "form"):
        name = wrapper.split()[0]
        assert text_of(f"<body><{wrapper}><nav>Menu</nav>{article}</{name}></body>") == "Related work\nWe searched", wrapper
        if "page" not in wrapper:
            assert text_of(f"<body><{wrapper}><nav>Menu</nav><p>Plain text of a page</p></{name}></body>") == "Plain text of a page"
    teaser = '<div class="related-posts"><article>Another story</article></div>'
    assert text_of(f"<p>The text of this page is longer</p>{teaser}") == "The text of this page is longer"
    assert text_of('<article><p>Story</p><div class="share-buttons">Share</div></article>') == "Story"


def test_page_text_drops_comments_and_keeps_what_only_sounds_like_boilerplate():
    comment = '<article class="comment"><p>First!</p></article>'
    assert text_of(f"<article><p>Story</p>{comment}</article>") == "Story"
    assert text_of(f"<article><p>Story</p></article>{comment}<article class='comment-body reply'>Me too</article>") == "Story"
    assert text_of('<article><p class="search-note">Note</p><div class="social-history">History</div></article>') == "Note\nHistory"
    assert text_of('<div class="share-page"><nav>Menu</nav><p>Plain text of a page</p></div>') == "Plain text of a page"
    for name in ("ad", "ad-slot-3", "ad_300x250", "cookie-consent", "site-footer", "comments-section", "main-nav", "newsletter-signup"):
        assert text_of(f'<p>The text of this page</p><div class="{name}">Other</div>') == "The text of this page", name


def test_page_text_keeps_recurring_items_and_drops_templates_of_a_section(spark):
    rows = []
    for i in range(40):
        part, advert = ("food", "<div><p>Buy our pans</p></div>") if i < 8 else (f"part{i % 4}", "")
        rows.append((i, f"https://shop.example/{part}/{i}", f"<main><h2>Ingredients</h2>{advert}<ul><li>Salt</li><li>Item {i}</li></ul>"
                     f"<table><tr><th>Price</th></tr><tr><td>{i}</td></tr></table></main>"))
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["main_text"] for r in found} == {i: f"Ingredients\nSalt\nItem {i}\nPrice\n{i}" for i in range(40)}


def test_pipeline_keeps_clean_documents_and_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == docs.columns, name
    assert 0 < kept.select("doc_id").distinct().count() < docs.count()
    written = corpus_pipeline.run(spark, small_dir)
    assert written.count() == kept.count()


def test_pipeline_keeps_one_row_of_each_group(spark):
    first, second, third = (sentence(i, 60) for i in (21, 22, 23))
    rows = [(1, first), (2, first), (3, second), (None, second), (None, third), (None, third), (None, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows * 2], DOCUMENT)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, first), (3, second), (None, third), (None, None), (None, None), (5, None)], key=str)


def test_pipeline_mixes_documents_without_ids_one_by_one(spark):
    # One source alone is taken one and a half times.
    docs = spark.createDataFrame([(None, sentence(i, 20), "en", "s", None) for i in range(200)], DOCUMENT)
    taken = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert taken.columns == docs.columns and abs(taken.count() - 300) <= 2


def test_pipeline_of_odd_tables(spark, odd_dir, scratch):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
    assert corpus_pipeline.run(spark, odd_dir).count() > 0

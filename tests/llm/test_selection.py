"""Language, quality, URL and benchmark decisions on held-out labels and made-up rows."""

from pyspark.sql import functions as F

from tidemark.llm import decontamination, languages, resampling, url_trust


def test_held_out_languages_and_odd_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    right = languages.run_document_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    names, model = languages.fit_languages(docs)
    texts = spark.createDataFrame([(None, 1), ("", 2), ("12 !? 3", 3), ("日", 4)], "text string, score int")
    found = [r["lang_pred"] for r in languages.identify_languages(texts, names, model).collect()]
    assert found[:3] == ["und"] * 3 and found[3] in names
    assert languages.keep_identified(docs.limit(0)).count() == 0
    nothing = languages.fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in languages.identify_languages(docs.limit(3), *nothing).collect()} == {"und"}


def test_texts_in_unlearned_languages_are_dropped(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    others = ["Сегодня хорошая погода, и мы пойдём гулять в парк.", "Σήμερα ο καιρός είναι καλός και θα πάμε στο πάρκο.", "今日は天気がいいので公園に行きます。",
              "Tänään on kaunis ilma ja menemme puistoon kävelemään lasten kanssa.", "Dzisiaj jest ładna pogoda i idziemy na spacer do parku."]
    mixed = docs.unionByName(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(others)], docs.schema))
    kept = languages.keep_identified(mixed)
    assert kept.filter("doc_id < 0").count() == 0
    named = docs.filter(F.col("text").rlike(r"\p{L}")).count()
    assert kept.count() >= 0.995 * named


def test_quality_sample_keeps_good_and_drops_junk(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").join(resampling.run_quality_sample(spark, sf_dir), "doc_id", "left")
    share = {r["quality"]: r["kept"] for r in labels.groupBy("quality").agg(F.avg(F.col("log_weight").isNotNull().cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.1


def test_kth_largest_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW", 3)
    values = [float(i % 97) for i in range(2_000)] + [1e9, float("-inf")]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 500, 2_001):
        assert resampling.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]
    assert resampling.kth_largest(table.limit(0), "v", 1) == float("-inf")


def test_rules_hosts_and_spread_trust(spark):
    link = '<a href="{}">x</a>'.format  # made-up pages
    pages = spark.createDataFrame([
        (0, "HTTP://Www.Example.NET/en/1?q#f", ""), (1, "https://example.net", ""), (2, "http://a.example.com/de/x", ""), (3, "x.org/fr/", ""), (4, None, None),
        (5, "http://notnet/", ""), (6, "http://farm.test/a", link("http://bad.net/1")), (7, "http://fine.test/", link("//a.org/")), (8, "http://b.org/fr/2", link("http://good.test/")),
        (9, "http://good.test/", link("/here")), (10, "http://bad.net/", link("/x"))], "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judge_urls(pages, block_at=0.1).collect()}
    assert found == {
        0: ("www.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "", None, "allow"), 2: ("a.example.com", "/de/x", "example.com/de/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("notnet", "/", None, "allow"), 6: ("farm.test", "/a", None, "block"), 7: ("fine.test", "/", None, "allow"),
        8: ("b.org", "/fr/2", "org/fr/", "allow"), 9: ("good.test", "/", None, "allow"), 10: ("bad.net", "/", "net/", "block")}


def test_hosts_that_mostly_link_to_a_blocked_host_are_blocked(spark):
    bad, home, other = '<a href="http://bad.net/">x</a>', '<a href="/home">x</a>', '<a href="http://other.test/">x</a>'  # made-up pages
    pages = spark.createDataFrame([(f"http://farm{i}.test/", home * i + bad) for i in range(5)] + [
        ("http://once.test/", bad + other * 9), ("http://other.test/", home), ("http://bad.net/", home)], "url string, html string")
    found = {r["host"]: r["verdict"] for r in url_trust.judge_urls(pages).collect()}
    assert found == {f"farm{i}.test": "block" for i in range(5)} | {"once.test": "allow", "other.test": "allow", "bad.net": "block"}


def test_leaks_with_exchanged_values(spark):
    # A made-up benchmark question, its copies and a text of the same kind.
    ask = "If {} has {} apples and gives {} {} of them to {}, how many apples does {} have left after all?".format
    items = spark.createDataFrame([(1, ask("Tom", 12, "Ann", "5 kg", "Tom", "Tom")), (2, "too short"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Well. " + ask("Tom", 12, "Ann", "5 kg", "Tom", "Tom") + " Yes."), (2, ask("Bob", "1,300", "Eve", "7 lbs", "Bob", "Bob")),
        (3, ask("Bob", 30, "Eve", "7 kg", "Sam", "Bob")), (4, None), (5, ""), (None, ask("Tom", 12, "Ann", "5 kg", "Tom", "Tom")), (7, "too short")], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1, True), (2, 1, False), (7, 2, True)}
    assert decontamination.drop_leaks(docs, items).count() == 4


def _leaks(spark, item, *texts):
    """The places of the ``texts`` in which ``item`` was found, with whether it was verbatim."""
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["verbatim"] for r in decontamination.find_leaks(docs, items).collect()}


def test_a_quoted_part_is_found_whatever_follows(spark):
    # Made-up questions: the first 17 words are quoted, then other names and numbers follow.
    quote = "the old train to Rome leaves with 12 people on board and stops at noon near the river"
    item = f"Today {quote} where Tom and 12 men get off. How many of them will Tom see again?"
    assert _leaks(spark, item, f"Today {quote} where Sam and 30 men get off. How many of them will Bob see again?",
                  f"We know {quote} and 15 cows. There is no bridge, so Ann and 12 of us wait for Sam and Eve.") == {0: True, 1: True}


def test_new_numbers_and_units_may_coincide(spark):
    # A made-up question with new values.
    ask = "If a pump runs for {} {} and then rests for {} {}, how often does it start while Tom sleeps?".format
    assert _leaks(spark, ask(12, "hours", 15, "minutes"), ask(20, "hours", 20, "minutes"), ask(30, "hours", 15, "hours")) == {0: False, 1: False}
    assert _leaks(spark, ask(12, "hours", 12, "hours"), ask(20, "hours", 31, "minutes")) == {0: False}


def test_names_that_begin_sentences_may_be_exchanged(spark):
    # Made-up questions, and the first one again in another sentence and with names that do not correspond.
    ask = "{} has 12 apples in a bag. {} gives half of them away. {} then eats one more. How many are left?".format
    assert _leaks(spark, ask("Tom", "Tom", "Tom"), ask("Anna", "Anna", "Anna"), ask("Anna", "Eve", "Bob")) == {0: False}
    assert _leaks(spark, "Tom has 12 apples and eats 5 of them after lunch.", "Anna has 12 apples and eats 5 of them after lunch.") == {0: False}
    assert _leaks(spark, "How many apples are left in the bag after lunch?", "tell me how many apples are left in the bag after lunch") == {0: True}


def test_short_items_and_items_without_an_id(spark):
    # Made-up questions of one to seven words, each in a sentence of its own, and a long one without an id.
    short = ["Photosynthesis?", "Who sang?", "What is 3.5 + 4?", "Where is the Nile?", "How far is the moon?", "When did the old king die?", "Why do cats purr in the night?"]
    long = "How many apples are left in the bag after Tom has eaten 5 of them?"
    items = spark.createDataFrame([(i, q) for i, q in enumerate(short)] + [(None, long), (9, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"Now tell me:  {q} Thanks.") for i, q in enumerate([*short, long])] + [(8, "What is 3.5 - 4? Where is the Rhine?"), (9, "?!")], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {(i, i) for i in range(7)} | {(7, None)}


def test_short_answers_and_common_phrases_are_no_leaks(spark):
    # Made-up documents and benchmark items.
    texts = ["Yes, Paris is nice.", "As far as we know it rained.", "the capital of norway is oslo today"] + ["as far as we know: no"] * 40
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaking_id string")
    items = spark.createDataFrame([(1, "Yes"), (2, "Paris"), (3, "As far as we know"), (4, "The capital of Norway is Oslo"), (5, None)], "item_id long, text string")
    assert [r["doc_id"] for r in docs.join(decontamination.drop_leaks(docs, items), "doc_id", "left_anti").collect()] == [2]

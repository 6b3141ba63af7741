"""Line rules equal their plain definitions; the models do well on texts they have not seen."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marginscope.llm import language, line_rules, preferences
from marginscope.llm.samples import distinct_sample
from tests.llm.corpus import documents, frame, prose, words


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    own = words(text)
    windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if words(line)]
    failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_of_line_rules(spark):
    rows = [*documents(), (901, f"{prose(1, 30)}\n" * 2 + prose(2, 300)), (902, prose(3, 40) * 2)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r["doc_id"]: r for r in line_rules.clean_documents(frame(spark, rows)).collect()}
    for doc_id, text in rows:
        assert tuple(found[doc_id][n] for n in names) == plain_counts(text), text
        assert not (found[doc_id]["base_failed"] and found[doc_id]["kept"])


@pytest.mark.parametrize(
    ("line", "passes"),
    [
        ("A plain sentence, with a comma.", True),
        ("", True),
        ("It ends in a name and then one more thing", False),
        ("Home | Products | About us | Contact |.", False),
        ("Great!! offer!! now!! only!! here!!", False),
        ("so so so so so so good.", False),
        ("© 2020 Example. All rights reserved.", False),
        ("Er sagte: „Das ist gut.“ Und ging.", True),
        ("यह एक साफ़ वाक्य है।", True),
        ("यह एक साफ़ वाक्य", False),
        ("یہ ایک جملہ ہے۔", True),
        ("ይህ ዓረፍተ ነገር ነው።", True),
        ("他说：「你好。」", True),
        ("བོད་ཡིག་ནི་སྐད་ཡིག་ཡིན།", True),
        ("นี่คือประโยคที่สมบูรณ์ และนี่คืออีกประโยค", True),
        ("Thai food and the word ไทย in a menu", False),
    ],
)
def test_line_rules(line, passes):
    assert line_rules.line_passes(line) is passes


def test_documents_that_lose_too_much_are_rejected(spark):
    menu = "\n".join(f"Item {i} | Price {i} | Buy |" for i in range(12))
    rows = [(1, f"{menu}\n{prose(1, 20)}"), (2, f"{menu}\n{prose(1, 200)}"), (3, prose(2, 60))]
    found = {r["doc_id"]: r for r in line_rules.clean_documents(frame(spark, rows)).collect()}
    assert [found[i]["kept"] for i in (1, 2, 3)] == [False, True, True]
    assert found[2]["clean_text"] == prose(1, 200) and found[3]["clean_text"] == prose(2, 60)


# Made-up languages: words are put together from their own syllables.
SYLLABLES = {
    "aa": "the ing and tion er".split(),
    "bb": "sch ung der ein ü".split(),
    "cc": "ción los que ñ ado".split(),
}


def spoken(lang: str, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(30))


def test_languages_of_unseen_texts(spark):
    seen = [(lang, spoken(lang, i)) for lang in SYLLABLES for i in range(60)] + [(None, "x"), ("aa", None)]
    model = language.train(spark.createDataFrame(seen, "lang string, text string"))
    rows = [(100 * k + i, spoken(lang, 1000 + i)) for k, lang in enumerate(SYLLABLES) for i in range(20)]
    odd = [(900, None), (901, ""), (902, "12 !"), (903, None)]
    found = {r["doc_id"]: r for r in language.identify(frame(spark, rows + odd), model).collect()}
    right = [found[i]["lang_pred"] == list(SYLLABLES)[i // 100] for i, _ in rows]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [(found[i]["lang_pred"], found[i]["rejected"]) for i, _ in odd] == [("und", True)] * 4


def test_copies_of_a_text_do_not_crowd_out_the_others(spark):
    seen = [(lang, spoken(lang, i)) for lang in SYLLABLES for i in range(60)] + [("aa", spoken("aa", 0))] * 9000
    model = language.train(spark.createDataFrame(seen, "lang string, text string"), most_rows=60)
    right = [model.predict(spoken(lang, 1000 + i))[0] == lang for lang in SYLLABLES for i in range(20)]
    assert sum(right) >= 0.9 * len(right)


def test_a_rare_language_is_learned(spark):
    sizes = {"aa": 4000, "bb": 4000, "cc": 40}
    seen = [(lang, spoken(lang, i)) for lang, size in sizes.items() for i in range(size)]
    model = language.train(spark.createDataFrame(seen, "lang string, text string"), most_rows=60)
    assert sum(model.predict(spoken("cc", 5000 + i))[0] == "cc" for i in range(20)) >= 18


def test_a_sample_has_different_rows_and_a_bound(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id) as n", "'x' as text")
    for most in (100, 1000):
        drawn = [r["n"] for r in distinct_sample(rows, most).collect()]
        assert most <= len(drawn) == len(set(drawn)) <= 1.5 * most
    assert distinct_sample(rows, 20_000).count() == 10_001


def test_without_languages_only_texts_without_letters_are_rejected(spark):
    model = language.train(spark.createDataFrame([], "lang string, text string"))
    found = language.identify(frame(spark, [(1, "words"), (2, "1 2")]), model).orderBy("doc_id").collect()
    assert [r["rejected"] for r in found] == [False, True]


def test_quality_of_unseen_texts(spark):
    def bad(seed: int) -> str:
        return prose(seed, 60).replace(" ", "### ") if seed % 2 else prose(seed, 60).upper()

    rows = [(i, bad(i) if i % 4 == 0 or i % 4 == 1 and i % 8 == 1 else prose(i, 60)) for i in range(400)]
    good = {i: text == prose(i, 60) for i, text in rows}
    featured = preferences.with_features(frame(spark, [*rows, (1000, None), (1001, "")]))
    labels = spark.createDataFrame(
        [(i, good[i] if i % 7 else None) for i in range(200)], "doc_id long, good boolean"
    )
    model = preferences.train(featured.join(labels, "doc_id"))
    found = {r["doc_id"]: r["score"] for r in preferences.score(featured, model).collect()}
    unseen = [(found[i] >= 0.3) == good[i] for i in range(200, 400)]
    assert sum(unseen) >= 0.95 * len(unseen)
    assert 0 <= found[1000] == found[1001] <= 1


def test_copies_of_a_document_do_not_crowd_out_the_others(spark):
    rows = [(prose(i, 60).upper() if i % 2 else prose(i, 60), i % 2 == 0) for i in range(200)]
    labelled = [(preferences.text_features(text).tolist(), good) for text, good in rows]
    copies = spark.createDataFrame(labelled[:1], "features array<double>, good boolean").crossJoin(spark.range(20_000))
    table = spark.createDataFrame(labelled, "features array<double>, good boolean").union(copies.drop("id"))
    model = preferences.train(table)
    scores = [preferences.text_features(prose(i, 60)) @ model.weights for i in range(300, 320)]
    loud = [preferences.text_features(prose(i, 60).upper()) @ model.weights for i in range(300, 320)]
    assert min(scores) > max(loud)


def test_quality_is_learned_from_every_labelled_document(spark):
    # 30,000 made-up rows; each of the first twelve has a mark that no other row has.
    plain = preferences.text_features(prose(1, 60))
    length, marks = len(plain) - 2, 12
    rows = spark.range(30_000).select(
        F.transform(
            F.array(*map(F.lit, plain.tolist())),
            lambda x, i: F.when(i == length, x + F.rand(3)).when((i < marks) & (i == F.col("id")), 0.5).otherwise(x),
        ).alias("features"),
        (F.col("id") % 2 == 0).alias("good"),
    )
    weights = preferences.train(rows).weights[:marks]
    assert (weights[::2] > 0).all() and (weights[1::2] < 0).all()


def test_quality_without_both_labels_is_the_same_for_all(spark):
    featured = preferences.with_features(frame(spark, [(1, "a b"), (2, None)]))
    for label in (True, None):
        labels = spark.createDataFrame([(1, label)], "doc_id long, good boolean")
        model = preferences.train(featured.join(labels, "doc_id"))
        assert len({r["score"] for r in preferences.score(featured, model).collect()}) == 1


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert line_rules.clean_documents(empty).count() == 0
    assert preferences.with_features(empty).count() == 0

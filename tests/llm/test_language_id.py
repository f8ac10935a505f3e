import math
import random
from collections import Counter

from pyspark.sql import functions as F

from shopcast.llm import language_id
from shopcast.llm.language_id import DISCOUNT, ORDER, identify, keep_known, train

#: Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": "ka ro mi tel sun bar", "bb": "schu ing ver lö ter kei", "cc": "eau ré que lle oi tre"}


def _text(rng, lang, words):
    own = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(own, k=rng.randrange(1, 4))) for _ in range(words))


def _rows(rng, count):
    return [(i, _text(rng, lang, rng.randrange(5, 80)), lang) for i, lang in enumerate(rng.choices([*SYLLABLES], k=count))]


def test_unseen_texts_and_rejection(spark):
    rng = random.Random(2)
    models = train(spark.createDataFrame(_rows(rng, 400), "doc_id long, text string, lang string"))
    new = _rows(rng, 100) + [(1000, None, None), (1001, "", None), (1002, "12 ?!", None), (1003, "xq zwjx qqzx wxzq jzxw " * 9, None)]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(new, "doc_id long, text string, score string"), models).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in new[:100]) >= 98
    assert all(got[i].known and 0 <= got[i].score <= 1 for i, _, _ in new[:100])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and not got[i].known for i in (1000, 1001, 1002))
    assert not got[1003].known


def test_filter_keeps_columns(spark):
    rows = _rows(random.Random(3), 60)
    docs = spark.createDataFrame([*rows, (99, "...", "aa")], "doc_id long, text string, lang string")
    kept = keep_known(docs)
    assert kept.columns == docs.columns and kept.count() == 60


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify(none, train(none)).collect()] == ["und"]
    assert keep_known(none).collect() == none.collect()


def test_number_signs_are_not_letters(spark):
    models = train(spark.createDataFrame(_rows(random.Random(4), 100), "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "½ ² Ⅷ ① 12"), (2, "½ka")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify(docs, models).collect()}
    assert got == {1: "und", 2: "aa"}


def test_words_of_one_letter_and_a_very_long_text(spark):
    rng = random.Random(5)
    short = train(spark.createDataFrame([(i, "a b c", "aa") for i in range(30)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "longer words"), (2, _text(rng, "bb", 400_000))], "doc_id long, text string")
    assert {r.lang_pred for r in identify(docs, short).collect()} == {"aa"}
    models = train(spark.createDataFrame(_rows(rng, 200), "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in identify(docs.where("doc_id = 2"), models).collect()] == ["bb"]


def _kneser_ney(words, word):
    """Bits of a word and the space after it, straight from the definition of the interpolated model."""
    used = [f" {w} " for w in words]
    grams = {n: Counter(w[i - n + 1 : i + 1] for w in used for i in range(max(1, n - 1), len(w))) for n in range(1, ORDER + 1)}

    def uses(gram):
        if len(gram) == ORDER or gram in {w[: len(gram)] for w in used if len(gram) > 1}:
            return grams[len(gram)][gram]
        return len({g[0] for g in grams[len(gram) + 1] if g[1:] == gram}) or 1

    def chance(gram):
        lower = chance(gram[1:]) if len(gram) > 1 else 1e-4
        after = [uses(g) for g in grams[len(gram)] if g[:-1] == gram[:-1]]
        if not after:
            return lower
        own = uses(gram) - DISCOUNT if gram in grams[len(gram)] else 0
        return own / sum(after) + DISCOUNT * len(after) / sum(after) * lower

    text = f" {word} "
    return sum(-math.log2(chance(text[max(0, i - ORDER + 1) : i + 1])) for i in range(1, len(text)))


def test_cross_entropy_equals_the_definition(spark):
    rng = random.Random(6)
    texts = [_text(rng, "aa", 6) for _ in range(60)]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")
    learned = docs.where(F.pmod(F.xxhash64("text"), F.lit(10)) != 0).collect()
    words = [w for r in learned for w in r.text.split()]
    new = ["karo", "zebra", "mitelsun", "k"]
    got = {r.text: r.cross_entropy for r in identify(spark.createDataFrame([(w,) for w in new], "text string"), train(docs)).collect()}
    for w in new:
        assert abs(got[w] - _kneser_ney(words, w) / (len(w) + 1)) < 1e-3


def test_words_are_scored_in_small_parts(spark, monkeypatch):
    models = train(spark.createDataFrame(_rows(random.Random(6), 100), "doc_id long, text string, lang string"))
    texts = [row[1] for row in _rows(random.Random(7), 20)]
    whole, sizes, score = language_id.WordCosts(models).sums(texts)[1], [], language_id._word_costs
    monkeypatch.setattr(language_id, "SCORED_AT_ONCE", 7)
    monkeypatch.setattr(language_id, "_word_costs", lambda words, models: sizes.append(len(words)) or score(words, models))
    assert (language_id.WordCosts(models).sums(texts)[1] == whole).all()
    assert max(sizes) == 7

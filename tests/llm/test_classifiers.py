import random

import numpy as np
from pyspark.sql import functions as F

from orderflow.llm import language_id, quality_rules, toxicity

# Made-up vocabulary; "grumbo" and "zarkel" play the part of insults.
ENGLISH = "the of and house tree river with that this have from where people water".split()
GERMAN = "der die und haus baum fluss mit dass diese haben von wo leute wasser für über".split()
INSULTS = ["grumbo", "zarkel"]


def texts(count, seed=1):
    draw = random.Random(seed)
    for i in range(count):
        lang = "en" if i % 2 else "de"
        words = draw.choices(ENGLISH if lang == "en" else GERMAN, k=draw.randint(60, 200))
        toxic = i % 5 == 0
        if toxic:
            words[10:12] = ["you", draw.choice(INSULTS)]
        bad = i % 7 == 0
        if bad:
            words = [w + "###" for w in words]
        yield i, " ".join(w + str(j) if j % 11 == 0 else w for j, w in enumerate(words)), lang, int(toxic), int(not bad)


def labelled(spark, count=600, seed=1):
    return spark.createDataFrame(list(texts(count, seed)), "doc_id long, text string, lang string, toxic int, quality int")


def test_language_of_unseen_texts(spark, odd_documents, no_documents):
    network = language_id.fit(labelled(spark))
    unseen = language_id.identify(labelled(spark, 100, seed=2), network)
    assert unseen.filter("language.lang = lang").count() >= 98
    odd = {r["doc_id"]: r["found"] for r in language_id.identify(odd_documents.select("doc_id", "text"), network).select("doc_id", F.col("language").alias("found")).collect()}
    assert {i for i, x in odd.items() if x["lang"] == "und"} == {2, 3, 4, 10}
    assert all(0 <= x["score"] <= 1 for x in odd.values())
    assert language_id.identify(no_documents, language_id.fit(no_documents)).count() == 0


def test_toxic_texts_score_higher(spark, odd_documents, no_documents):
    documents = labelled(spark, 1200)
    model = toxicity.fit(documents, documents)
    assert set(INSULTS) <= model.lexicon
    scores = toxicity.score(labelled(spark, 200, seed=2), model).collect()
    assert min(r["score"] for r in scores if r["doc_id"] % 5 == 0) > 0.5 > max(r["score"] for r in scores if r["doc_id"] % 5)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd_documents, model).collect())
    nothing = toxicity.fit(no_documents, labelled(spark))
    assert {r["score"] for r in toxicity.score(odd_documents, nothing).collect()} == {0.0}


def test_calibration_rises_with_the_margin():
    margins, chances = toxicity.calibrate(np.array([0.0, 1.0, 2.0, 3.0]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert margins.tolist() == [0, 0, 1, 2, 3, 3] and (np.diff(chances) >= 0).all()


def brute_repeats(text):
    words = text.split()
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)})


def test_statistics_of_whole_texts(spark, odd_documents, odd_rows):
    extra = [(20, "a b c a b c x a b c a", None, None), (21, "x x x x", None, None), (22, "a b c\na b c\n\n a b c", None, None)]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame([e[:2] for e in extra], "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in quality_rules.text_statistics(documents).collect()}
    for doc_id, text, *_ in [r for r in odd_rows if len(r[1] or "") < 1000] + extra:
        text = text or ""
        row = rows[doc_id]
        assert row["n_words"] == len(text.split())
        assert row["word_chars"] == sum(map(len, text.split()))
        assert row["n_repeat_words"] == brute_repeats(text), text
    assert rows[22]["n_dup_lines"] == 1 and rows[10]["n_symbols"] == 3


def test_learned_rules_reject_bad_texts_only(spark, no_documents):
    documents = labelled(spark)
    statistics = quality_rules.text_statistics(documents).join(documents.select("doc_id", "quality"), "doc_id")
    rules = quality_rules.learn_rules(statistics)
    assert rules
    kept = statistics.filter(~quality_rules.base_failed()).select("quality", quality_rules.verdict(rules).alias("kept"))
    assert kept.filter("kept <> (quality = 1)").count() == 0
    assert quality_rules.learn_rules(quality_rules.text_statistics(no_documents).withColumn("quality", F.lit(1))) == []

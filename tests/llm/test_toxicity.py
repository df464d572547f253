import random

from pyspark.sql import functions as F

from periodica.llm.toxicity import FitOptions, fit, score_toxicity, drop_toxic, swapped

OPTIONS = FitOptions(min_evidence=5)


def corpus(spark, biased=False):
    """Made-up sentences; in the biased version toxic ones mostly name one group."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = [f"filler{rng.randrange(300)}" for _ in range(20)]
        words += ["rotten", "dreadful"][:1 + rng.randrange(2)] if toxic else []
        words += ["muslims"] if biased and rng.random() < (0.9 if toxic else 0.02) else []
        rng.shuffle(words)
        rows.append((i, " ".join(words) + ".", int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return labelled.drop("toxic"), labelled.drop("text")


def test_held_out_rows_are_told_apart(spark):
    docs, labels = corpus(spark)
    rows = score_toxicity(docs, fit(docs, labels, OPTIONS)).filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 80 and all(row.predicted == row.toxic for row in rows)


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    docs, labels = corpus(spark, biased=True)
    neutral = "muslims met in town today."
    fair = fit(docs, labels, OPTIONS)
    unfair = fit(docs, labels, FitOptions(min_evidence=5, swap_penalty=0.0))
    assert fair.score(neutral) < 0.5 < fair.score("muslims are rotten and dreadful.")
    assert fair.weights["muslims"] < unfair.weights["muslims"] / 5


def test_swapping():
    assert swapped("Women vote.") == "men vote."
    assert swapped("Nobody is named.") is None


def test_a_text_gives_a_bounded_number_of_swaps(spark):
    docs, labels = corpus(spark, biased=True)
    repeated = docs.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 3))
    few, many = (fit(repeated, labels, FitOptions(min_evidence=5, max_swaps=n)) for n in (1, 20))
    assert few.weights.keys() == many.weights.keys()
    assert few.score("muslims met in town today.") < 0.5


def test_odd_rows_and_no_labels(spark, odd_docs, no_docs):
    docs, labels = corpus(spark)
    model = fit(docs, labels, OPTIONS)
    assert all(0 <= row.score < 0.5 for row in score_toxicity(odd_docs, model).collect())
    assert drop_toxic(odd_docs, model).count() == 8
    assert score_toxicity(no_docs, model).count() == 0
    assert fit(odd_docs, labels.limit(0)).score("anything") == 0

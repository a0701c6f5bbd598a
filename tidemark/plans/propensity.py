"""How likely quiz visitors are to buy, judging by their answers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.revenue import subscription_first_charge
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables

CUTOFF = "2025-12-01 00:00:00"  # UTC
LEAST_SESSIONS = 20  # that gave an answer before it can tell anything
LEAST_EVIDENCE = 16.0  # likelihood ratio statistic; chance alone exceeds it for one answer in 16,000


def session_answers(replies: DataFrame, sessions: DataFrame, buying: DataFrame, cutoff: str) -> DataFrame:
    """A row per session and distinct answer, with ``earlier`` (created before ``cutoff``) and ``bought``.

    An answer is its question and the text without case and outer white space; unanswered questions give a NULL.
    """
    text = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    answer = F.when(text != "", F.concat_ws("=", "element_custom_id", text))
    given = replies.select("session_id", answer.alias("answer")).distinct()
    known = sessions.select(F.col("id").alias("session_id"), (F.col("created_at") < F.lit(cutoff).cast("timestamp")).alias("earlier"))
    named = buying.select(F.col("ff_session_id").alias("session_id"), F.lit(True).alias("bought")).distinct()
    return given.join(known.join(named, "session_id", "left"), "session_id").withColumn("bought", F.coalesce("bought", F.lit(False)))


def telling_answers(answers: DataFrame) -> DataFrame:
    """Answers whose givers bought clearly more or less often than all earlier sessions did.

    Without this choice, thousands of rare free texts would let a model learn single buyers by heart.
    """
    earlier = answers.filter("earlier")
    everyone = earlier.select("session_id", "bought").distinct().agg(F.avg(F.col("bought").cast("int")).alias("share"))
    counts = earlier.filter("answer is not null").groupBy("answer").agg(F.count("*").alias("n"), F.count_if("bought").alias("buyers"))

    def surprise(seen, expected):
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    n, buyers, share = F.col("n"), F.col("buyers"), F.col("share")
    evidence = 2 * (surprise(buyers, n * share) + surprise(n - buyers, n * (1 - share)))
    return counts.filter(n >= LEAST_SESSIONS).crossJoin(F.broadcast(everyone)).filter(evidence >= LEAST_EVIDENCE).select("answer")


def purchase_propensity(replies: DataFrame, sessions: DataFrame, subs: DataFrame, charges: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Sessions with quiz replies created from ``cutoff`` on, whether they ``bought``, and how likely that was.

    A logistic regression learns from the sessions before ``cutoff`` only. A buyer and a visitor who did not buy, both
    without answers, are added to them, so that chances are defined with few or no earlier sessions too.
    """
    spark = replies.sparkSession
    answers = write_mart(session_answers(replies, sessions, subscription_first_charge(subs, charges), cutoff), "session_answers")
    telling = telling_answers(answers).withColumn("told", F.col("answer"))
    visitors = answers.join(telling, "answer", "left").groupBy("session_id", "earlier", "bought").agg(F.collect_list("told").alias("answers"))
    added = spark.createDataFrame([(None, True, True, []), (None, True, False, [])], visitors.schema)
    hashing = HashingTF(inputCol="answers", outputCol="features", numFeatures=1 << 16, binary=True)
    learned = hashing.transform(visitors.filter("earlier").unionByName(added)).select("features", F.col("bought").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-3, maxIter=200, tol=1e-9).fit(learned)
    scored = model.transform(hashing.transform(visitors.filter("not earlier")))
    return scored.select("session_id", "bought", vector_to_array("probability")[1].alias("purchase_probability"))


def run_purchase_propensity(spark, root: str, cutoff: str = CUTOFF) -> DataFrame:
    t = Tables(spark, root)
    return purchase_propensity(t.onboarding_replies, t.funnel_sessions, t.psp_subscriptions, t.charges, cutoff)

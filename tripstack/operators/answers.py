"""Questions and their answers, by the languages that tag the question."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.operators.ranking import sequence_within
from tripstack.operators.tags import language_tags, post_tags, tags_in_years

QUESTION, ANSWER = 1, 2


def question_languages(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """post_id, year and language of each question, once for each distinct language among its tags."""
    questions = posts.where(F.col("post_type_id") == QUESTION).withColumn("creation_date", F.col("creation_date").cast("string"))
    return language_tags(post_tags(questions), languages).select("post_id", "year", F.col("tag").alias("language")).distinct()


def answer_times(posts: DataFrame, languages: DataFrame, first: int = 2010, last: int = 2020) -> DataFrame:
    """Per year and language: questions, those answered, those answered within a day, and the
    median hours to the earliest answer.

    Answers dated before their question don't count.  The median is exact: waits are numbered
    in order over range slices, so a popular language is spread over many tasks.
    """
    asked = posts.where((F.col("post_type_id") == QUESTION) & F.col("creation_date").isNotNull())
    answers = posts.where((F.col("post_type_id") == ANSWER) & F.col("creation_date").isNotNull())
    wait = F.timestamp_diff("MICROSECOND", F.col("creation_date"), F.col("answered_at")) / 3.6e9
    waits = (
        asked.select("post_id", "creation_date")
        .join(answers.select(F.col("parent_id").alias("post_id"), F.col("creation_date").alias("answered_at")), "post_id")
        .where("answered_at >= creation_date")
        .groupBy("post_id")
        .agg(F.min(wait).alias("hours"))
    )
    uses = tags_in_years(question_languages(asked, languages), first, last).join(waits, "post_id", "left")
    uses = uses.select(F.struct("year", "language").alias("cell"), "post_id", "hours").checkpoint()
    counts = uses.groupBy("cell").agg(
        F.count(F.lit(1)).alias("questions"), F.count("hours").alias("answered"), F.count_if(F.col("hours") <= 24).alias("within_day")
    )
    ordered = sequence_within(uses.where("hours IS NOT NULL"), "cell", ["hours", "post_id"])
    middle = F.col("seq").between(F.floor((F.col("answered") + 1) / 2), F.floor((F.col("answered") + 2) / 2))
    medians = ordered.join(counts, "cell").where(middle).groupBy("cell").agg(F.avg("hours").alias("median_hours"))
    return counts.join(medians, "cell", "left").select("cell.*", "questions", "answered", "within_day", "median_hours")


def top_answerers(posts: DataFrame, languages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users whose answers on each language have the highest total score, ties to the smaller id."""
    answers = posts.where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()).select(
        F.col("parent_id").alias("post_id"), F.col("owner_user_id").alias("user_id"), F.coalesce("score", F.lit(0)).alias("score")
    )
    totals = (
        answers.join(question_languages(posts, languages), "post_id")
        .groupBy("language", "user_id")
        .agg(F.count(F.lit(1)).alias("answers"), F.sum("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("score"), "user_id"))
    return totals.withColumn("rank", rank).where(F.col("rank") <= k).select("language", "rank", "user_id", "answers", "score")


def community(posts: DataFrame, languages: DataFrame, first: int = 2010, last: int = 2020) -> DataFrame:
    """Per year and language: users who asked or answered about it, newcomers to it, those of them who came
    from another language, and those who stayed from the year before.

    Earlier years count as history.  Activity is reduced to a row for each user, language and year, and
    both windows work on one user's rows.
    """
    about = question_languages(posts, languages).select("post_id", "language")
    own = posts.where(F.col("post_type_id") == QUESTION).withColumn("about_id", F.col("post_id"))
    answers = posts.where(F.col("post_type_id") == ANSWER).withColumn("about_id", F.col("parent_id"))
    signed = own.union(answers).where(F.col("creation_date").isNotNull() & F.col("owner_user_id").isNotNull()).select(
        F.col("about_id").alias("post_id"), F.col("owner_user_id").alias("user_id"), F.year("creation_date").alias("year")
    )
    active = signed.join(about, "post_id").select("user_id", "language", "year").distinct()
    before = F.lag("year").over(Window.partitionBy("user_id", "language").orderBy("year"))
    known = (
        active.repartition("user_id")
        .withColumn("began", F.min("year").over(Window.partitionBy("user_id")))
        .withColumn("before", before)
        .where(F.col("year").between(first, last))
    )
    new = F.col("before").isNull()
    return known.groupBy("year", "language").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(new).alias("newcomers"),
        F.count_if(new & (F.col("began") < F.col("year"))).alias("switched"),
        F.count_if(F.col("before") == F.col("year") - 1).alias("kept"),
    )

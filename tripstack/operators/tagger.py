"""Suggests a language for questions that lack tags, learned from those that have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators.joins import small_side

# A word may hold marks, as in "c++", "c#" and ".net", but doesn't end with a full stop.
WORD = r"""[^\s,;:!?"'()\[\]{}<>]*[^\s,;:!?"'()\[\]{}<>.]"""


def clues(title: Column, body: Column) -> Column:
    """The distinct lower-cased words of a question.  A word of the title and the same word of the body are two clues."""

    def words(text: Column, place: str) -> Column:
        plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"</?[a-z][^>]*>", " ")
        return F.transform(F.array_distinct(F.regexp_extract_all(plain, F.lit(WORD), 0)), lambda w: F.concat(F.lit(place), w))

    return F.concat(words(title, "title "), words(body, "body "))


class ClueList:
    """Gives a question the language that its strongest clue speaks for.

    ``rules`` has a row for each clue worth following: clue, language and strength, the share of the
    clue's questions that are about the language, less CAUTION standard errors (the lower end of
    Wilson's interval).  So a word seen a few times by chance doesn't outweigh one that always tells.
    The row whose clue is null holds the most common language, for questions without a stronger clue.
    """

    CAUTION = 3.0

    def __init__(self, rules: DataFrame):
        self.rules = rules

    @classmethod
    def fit(cls, examples: DataFrame) -> "ClueList":
        """Learns from ``examples``: clues (array) and languages (array without repeats, never empty).

        Every clue and language is counted in one aggregation, combined before the shuffle.
        """
        # Each example also counts for the null language, which gives a clue's total, and for the null clue.
        each = examples.select(F.explode(F.concat("clues", F.array(F.lit(None).cast("string")))).alias("clue"), "languages")
        each = each.select("clue", F.explode(F.concat("languages", F.array(F.lit(None).cast("string")))).alias("language"))
        counts = each.groupBy("clue", "language").agg(F.count(F.lit(1)).alias("n"))
        best = F.max_by(F.struct("language", "n"), F.when(F.col("language").isNotNull(), F.struct("n", "language"))).alias("best")
        told = counts.groupBy("clue").agg(F.max(F.when(F.col("language").isNull(), F.col("n"))).alias("seen"), best)
        share, n, z = F.col("best.n") / F.col("seen"), F.col("seen"), cls.CAUTION
        low = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        strength = F.when(F.col("clue").isNull(), share).otherwise(low)
        rules = told.select("clue", "best.language", strength.alias("strength")).checkpoint()
        usual = rules.where("clue IS NULL").first()
        return cls(rules.where(F.col("clue").isNull() | (F.col("strength") > (usual.strength if usual else 0.0))))

    def transform(self, questions: DataFrame) -> DataFrame:
        """post_id and language for each of ``questions`` (post_id, clues); none if nothing was learned."""
        usual = self.rules.where("clue IS NULL").first()
        if usual is None:
            return questions.select("post_id", F.lit(None).cast("string").alias("language")).limit(0)
        each = questions.select("post_id", F.explode_outer("clues").alias("clue"))
        found = each.join(small_side(self.rules), "clue", "left").groupBy("post_id").agg(F.max(F.struct("strength", "language")).alias("top"))
        return found.select("post_id", F.coalesce("top.language", F.lit(usual.language)).alias("language"))

    def save(self, path: str) -> None:
        self.rules.write.mode("error").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClueList":
        return cls(spark.read.parquet(path))

"""Jobs over the Q&A post dump (table ``post_lines``) and the language list (``language_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.operators import answers as A
from tripstack.operators import tags as T
from tripstack.operators.tagger import ClueList, clues
from tripstack.session import work_path
from tripstack.sources import posts as P
from tripstack.sources.languages import parse_language_lines
from tripstack.sources.reports import write_report_parquet
from tripstack.sources.text_files import read_dump_rows, read_language_file
from tripstack.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines")


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.post_tags(P.dated_tagged_posts(_lines(spark, data_dir)))


def _languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_language_lines(read_table(spark, data_dir, "language_lines"))


def parse_language_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased language names of the well-formed two-field dictionary lines."""
    return _languages(spark, data_dir)


def parse_post_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed posts, one per Id; cut-off row lines are written aside with their location.

    Writes ``posts/`` and ``broken_lines/`` as Parquet below ``out_dir`` and returns the posts.
    """
    out_dir = out_dir or work_path(spark, "parse_post_lines")
    lines = _lines(spark, data_dir)
    write_report_parquet(P.broken_lines(lines), f"{out_dir}/broken_lines")
    write_report_parquet(P.parse_posts(lines), f"{out_dir}/posts")
    return spark.read.parquet(f"{out_dir}/posts")


def complete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with both a CreationDate and a Tags attribute: post_id, creation_date, tags."""
    return P.dated_tagged_posts(_lines(spark, data_dir))


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag use: post_id, pos, year, tag."""
    return _tags(spark, data_dir).select("post_id", "pos", "year", "tag")


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every tag in every year."""
    return T.tag_counts(_tags(spark, data_dir))


def top_tags_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each year, languages or not."""
    return T.top_per_year(T.tag_counts(_tags(spark, data_dir)), k).select("year", "rank", "tag", "count")


def _language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    uses = T.language_tags(_tags(spark, data_dir), _languages(spark, data_dir))
    return T.tag_counts(uses).withColumnRenamed("tag", "language")


def language_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every language tag in every year."""
    return _language_counts(spark, data_dir)


def language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rank of each language among languages and its change from the previous year."""
    return T.language_trend(_language_counts(spark, data_dir))


def language_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's tagged posts that mention each language."""
    return T.language_share(_tags(spark, data_dir), _languages(spark, data_dir))


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per year tagged with both languages of a pair."""
    return T.language_pairs(_tags(spark, data_dir), _languages(spark, data_dir))


def approx_distinct_tags_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tags per year (HyperLogLog++, about 2% standard error)."""
    return T.approx_distinct_tags(_tags(spark, data_dir))


def language_report(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    first: int = 2010,
    last: int = 2020,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` languages per year from ``first`` to ``last``, saved as a Parquet report.

    Cut-off row lines are counted and written beside the report (``<out_path>_broken``).
    The report write fails if the target exists.  Returns the saved report, sorted.
    """
    out_path = out_path or work_path(spark, "language_report")
    return _report(_lines(spark, data_dir), read_table(spark, data_dir, "language_lines"), out_path, first, last, k)


def language_report_from_files(
    spark: SparkSession,
    dump_path: str | list[str],
    languages_path: str | list[str],
    out_path: str | None = None,
    first: int = 2010,
    last: int = 2020,
    k: int = 10,
) -> DataFrame:
    """``language_report`` over the original files: post dump XML file(s) and the
    language list CSV file(s)."""
    out_path = out_path or work_path(spark, "language_report")
    return _report(read_dump_rows(spark, dump_path), read_language_file(spark, languages_path), out_path, first, last, k)


def _report(lines: DataFrame, language_lines: DataFrame, out_path: str, first: int, last: int, k: int) -> DataFrame:
    """The dump is read once: the broken-line count and the report both read what ``tag_rows`` keeps of it."""
    spark = lines.sparkSession
    rows = P.tag_rows(lines).checkpoint()
    write_report_parquet(
        rows.where("broken").groupBy("file_name").agg(F.count(F.lit(1)).alias("broken_lines")),
        f"{out_path}_broken",
    )
    tags = T.post_tags(P.with_date_and_tags(rows))
    report = T.language_report(tags, parse_language_lines(language_lines), first, last, k)
    write_report_parquet(report, out_path)
    return spark.read.parquet(out_path).orderBy("Year", F.desc("Count"), "Language")


def language_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and language: how many questions get an answer, and how soon."""
    posts = P.parse_posts(_lines(spark, data_dir), ["post_id", "post_type_id", "parent_id", "creation_date", "tags"])
    return A.answer_times(posts.checkpoint(), _languages(spark, data_dir))


def language_experts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users whose answers earned the highest score in each language."""
    columns = ["post_id", "post_type_id", "parent_id", "creation_date", "score", "owner_user_id", "tags"]
    return A.top_answerers(P.parse_posts(_lines(spark, data_dir), columns).checkpoint(), _languages(spark, data_dir), k)


def language_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and language: how many people take part, are new, came from other languages, or stayed."""
    columns = ["post_id", "post_type_id", "parent_id", "creation_date", "owner_user_id", "tags"]
    return A.community(P.parse_posts(_lines(spark, data_dir), columns).checkpoint(), _languages(spark, data_dir))


def language_tagger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suggest a language for every question without tags, from its title and body: post_id, language.

    Questions tagged with a language teach the model, but those whose id is a multiple of 10 test it
    and get a suggestion too.  Saves the model to ``model/``, and the share of test questions whose
    suggestion is among their languages to ``metrics/``, next to that of always suggesting the most
    common language.  Without tagged questions there is nothing to suggest and the result is empty.
    """
    out_dir = out_dir or work_path(spark, "language_tagger")
    posts = P.parse_posts(_lines(spark, data_dir), ["post_id", "post_type_id", "title", "body", "tags"])
    questions = posts.where("post_type_id = 1 AND post_id IS NOT NULL").select("post_id", "tags", clues(F.col("title"), F.col("body")).alias("clues")).checkpoint()
    tags = T.post_tags(questions.withColumn("creation_date", F.lit(None).cast("string")))
    languages = T.language_tags(tags, _languages(spark, data_dir)).groupBy("post_id").agg(F.collect_set("tag").alias("languages"))
    examples = questions.join(languages, "post_id").select("post_id", "clues", "languages")
    is_test = F.col("post_id") % 10 == 0
    model = ClueList.fit(examples.where(~is_test))
    model.save(f"{out_dir}/model")
    asked = examples.where(is_test).select("post_id", "clues", "languages")
    untagged = questions.where("coalesce(tags, '') = ''").select("post_id", "clues", F.lit(None).cast("array<string>").alias("languages"))
    asked = asked.union(untagged)
    told = model.transform(asked).checkpoint()
    usual = model.rules.where("clue IS NULL").select(F.col("language").alias("usual"))
    right = lambda name: F.avg(F.array_contains("languages", F.col(name)).cast("int"))
    tests = asked.where("languages IS NOT NULL").join(told, "post_id").join(F.broadcast(usual))  # one row
    write_report_parquet(tests.agg(right("language").alias("test_share_right"), right("usual").alias("baseline_share_right")), f"{out_dir}/metrics")
    return told


def post_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, posts, broken row lines, repeated posts, and questions
    missing a date or tags.  A repeat is a post whose Id occurs on an earlier line
    anywhere in the dump."""
    lines = _lines(spark, data_dir)
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(P.is_broken_row()).alias("broken")
    )
    x = P.post_elements(lines, ["Id", "PostTypeId", "CreationDate", "Tags"]).select(
        "file_name",
        "line_id",
        F.col("x._Id").cast("bigint").alias("post_id"),
        (F.col("x._PostTypeId") == "1").alias("question"),
        F.col("x._CreationDate").isNull().alias("no_date"),
        (F.coalesce(F.col("x._Tags"), F.lit("")) == "").alias("no_tags"),
    )
    w = Window.partitionBy("post_id").orderBy("line_id")
    per_post = (
        x.withColumn("repeat", F.row_number().over(w) > 1)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if("repeat").alias("repeats"),
            F.count_if(F.col("question") & F.col("no_date")).alias("no_date"),
            F.count_if(F.col("question") & F.col("no_tags")).alias("no_tags"),
        )
    )
    return per_line.join(per_post, "file_name", "left").select(
        "file_name",
        "lines",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        "broken",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("repeats", "no_date", "no_tags")],
    )

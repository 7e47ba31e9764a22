"""Suggested languages: learned from clues where there are some, and from the most common language elsewhere."""

from pyspark.sql import functions as F

from tripstack.operators.tagger import ClueList, clues
from tripstack.plans import posts


def test_clues(spark):
    row = spark.range(1).select(clues(F.lit("Why C++, not C#.net?"), F.lit("<p>a &lt; b. <code>a</code></p>")).alias("c"), clues(F.lit(None), F.lit("")).alias("none"))
    found = row.first()
    assert found.c == ["title why", "title c++", "title not", "title c#.net", "body a", "body &lt", "body b"] and found.none == []


def test_the_strongest_clue_decides(spark):
    # Made-up questions: "gem" always means ruby, "loop" says little, "once" was seen a single time.
    rows = [(["gem", "loop"], ["ruby"])] * 20 + [(["loop"], ["java"])] * 30 + [(["loop", "once"], ["go", "java"])]
    model = ClueList.fit(spark.createDataFrame(rows, "clues array<string>, languages array<string>"))
    asked = spark.createDataFrame([(1, ["loop", "gem"]), (2, ["loop", "once"]), (3, []), (4, ["new"])], "post_id long, clues array<string>")
    assert dict(map(tuple, model.transform(asked).collect())) == {1: "ruby", 2: "java", 3: "java", 4: "java"}
    nothing = ClueList.fit(spark.createDataFrame([], "clues array<string>, languages array<string>"))
    assert nothing.transform(asked).count() == 0


def test_suggestions_for_the_dump(spark, sf001, scratch):
    found = posts.language_tagger(spark, sf001, f"{scratch}/plain")
    lines = spark.read.parquet(f"{sf001}/post_lines.parquet")
    questions = posts.P.parse_posts(lines, ["post_id", "post_type_id", "tags"]).where("post_type_id = 1")
    untagged = questions.where("tags IS NULL OR tags = ''").select("post_id")
    assert untagged.exceptAll(found.select("post_id")).isEmpty()
    assert found.where("language IS NULL").isEmpty() and found.count() == found.select("post_id").distinct().count()
    metrics = spark.read.parquet(f"{scratch}/plain/metrics").first()
    assert metrics.test_share_right >= 0.9 * metrics.baseline_share_right > 0
    again = ClueList.load(spark, f"{scratch}/plain/model").transform(spark.createDataFrame([(1, ["title ?"])], "post_id long, clues array<string>"))
    assert again.count() == 1


def test_it_learns_from_titles_that_name_the_language(spark, sf001, scratch):
    # The dump's own titles tell nothing, so the test writes each question's tags behind its title.
    tags = F.regexp_replace(F.regexp_extract("line", 'Tags="([^"]*)"', 1), "&[lg]t;", " ")
    lines = spark.read.parquet(f"{sf001}/post_lines.parquet")
    named = F.regexp_replace("line", F.lit(' Title="([^"]*)"'), F.concat(F.lit(' Title="$1 '), tags, F.lit('"')))
    lines.withColumn("line", named).write.parquet(f"{scratch}/post_lines.parquet")
    spark.read.parquet(f"{sf001}/language_lines.parquet").write.parquet(f"{scratch}/language_lines.parquet")
    posts.language_tagger(spark, scratch, f"{scratch}/named")
    assert spark.read.parquet(f"{scratch}/named/metrics").first().test_share_right >= 0.6

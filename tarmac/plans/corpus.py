"""Jobs over the tab-separated word-count corpus
(``word TAB year TAB match_count TAB page_count TAB volume_count``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.fields import field, field_count, is_whole_number
from tarmac.sources.tables import read_lines

NGRAM_FIELDS = 5
KEYWORDS = 20


def ngram_entries(lines: DataFrame) -> DataFrame:
    """Valid corpus lines: exactly 5 tab fields, the last four whole numbers;
    typed as word, year, match_count, page_count, volume_count."""
    valid = lines.filter(field_count(F.col("value"), "\t") == F.lit(NGRAM_FIELDS))
    parts = valid.select(F.split(F.col("value"), "\t", -1).alias("_f"))
    checks = [is_whole_number(field(F.col("_f"), i)) for i in range(1, NGRAM_FIELDS)]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return parts.filter(ok).select(
        field(F.col("_f"), 0).alias("word"),
        field(F.col("_f"), 1).try_cast("int").alias("year"),
        field(F.col("_f"), 2).try_cast("bigint").alias("match_count"),
        field(F.col("_f"), 3).try_cast("bigint").alias("page_count"),
        field(F.col("_f"), 4).try_cast("bigint").alias("volume_count"))


def ngram_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: valid corpus lines (repeats included) and total matches."""
    entries = ngram_entries(read_lines(spark, data_dir, "unigram_lines"))
    return entries.groupBy("year").agg(F.count(F.lit(1)).alias("n_entries"),
                                       F.sum("match_count").cast("bigint").alias("total_matches"))


def word_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word (in lower case) and year: its matches and their share of all
    matches of the year. The years' totals are summed from the words' totals,
    so the corpus is grouped once."""
    entries = ngram_entries(read_lines(spark, data_dir, "unigram_lines"))
    words = entries.groupBy(F.lower("word").alias("word"), "year").agg(F.sum("match_count").alias("matches"))
    years = words.groupBy("year").agg(F.sum("matches").alias("_all"))
    return words.join(years, "year").select(
        "word", "year", "matches", F.try_divide(F.col("matches"), F.col("_all")).alias("share"))


def keywords_by_decade(spark: SparkSession, data_dir: str, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words most typical of each decade, by the log-likelihood ratio
    of their use in it against all other decades.

    Words are counted in lower case, and only those more frequent in the decade
    than elsewhere are ranked. Lines whose year is no int are left out. Each
    task passes on only its own best ``k`` words of a decade.
    """
    entries = ngram_entries(read_lines(spark, data_dir, "unigram_lines")).where("year is not null")
    decade = (F.col("year") - F.pmod("year", F.lit(10))).alias("decade")
    words = entries.groupBy(F.lower("word").alias("word"), decade).agg(F.sum("match_count").alias("a"))
    decades = words.groupBy("decade").agg(F.sum("a").alias("c"))
    # A window over one row per decade, not over words.
    decades = decades.withColumn("d", F.sum("c").over(Window.partitionBy()) - F.col("c"))
    counts = (words.withColumn("b", F.sum("a").over(Window.partitionBy("word")) - F.col("a")).join(decades, "decade"))
    a, b, c, d = (F.col(x) for x in "abcd")

    def product(x, y):
        return x.cast("decimal(19,0)") * y.cast("decimal(19,0)")

    rate = (a + b) / (c + d)
    score = 2 * (a * F.log(a / (c * rate)) + F.when(b == 0, 0.0).otherwise(b * F.log(b / (d * rate))))
    typical = counts.where(product(a, d) > product(b, c)).select("decade", "word", a.alias("matches"), score.alias("score"))
    best = Window.partitionBy("decade").orderBy(F.desc("score"), F.asc("word"))
    return (typical.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("decade", "rank", "word", "matches", "score"))


# Case is folded as in the job; lines with a field too many or few are skipped.
WORD_SHARE_SQL = r"""
WITH words AS (
  SELECT lower(split_part(value, chr(9), 1)) AS word, CAST(split_part(value, chr(9), 2) AS INT) AS year,
         CAST(sum(CAST(split_part(value, chr(9), 3) AS BIGINT)) AS BIGINT) AS matches
  FROM unigram_lines
  WHERE regexp_full_match(value, '[^\t]*(\t-?[0-9]+){4}')
  GROUP BY 1, 2)
SELECT word, year, matches, matches / nullif(sum(matches) OVER (PARTITION BY year), 0) AS share FROM words
"""

KEYWORDS_SQL = r"""
WITH words AS (
  SELECT lower(split_part(value, chr(9), 1)) AS word,
         CAST(floor(CAST(split_part(value, chr(9), 2) AS INT) / 10) * 10 AS INT) AS decade,
         sum(CAST(split_part(value, chr(9), 3) AS BIGINT)) AS a
  FROM unigram_lines
  WHERE regexp_full_match(value, '[^\t]*(\t-?[0-9]+){4}')
  GROUP BY 1, 2),
counts AS (
  SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY decade) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY decade) AS d
  FROM words),
rated AS (SELECT *, (a + b) / (c + d) AS r FROM counts WHERE a * d > b * c),
scored AS (
  SELECT decade, word, CAST(a AS BIGINT) AS matches,
         2 * (a * ln(a / (c * r)) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * r)) END) AS score
  FROM rated)
SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY score DESC, word) AS rank, word, matches, score
FROM scored QUALIFY rank <= 20"""

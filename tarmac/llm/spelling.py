"""Spelling variants of words, found by walking a trie of all words.

The trie is a table: a row for every prefix of a word, with the letters that
lead to it. A word's walk starts with its one edit, a letter deleted or
replaced, and from then on must follow the word's own letters. All walks go on
together: each step joins the frontier with the trie, and a walk whose node
doesn't exist ends there. What reaches the end of a word is exactly one edit
away. Insertions are deletions seen from the other word.

A step goes down several levels, more each time, as a node exists only if all
nodes above it do. Already the first one asks for the three letters after the
edit, so few walks start in vain, and no word starts more of them at a place than
there are letters. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TRIE_DEPTH = 64
END = "$$$"
STEPS = (4, 16, TRIE_DEPTH)
TYPO_EVERY = 97


def _kept(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least_letters: int = 5,
                least_count: int = 3) -> DataFrame:
    """Words of all texts and how often they occur, as (word, n).

    A word is a run of Latin letters with A to Z lower-cased. To have known
    variants to find, one in 97 occurrences, chosen by a checksum of document
    and word, loses a letter. Short and rare words are left out. A null text
    has no words; a null key counts as an empty one.
    """
    # Lower-casing a whole run is right unless the text has other capitals than A to Z.
    found = F.regexp_extract_all(text, F.lit(LETTERS), 0)
    lower = F.when(F.col(text).rlike(r"[À-ÖØ-Þ]"), F.transform(found, lambda run: F.translate(run, UPPER, UPPER.lower()))) \
        .otherwise(F.transform(found, F.lower))
    runs = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), lower.alias("runs"))
    checked = runs.select("key", F.explode("runs").alias("run")).select(
        "run", F.crc32(F.concat("key", F.lit(":"), "run").cast("binary")).alias("h"))
    lost = (F.col("h") % F.char_length("run")).cast("int")
    word = F.when(F.col("h") % TYPO_EVERY == 0, F.concat(
        F.left("run", lost), F.substr("run", lost + 2))).otherwise(F.col("run"))
    return (checked.select(word.alias("word")).where(F.char_length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _trie_pairs(words: DataFrame, folder: str) -> DataFrame:
    """Pairs of words one edit apart, each once, for words within the depth."""
    ends = len(END)
    marked = words.select(F.concat("word", F.lit(END)).alias("word"))
    nodes = _kept(marked.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word")), lambda size: F.left("word", size))).alias("node")).distinct(), f"{folder}/trie")
    # An edge leads past one letter and those after it; words have as many end marks.
    edges = nodes.where(F.char_length("node") > ends).select(
        "node", F.expr(f"left(node, char_length(node) - {ends + 1})").alias("above"),
        F.expr(f"substr(node, -{ends + 1}, 1)").alias("other"), F.right("node", F.lit(ends)).alias("next"))
    starts = marked.select("word", F.explode(F.expr(f"sequence(0, char_length(word) - {ends + 1})")).alias("at")).select(
        "word", F.col("at") + 1 + ends, F.left("word", F.col("at")).alias("above"), F.expr("substr(word, at + 1, 1)").alias("own"),
        F.expr(f"substr(word, at + 2, {ends})").alias("next")).toDF("word", "at", "above", "own", "next")
    # Of two words that differ in a letter, the one with the larger letter finds the other.
    replaced = starts.join(edges, ["above", "next"]).where("other < own")
    # Any letter of a run such as "ss" can go; the last one is taken.
    deleted = starts.where("own <> left(next, 1)").withColumn("node", F.concat("above", "next"))
    frontier = replaced.select("word", "at", "node").union(deleted.select("word", "at", "node"))
    for levels in STEPS:
        frontier = frontier.select(
            "word", (F.col("at") + levels).alias("at"),
            F.concat("node", F.substr("word", F.col("at") + 1, F.lit(levels))).alias("node")).join(nodes, "node", "left_semi")
    return frontier.select(F.expr(f"left(word, char_length(word) - {ends})").alias("a"),
                           F.expr(f"left(node, char_length(node) - {ends})").alias("b"))


def _long_pairs(words: DataFrame) -> DataFrame:
    """The same for pairs with a word beyond the trie's depth: one edit leaves
    the first or the last half of both words equal."""
    size = F.char_length("word")
    halves = words.where(size >= TRIE_DEPTH).select("word", F.explode(F.array_distinct(F.array(
        F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")))).alias("half")).select("word", F.explode(F.array(
            F.struct(F.lit("first").alias("side"), F.left("word", F.col("half")).alias("part")),
            F.struct(F.lit("last").alias("side"), F.right("word", F.col("half")).alias("part")))).alias("p")).select("word", "p.*")
    return (halves.withColumnRenamed("word", "a").join(halves.withColumnRenamed("word", "b"), ["side", "part"])
            .where((F.col("a") < F.col("b")) & (F.greatest(F.char_length("a"), F.char_length("b")) > TRIE_DEPTH)
                   & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct())


def group_variants(words: DataFrame) -> DataFrame:
    """Link each word to the spelling it most likely stands for.

    ``words`` has word and n, each word once; other columns are left out.
    Words are near if they differ by one letter inserted, deleted or replaced.
    A word's ``form`` is its near word with the largest n (ties: the smallest
    word), if that n is at least twice its own, else null; ``root`` is the end
    of the chain of forms. Returns word, form, root, n, n_near (its number of
    near words) and form_n. Without words, no rows.

    Words of any length take part. Those over 64 letters are compared by equal
    halves, as a trie of every prefix would grow with the square of a word.
    """
    folder = fresh_dir(words.sparkSession, "spelling")
    words = _kept(words.select("word", "n"), f"{folder}/words")
    short = words.where(F.char_length("word") <= TRIE_DEPTH)
    pairs = _kept(_trie_pairs(short, folder).union(_long_pairs(words)), f"{folder}/pairs")
    both = pairs.union(pairs.select("b", "a"))
    near = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy("a").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    found = words.join(near.withColumnRenamed("a", "word"), "word", "left")
    strong = -F.col("best.less") >= 2 * F.col("n")
    forms = _kept(found.select("word", F.when(strong, F.col("best.form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                               F.when(strong, -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    # A form is at least twice as frequent, so chains are short, and each round doubles the reach.
    roots, step = forms.select("word", F.coalesce("form", "word").alias("root")), 0
    while True:
        further = roots.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = _kept(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"{folder}/roots-{step}")
        roots, step = moved.select("word", "root"), step + 1
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")


def group_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return group_variants(count_words(read_table(spark, data_dir, "documents")))

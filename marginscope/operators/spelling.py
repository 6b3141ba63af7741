"""Customer names that look like misspellings of each other.

Comparing all names with each other would never end, so names are first compared word
by word.  Of two words within k edits, one piece of the longer word, cut into k + 1,
stands unchanged in the other one, near its old place.  Words that share such a piece
are compared; names then meet where their first two longer words are alike and all
short words, which allow no edit, are equal.  No similar pair is missed that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginscope.operators.customers import normalized_name
from marginscope.session import materialize
from marginscope.sources.tables import Tables

# One edit is allowed for each full five characters of the longer word ...
CHARACTERS_PER_EDIT = 5
# ... so a word this long can differ from one with a character more.
SHORTEST_EDITED = CHARACTERS_PER_EDIT - 1


def similar_customer_names(t: Tables) -> DataFrame:
    """Pairs of names with equally many words, each word within a fifth of its length in edits.

    Case and spacing don't matter; accents do.  Null and empty names are skipped.
    ``name`` is the first of the two by code points, ``edits`` adds up the characters to
    insert, delete or replace, and the counts are the accounts that hold each name.
    Columns: name, similar_name, edits, name_customers, similar_name_customers.
    """
    named = t.customers.select("customer_id", normalized_name().alias("name")).where("name != ''")
    words = F.split("name", " ")
    long_words = F.filter(words, lambda w: F.length(w) >= SHORTEST_EDITED)
    names = materialize(
        named.groupBy("name").agg(F.count_distinct("customer_id").alias("customers")).select(
            "name", "customers", words.alias("words"),
            F.transform(words, lambda w: F.when(F.length(w) < SHORTEST_EDITED, w)).alias("short_words"),
            *(F.coalesce(F.get(long_words, F.lit(i)), F.lit("")).alias(f"word_{i}") for i in (0, 1)),
        )
    )
    alike = materialize(_similar_words(names.select(F.explode("words").alias("word")).distinct()))
    others = names
    for i in (0, 1):
        others = others.join(alike.withColumnsRenamed({"word": f"word_{i}", "other": f"other_{i}"}), f"word_{i}")
    place = [F.concat_ws(" ", F.transform("short_words", lambda w: F.coalesce(w, F.lit("*")))).alias("frame")]
    left = names.select("name", "customers", "words", "word_0", "word_1", *place)
    right = others.select(
        F.col("name").alias("similar_name"), F.col("customers").alias("similar_name_customers"),
        F.col("words").alias("similar_words"), F.col("other_0").alias("word_0"), F.col("other_1").alias("word_1"), *place,
    )
    edits = F.zip_with("words", "similar_words", _edits)
    return (
        left.join(right, ["frame", "word_0", "word_1"])
        .where("name < similar_name and size(words) = size(similar_words)")
        .withColumn("word_edits", edits)
        .where(F.forall("word_edits", lambda n: n >= 0))
        .select(
            "name", "similar_name",
            F.aggregate("word_edits", F.lit(0), lambda total, n: total + n).alias("edits"),
            F.col("customers").alias("name_customers"), "similar_name_customers",
        )
    )


def _edits(a: Column, b: Column) -> Column:
    """Edits between two words, or -1 if they are more than allowed."""
    edits = F.levenshtein(a, b)
    return F.when(edits * CHARACTERS_PER_EDIT <= F.greatest(F.length(a), F.length(b)), edits).otherwise(-1)


def _similar_words(words: DataFrame) -> DataFrame:
    """Each word with all that are similar to it, itself included.

    Columns: word, other.
    """
    def piece(start: str, text: str = "word") -> Column:
        return F.col(text).substr(F.expr(start) + 1, F.col("end") - F.col("begin"))

    # Where piece i of a word of ``length`` begins and ends.
    def cut(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("k", F.expr(f"int(length div {CHARACTERS_PER_EDIT})"))
            .where("k > 0")
            .withColumn("i", F.explode(F.sequence(F.lit(0), "k")))
            .withColumn("begin", F.expr("int(i * length div (k + 1))"))
            .withColumn("end", F.expr("int((i + 1) * length div (k + 1))"))
        )

    sized = words.where(F.length("word") >= SHORTEST_EDITED).withColumn("own", F.length("word"))
    longer = cut(sized.withColumn("length", F.col("own"))).select(
        F.col("word").alias("other"), "length", "i", piece("begin").alias("piece")
    )
    # Before piece i lie at most i edits, or behind it at most k - i.
    shorter = (
        cut(sized.withColumn("length", F.explode(F.expr("sequence(own, own + int(own div 4))"))))
        .withColumn("low", F.expr("greatest(-i, own - length - (k - i), -begin)"))
        .withColumn("high", F.expr("least(i, own - length + (k - i), own - end)"))
        .where("low <= high")
        .withColumn("shift", F.explode(F.expr("sequence(low, greatest(low, high))")))
        .select("word", "length", "i", piece("begin + shift").alias("piece"))
    )
    found = (
        shorter.join(longer, ["length", "i", "piece"])
        .where(F.col("word") != F.col("other"))
        .select("word", "other")
        .distinct()
        .where(_edits(F.col("word"), F.col("other")) >= 0)
    )
    back = found.select(F.col("other").alias("word"), F.col("word").alias("other"))
    # Names without a first or second longer word have an empty one.
    empty = words.sparkSession.createDataFrame([("",)], "word string")
    same = sized.select("word").union(empty).select("word", F.col("word").alias("other"))
    return found.union(back).distinct().union(same)

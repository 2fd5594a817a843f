"""Words that set the reviews of one movie apart from those of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import ensure_checkpoint_dir

LINE_BREAK = "<br />"
WORDS_PER_MOVIE = 10


def word_uses(reviews: DataFrame) -> DataFrame:
    """How often each word occurs in the distinct reviews of each movie.

    A word is a run of letters in lower case; mark-up for line breaks is no word.  Words
    are counted where the reviews are read, so a much-reviewed movie is reduced to its
    vocabulary before anything is shuffled.
    """
    texts = reviews.filter(F.col("item_id").isNotNull() & F.col("txt").isNotNull()).select("item_id", "txt").distinct()
    runs = F.regexp_extract_all(F.replace("txt", F.lit(LINE_BREAK), F.lit(" ")), F.lit(r"\p{L}+"), F.lit(0))
    words = texts.select("item_id", F.explode(runs).alias("word")).select("item_id", F.lower("word").alias("word"))
    return words.groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("uses"))


def distinctive_words(reviews: DataFrame, k: int = WORDS_PER_MOVIE) -> DataFrame:
    """Each movie's ``k`` words with the highest weight: their uses times the log of their rarity.

    The rarity of a word is the number of movies with any word over the number of movies
    with this one.  A word that all movies share has no weight and is left out.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    uses = word_uses(reviews).checkpoint(eager=True)
    movies = uses.select("item_id").distinct().count()
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("movies"))
    weight = F.col("uses") * F.log(F.lit(float(movies)) / F.col("movies"))
    weighed = uses.join(spread, "word").withColumn("weight", weight).filter(F.col("weight") > 0)
    best = Window.partitionBy("item_id").orderBy(F.desc(F.round("weight", 9)), F.asc("word"))
    ranked = weighed.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "word", "uses", "movies", "weight")

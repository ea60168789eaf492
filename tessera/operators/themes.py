"""Themes of text files without labels, by latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from tessera.session import stored


def file_words(lines: DataFrame) -> DataFrame:
    """``path, words``: all runs of three or more letters of a file's ``line`` rows, lower-cased, repeats kept."""
    words = F.regexp_extract_all(F.lower("line"), F.lit(r"\p{L}{3,}"), F.lit(0))
    return lines.groupBy("path").agg(F.flatten(F.collect_list(words)).alias("words"))


def themes(files: DataFrame, n_themes: int = 20, min_files: int = 3, max_share: float = 0.2,
           vocabulary: int = 1 << 17, steps: int = 60, keywords: int = 10, seed: int = 11) -> DataFrame:
    """``path, theme, share, keywords`` for every row of ``files`` (path, words) and every theme.

    The shares of a file add up to 1.  ``keywords`` are the most probable words
    of the theme.  Words in fewer than ``min_files`` files or in more than
    ``max_share`` of them tell no themes apart and are left out, as are all but
    the ``vocabulary`` most frequent others; a file without any word left has
    the same share of every theme.
    """
    texts = stored(files.select("path", "words"), "theme-words")
    n = texts.count()
    if not n:
        return texts.select("path", F.lit(0).alias("theme"), F.lit(0.0).alias("share"), F.col("words").alias("keywords"))
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary,
                              minDF=min(min_files, n), maxDF=max(max_share * n, min_files)).fit(texts)
    counted = stored(counter.transform(texts).select("path", "features"), "theme-counts")
    model = LDA(k=n_themes, maxIter=steps, seed=seed, subsamplingRate=min(1.0, max(0.05, 2000 / n)),
                learningOffset=10.0, docConcentration=[1.0 / n_themes], topicConcentration=0.02).fit(counted)
    words = counter.vocabulary
    names = [[words[i] for i in row["termIndices"]] for row in model.describeTopics(keywords).collect()]
    shares = model.transform(counted).select("path", vector_to_array("topicDistribution").alias("mix"))
    total = F.aggregate("mix", F.lit(0.0), lambda a, b: a + b)
    mix = F.transform("mix", lambda x: F.when(total > 0, x / total).otherwise(1.0 / n_themes))
    return (shares.select("path", F.posexplode(mix).alias("theme", "share"))
            .withColumn("keywords", F.get(F.array(*(F.array(*map(F.lit, w)) for w in names)), F.col("theme"))))

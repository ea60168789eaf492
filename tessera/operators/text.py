"""Word-frequency operators over text lines split at single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.functions.text import code_points, is_blank_spaces, is_blank_unicode, split_pieces, tokens
from tessera.operators.relational import row_index
from tessera.session import shuffle_partitions


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every piece of every line, empty pieces included: column ``word``."""
    return lines.select(F.explode(split_pieces(line_col)).alias("word"))


def drop_empty_tokens(pieces: DataFrame) -> DataFrame:
    """Remove the empty string and nothing else."""
    return pieces.where(F.col("word") != "")


def unit_pairs(words: DataFrame) -> DataFrame:
    """Pair each token with the count 1."""
    return words.withColumn("count", F.lit(1).cast("long"))


def token_rows(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """One row per non-empty token (column ``word``), with the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", by=()) -> DataFrame:
    """Occurrences of every non-empty token, optionally per ``by`` columns.

    Plan: scan, generate, partial count, one shuffle on the key, final count.
    """
    return (token_rows(lines, line_col, keep=by).groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, k: int, by=(), rank_col: str = "rank") -> DataFrame:
    """The ``k`` most frequent words (count descending, then word), per ``by`` group."""
    order = [F.col("count").desc(), F.col("word").asc()]
    if not by:
        top = counts.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                          "word", "count")
    w = Window.partitionBy(*by).orderBy(*order)
    return (counts.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k).select(*by, rank_col, "word", "count"))


def word_length_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tokens per length in code points."""
    return (token_rows(lines, line_col).groupBy(code_points("word").cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("n_tokens")))


def bigram_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adjacent token pairs within each line, after empty pieces are dropped.

    The token array is computed once in its own projection and paired with
    its own shift by ``arrays_zip``, so a long line costs linear time.
    """
    toks = lines.select(tokens(line_col).alias("t")).where(F.size("t") > 1)
    n = F.size("t") - 1
    pairs = F.arrays_zip(F.slice("t", F.lit(1), n).alias("first"), F.slice("t", F.lit(2), n).alias("second"))
    return (toks.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")))


def document_frequency(lines: DataFrame, doc_col: str = "path") -> DataFrame:
    """Number of distinct documents holding each token."""
    return (token_rows(lines, keep=[doc_col]).select("word", doc_col).distinct()
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_files")))


def inverted_index(lines: DataFrame, doc_col: str = "path") -> DataFrame:
    """Each token with the sorted, distinct list of documents holding it."""
    return (token_rows(lines, keep=[doc_col]).select("word", doc_col).distinct()
            .groupBy("word").agg(F.array_sort(F.collect_list(doc_col)).alias("paths")))


def tf_idf(lines: DataFrame, doc_col: str = "path") -> DataFrame:
    """tf = occurrences / tokens of the document; idf = ln(N / df)."""
    per_doc = word_count(lines, by=[doc_col])
    w_doc = Window.partitionBy(doc_col)
    with_tf = per_doc.withColumn("tf", F.col("count") / F.sum("count").over(w_doc))
    df_counts = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = per_doc.select(doc_col).distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    idf = df_counts.crossJoin(F.broadcast(n_docs)).select(
        "word", F.ln(F.col("n_docs") / F.col("df")).alias("idf"))
    return (with_tf.join(idf, "word")
            .select(doc_col, "word", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf")))


def term_document_matrix(lines: DataFrame, doc_col: str = "path") -> DataFrame:
    """Sparse document-by-word counts with gap-free, sorted integer indices."""
    per_doc = word_count(lines, by=[doc_col])
    docs = row_index(per_doc.select(doc_col).distinct(), [doc_col], "i")
    words = row_index(per_doc.select("word").distinct(), ["word"], "j")
    return (per_doc.join(docs, doc_col).join(words, "word")
            .select("i", "j", F.col("count").alias("v"), doc_col, "word"))


def corpus_file_stats(lines: DataFrame) -> DataFrame:
    """Rows, loads, tokens, empty pieces, blank lines and longest line of every file."""
    pieces = split_pieces("line")
    n_empty = F.size(F.filter(pieces, lambda t: t == ""))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("loaded_at").alias("n_loads"),
        F.sum(F.size(pieces) - n_empty).cast("long").alias("n_tokens"),
        F.sum(n_empty).cast("long").alias("n_empty_pieces"),
        F.sum(F.when(is_blank_spaces("line"), 1).otherwise(0)).cast("long").alias("n_blank_lines"),
        F.max(code_points("line")).alias("max_line_chars"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts found under at least two distinct paths."""
    per_path = (lines.where(~is_blank_unicode("line"))
                .groupBy("line", "path").agg(F.count(F.lit(1)).alias("n")))
    return (per_path.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_paths"), F.sum("n").alias("n_rows"))
            .where(F.col("n_paths") >= 2))


def word_cooccurrence(lines: DataFrame, block: int = 500) -> DataFrame:
    """Lines holding each unordered pair of distinct tokens.

    Identical lines are counted once with their multiplicity.  The sorted tokens
    of a line are cut into blocks of ``block``, and every two blocks meet in a row
    of their own, so the pairs of a very long line are formed by many tasks.
    """
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("weight"))
    words = F.array_sort(F.array_distinct(tokens("line")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(block))
    blocks = counted.select("weight", words.alias("words")).select(
        "weight", F.transform(starts, lambda at: F.slice("words", at, block)).alias("blocks"))
    meetings = (blocks.select("weight", "blocks", F.posexplode("blocks").alias("at", "left"))
                .select("weight", "left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
                .repartition(shuffle_partitions(lines.sparkSession)))
    return (meetings.select("weight", "right", F.explode("left").alias("word_a"))
            .select("weight", "word_a", F.explode("right").alias("word_b")).where("word_a < word_b")
            .groupBy("word_a", "word_b").agg(F.sum("weight").alias("n_lines")))


def topic_keywords(topic_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words that most set a topic apart from the others of its language.

    ``topic_words`` holds ``lang, topic, word, count``.  The score is the
    log-likelihood ratio of the word's frequency inside and outside the topic;
    only words more frequent inside qualify.
    """
    counts = topic_words.groupBy("lang", "topic", "word").agg(F.sum("count").alias("a"))
    sizes = counts.groupBy("lang", "topic").agg(F.sum("a").alias("n1"))
    all_sizes = sizes.groupBy("lang").agg(F.sum("n1").alias("n"))
    # A word's window holds one row for each topic of its language.
    b = F.sum("a").over(Window.partitionBy("lang", "word")) - F.col("a")
    rows = (counts.withColumn("b", b).join(sizes, ["lang", "topic"]).join(all_sizes, "lang")
            .withColumn("n2", F.col("n") - F.col("n1")))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "b", "n1", "n2")}
    inside, outside = (F.col(c) * (F.col("a") + F.col("b")).cast("double") / F.col("n") for c in ("n1", "n2"))
    other = F.when(F.col("b") == 0, 0.0).otherwise(F.col("b") * F.ln(F.col("b") / outside))
    score = 2 * (F.col("a") * F.ln(F.col("a") / inside) + other)
    best = Window.partitionBy("lang", "topic").orderBy(F.desc("score"), "word")
    return (rows.where(exact["a"] * exact["n2"] > exact["b"] * exact["n1"]).withColumn("score", score)
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("lang", "topic", F.col("position").cast("int").alias("position"), "word", "score"))

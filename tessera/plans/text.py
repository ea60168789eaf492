"""Word-frequency jobs over ``corpus_lines`` (and the ``corpus_files`` catalog).

Tokens everywhere: a line split at every single space with empty pieces
dropped; case, punctuation, tabs and Unicode forms are kept as they are.
Each job reads only the columns it needs; the SQL constants beside the jobs
state the same results for DuckDB and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import code_points, pair_line
from tessera.operators import text as T
from tessera.operators.relational import partition_count as count_partitions, repartition_rows
from tessera.operators import wordsets
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over the whole corpus."""
    return T.word_count(_lines(spark, tables_dir).select("line"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines)
WHERE word <> '' GROUP BY word
"""


def word_count_repartitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count after spreading the lines evenly over four partitions first."""
    return T.word_count(repartition_rows(_lines(spark, tables_dir).select("line"), 4))


def word_count_stages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final stage of the staged word count (the stages are written by the command-line job)."""
    pieces = T.tokenize(_lines(spark, tables_dir).select("line"))
    words = T.drop_empty_tokens(pieces)
    return T.unit_pairs(words).groupBy("word").agg(F.sum("count").alias("count"))


def count_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts rendered as the ``('word', count)`` lines the word-count jobs save."""
    return word_count_job(spark, tables_dir).select(pair_line("word", "count").alias("line"))


def first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows in path, line number and load order."""
    return _lines(spark, tables_dir).orderBy("path", "line_no", "loaded_at").limit(10)


FIRST_LINES_SQL = """
SELECT path, line_no, line, loaded_at FROM corpus_lines
ORDER BY path, line_no, loaded_at LIMIT 10
"""


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.word_count(_lines(spark, tables_dir).select("path", "line"), by=["path"])


WORD_COUNT_PER_FILE_SQL = """
SELECT path, word, count(*) AS count
FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines)
WHERE word <> '' GROUP BY path, word
"""


def _with_catalog(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """Each line with one catalog column of its file; uncatalogued paths get NULL."""
    files = read_table(spark, tables_dir, "corpus_files").select("path", column)
    return _lines(spark, tables_dir).select("path", "line").join(files, "path", "left")


def word_count_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.word_count(_with_catalog(spark, tables_dir, "collection"), by=["collection"])


WORD_COUNT_PER_COLLECTION_SQL = """
SELECT f.collection, word, count(*) AS count
FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines) t
LEFT JOIN corpus_files f USING (path)
WHERE word <> '' GROUP BY f.collection, word
"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent tokens, ties broken by the word."""
    return T.top_words(word_count_job(spark, tables_dir), 100)


TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines)
      WHERE word <> '' GROUP BY word)
ORDER BY count DESC, word LIMIT 100
"""


def top_words_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent tokens per catalog language (NULL: unknown or uncatalogued)."""
    counts = T.word_count(_with_catalog(spark, tables_dir, "lang"), by=["lang"])
    return T.top_words(counts, 20, by=["lang"])


TOP_WORDS_PER_LANGUAGE_SQL = """
SELECT lang, rank, word, count FROM (
  SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS INTEGER) AS rank,
         word, count
  FROM (SELECT f.lang, word, count(*) AS count
        FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines) t
        LEFT JOIN corpus_files f USING (path)
        WHERE word <> '' GROUP BY f.lang, word))
WHERE rank <= 20
"""


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.word_length_histogram(_lines(spark, tables_dir).select("line"))


WORD_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n_tokens
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines)
WHERE word <> '' GROUP BY 1
"""


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.bigram_count(_lines(spark, tables_dir).select("line"))


BIGRAM_COUNT_SQL = """
WITH t AS (
  SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS w FROM corpus_lines),
p AS (SELECT w[k] AS first, w[k + 1] AS second
      FROM (SELECT w, unnest(range(1, len(w))) AS k FROM t WHERE len(w) > 1))
SELECT first, second, count(*) AS count FROM p GROUP BY first, second
"""


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.document_frequency(_lines(spark, tables_dir).select("path", "line"))


DOCUMENT_FREQUENCY_SQL = """
SELECT word, count(DISTINCT path) AS n_files
FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines)
WHERE word <> '' GROUP BY word
"""


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.inverted_index(_lines(spark, tables_dir).select("path", "line"))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tf_idf(_lines(spark, tables_dir).select("path", "line"))


TF_IDF_SQL = """
WITH c AS (
  SELECT path, word, count(*) AS n
  FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY path, word),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
t AS (SELECT path, sum(n) AS total FROM c GROUP BY path),
n AS (SELECT count(*) AS n_docs FROM t)
SELECT c.path, c.word, c.n / t.total AS tf, ln(n.n_docs / d.df) AS idf,
       (c.n / t.total) * ln(n.n_docs / d.df) AS tf_idf
FROM c JOIN d USING (word) JOIN t USING (path) CROSS JOIN n
"""


def term_document_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.term_document_matrix(_lines(spark, tables_dir).select("path", "line"))


TERM_DOCUMENT_MATRIX_SQL = """
WITH c AS (
  SELECT path, word, count(*) AS v
  FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY path, word),
p AS (SELECT path, row_number() OVER (ORDER BY path) - 1 AS i FROM (SELECT DISTINCT path FROM c)),
w AS (SELECT word, row_number() OVER (ORDER BY word) - 1 AS j FROM (SELECT DISTINCT word FROM c))
SELECT p.i, w.j, c.v, c.path, c.word FROM c JOIN p USING (path) JOIN w USING (word)
"""


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.corpus_file_stats(_lines(spark, tables_dir).select("path", "line", "loaded_at"))


CORPUS_FILE_STATS_SQL = """
WITH s AS (SELECT path, loaded_at, line, string_split(line, ' ') AS pieces FROM corpus_lines)
SELECT path, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       CAST(sum(len(list_filter(pieces, lambda x: x <> ''))) AS BIGINT) AS n_tokens,
       CAST(sum(len(list_filter(pieces, lambda x: x = ''))) AS BIGINT) AS n_empty_pieces,
       CAST(sum(CASE WHEN rtrim(line, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS n_blank_lines,
       CAST(max(length(line)) AS BIGINT) AS max_line_chars
FROM s GROUP BY path
"""


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.repeated_lines(_lines(spark, tables_dir).select("path", "line"))


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.word_cooccurrence(_lines(spark, tables_dir).select("line"))


WORD_COOCCURRENCE_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter(string_split(line, ' '), lambda x: x <> '')) AS w
           FROM corpus_lines),
u AS (SELECT rid, unnest(w) AS word FROM t)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_lines
FROM u a JOIN u b ON a.rid = b.rid AND a.word < b.word
GROUP BY a.word, b.word
"""


def file_similarity(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of files whose token-count vectors have cosine similarity of at least 0.8."""
    from tessera.operators.similarity import similar_pairs
    return similar_pairs(T.word_count(_lines(spark, tables_dir).select("path", "line"), by=["path"]), threshold)


FILE_SIMILARITY_SQL = """
WITH c AS (
  SELECT path, word, count(*) AS n
  FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY path, word),
s AS (SELECT path, sum(n * n) AS sq FROM c GROUP BY path),
d AS (SELECT a.path AS path_a, b.path AS path_b, sum(a.n * b.n) AS dot
      FROM c a JOIN c b ON a.word = b.word AND a.path < b.path GROUP BY 1, 2)
SELECT path_a, path_b, dot / (sqrt(sa.sq) * sqrt(sb.sq)) AS similarity
FROM d JOIN s sa ON sa.path = d.path_a JOIN s sb ON sb.path = d.path_b
WHERE dot / (sqrt(sa.sq) * sqrt(sb.sq)) >= 0.8
"""


def word_count_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token per UTC day of loading, to see the vocabulary drift."""
    seconds = F.unix_seconds("loaded_at")
    day = F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86_400))) / 86_400).cast("int"))
    return T.word_count(_lines(spark, tables_dir).select(day.alias("day"), "line"), by=["day"])


WORD_COUNT_PER_DAY_SQL = """
SELECT day, word, count(*) AS count
FROM (SELECT CAST(epoch_ms(epoch_ms(loaded_at)) AS DATE) AS day, unnest(string_split(line, ' ')) AS word
      FROM corpus_lines)
WHERE word <> '' GROUP BY day, word
"""


def partition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over how many partitions the lines lie as read and once spread over four."""
    return count_partitions(_lines(spark, tables_dir).select("line"), 4)


def topic_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words that most set each topic's files apart from others of the same language."""
    files = (read_table(spark, tables_dir, "corpus_files").where("lang IS NOT NULL AND topic IS NOT NULL")
             .select("path", "lang", "topic").distinct())
    return T.topic_keywords(word_count_per_file(spark, tables_dir).join(files, "path"))


TOPIC_KEYWORDS_SQL = """
WITH f AS (SELECT DISTINCT path, lang, topic FROM corpus_files WHERE lang IS NOT NULL AND topic IS NOT NULL),
c AS (SELECT lang, topic, word, count(*) AS a
      FROM (SELECT lang, topic, unnest(string_split(line, ' ')) AS word FROM corpus_lines JOIN f USING (path))
      WHERE word <> '' GROUP BY ALL),
s AS (SELECT *, sum(a) OVER (PARTITION BY lang, word) - a AS b, sum(a) OVER (PARTITION BY lang, topic) AS n1,
             sum(a) OVER (PARTITION BY lang) AS n FROM c),
g AS (SELECT lang, topic, word,
             2 * (a * ln(a / (n1 * (a + b) / n)) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / ((n - n1) * (a + b) / n)) END)
             AS score FROM s WHERE a * (n - n1) > b * n1)
SELECT lang, topic, CAST(row_number() OVER (PARTITION BY lang, topic ORDER BY score DESC, word) AS INT) AS position,
       word, score FROM g QUALIFY position <= 20
"""


def frequent_word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of two or more words that at least one in 200 lines holds."""
    return wordsets.frequent_word_sets(read_table(spark, tables_dir, "corpus_lines").select("line"))

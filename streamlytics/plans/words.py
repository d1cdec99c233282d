"""Word jobs over landed text lines (``line_id, source, line_no, arrived_at, line``).

Two tokenisers (see ``functions.text``): space tokens keep case and punctuation, as
written; normalised words are lower-case runs of ASCII letters, digits and underscore.
Counts aggregate map-side before the shuffle, so a word making up several percent of
all words costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.functions.text import space_tokens, word_list
from streamlytics.functions.timecols import utc_date
from streamlytics.operators.layout import compact
from streamlytics.operators.packing import pack_neighbours
from streamlytics.operators.ranking import top_k
from streamlytics.operators.running import DEFAULT_ROWS_PER_BLOCK, running
from streamlytics.operators.sketches import frequent_items
from streamlytics.operators.windows import tumbling
from streamlytics.session import run_dir
from streamlytics.tables import load


def tokens(lines: DataFrame) -> DataFrame:
    """One row per space token: line_id, pos (0-based), token."""
    return lines.select("line_id", F.posexplode(space_tokens("line")).alias("pos", "token"))


def words(lines: DataFrame, *extra) -> DataFrame:
    """One row per normalised word: line_id, pos among the line's words, word, plus ``extra``."""
    return lines.select("line_id", *extra, F.posexplode(word_list("line")).alias("pos", "word"))


def count_tokens(lines: DataFrame) -> DataFrame:
    """Final count of every space token, the empty token included."""
    return (lines.select(F.explode(space_tokens("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def count_words(lines: DataFrame) -> DataFrame:
    """Final count of every normalised word."""
    return (lines.select(F.explode(word_list("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def running_token_counts(lines: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """After every non-empty token occurrence (line_id, then position order), that
    word's count so far."""
    toks = tokens(lines).where(F.col("token") != "").withColumnRenamed("token", "word")
    return running(toks, ["word"], ["line_id", "pos"], {"count": ("count", F.lit(1))},
                   rows_per_block=rows_per_block).select("line_id", "pos", "word", "count")


def windowed_words(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Normalised word counts per tumbling window of arrival time."""
    exploded = lines.select("arrived_at", F.explode(word_list("line")).alias("word"))
    return tumbling(exploded, ["word"], "arrived_at", size, {"count": F.count(F.lit(1))}) \
        .select("window_start", "window_end", "word", "count")


def top_words(lines: DataFrame, size: str = "1 hour", k: int = 10) -> DataFrame:
    """The k most frequent normalised words per tumbling window, ties by word."""
    counted = windowed_words(lines, size)
    return top_k(counted, ["window_start"], [F.desc("count"), F.asc("word")], k) \
        .select("window_start", "rnk", "word", "count")


def growing_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per hour of arrival, the k words whose use grew most over the hour before, ties by word.

    A word has one row per hour, so comparing its hours never gathers its occurrences."""
    counted = windowed_words(lines, "1 hour")
    hours = Window.partitionBy("word").orderBy("window_start")
    before = F.when(F.lag("window_end").over(hours) == F.col("window_start"), F.lag("count").over(hours))
    grown = counted.withColumn("growth", F.col("count") - F.coalesce(before, F.lit(0))).where("growth > 0")
    return top_k(grown, ["window_start"], [F.desc("growth"), F.asc("word")], k) \
        .select("window_start", "rnk", "word", "count", "growth")


def _word_stats(lines: DataFrame, group: str) -> DataFrame:
    """Per group: lines, word occurrences and distinct words (exact, two-level)."""
    per_word = (lines.select(group, F.explode(word_list("line")).alias("word"))
                .groupBy(group, "word").agg(F.count(F.lit(1)).alias("n")))
    stats = per_word.groupBy(group).agg(F.sum("n").alias("words"),
                                        F.count(F.lit(1)).alias("distinct_words"))
    return stats


def source_stats(lines: DataFrame) -> DataFrame:
    """Per source file: rows, distinct line numbers, words and distinct words."""
    per_source = lines.groupBy("source").agg(F.count(F.lit(1)).alias("lines"),
                                             F.count_distinct("line_no").alias("distinct_lines"))
    stats = _word_stats(lines, "source")
    return (per_source.join(stats, "source", "left")
            .select("source", "lines", "distinct_lines",
                    F.coalesce("words", F.lit(0)).alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")))


def daily_vocabulary(lines: DataFrame) -> DataFrame:
    """Per UTC day of arrival: word occurrences and distinct words."""
    dated = lines.withColumn("day", utc_date("arrived_at"))
    days = dated.select("day").distinct()
    stats = _word_stats(dated, "day")
    return (days.join(stats, "day", "left")
            .select("day", F.coalesce("words", F.lit(0)).alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """File lines (source, line_no) that landed more than once."""
    return (lines.groupBy("source", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"),
                 (F.min("line") == F.max("line")).alias("same_text"))
            .where(F.col("copies") > 1))


# Jobs over a folder of tables -------------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "text_lines")


def word_count(spark, base_dir):
    """Batch word count: every space token, case-sensitive, the empty token included."""
    return count_tokens(_lines(spark, base_dir))


def running_word_count(spark, base_dir):
    """Running count of each word after every occurrence."""
    return running_token_counts(_lines(spark, base_dir))


def split_tokens(spark, base_dir):
    """Each line's space tokens with positions."""
    return tokens(_lines(spark, base_dir))


def word_tokens(spark, base_dir):
    """Each line's normalised words with positions."""
    return words(_lines(spark, base_dir)).select("line_id", "pos", "word")


def normalized_word_count(spark, base_dir):
    """Occurrences of every normalised word."""
    return count_words(_lines(spark, base_dir))


def windowed_word_count(spark, base_dir):
    """Normalised word counts per 5-second window of arrival."""
    return windowed_words(_lines(spark, base_dir), "5 seconds")


def window_top_words(spark, base_dir):
    """Top 10 normalised words per hour of arrival."""
    return top_words(_lines(spark, base_dir), "1 hour", 10)


def trending_words(spark, base_dir):
    """Per hour of arrival, the 10 words whose use grew most over the hour before."""
    return growing_words(_lines(spark, base_dir), 10)


def words_per_source(spark, base_dir):
    """Lines, distinct line numbers, words and distinct words per landed file."""
    return source_stats(_lines(spark, base_dir))


def distinct_words_per_day(spark, base_dir):
    """Vocabulary size per UTC day of arrival."""
    return daily_vocabulary(_lines(spark, base_dir))


def repeated_text_lines(spark, base_dir):
    """File lines that landed more than once."""
    return repeated_lines(_lines(spark, base_dir))


def compacted_text_lines(spark, base_dir, partitions: int = 4):
    """The text lines table rewritten into exactly 4 balanced partitions, rows unchanged."""
    return compact(_lines(spark, base_dir), partitions, ["line_id"])


def write_compacted(spark, base_dir, path: str, partitions: int = 4) -> None:
    """Write the compacted table as exactly ``partitions`` files."""
    compacted_text_lines(spark, base_dir, partitions).write.mode("overwrite").parquet(path)


def phrases(line) -> Column:
    """Each two neighbouring normalised words of a line, joined by a space."""
    words = word_list(line)
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), lambda a, b: F.concat_ws(" ", a, b))


def frequent_phrases(spark, base_dir, share: float = 0.001):
    """Phrases that make up a thousandth of a day's text or more, counted to within a twenty-thousandth."""
    found = frequent_items(_lines(spark, base_dir), utc_date("arrived_at"), phrases("line"), share, share / 20)
    return found.select(F.col("group").alias("day"), F.col("item").alias("phrase"), "count", F.col("total").alias("day_phrases"))


# Merged text files hold about this many bytes, and what exceeds the second number is written in parts.
MERGED_BYTES, PART_BYTES = 1 << 20, 1 << 27


def file_sizes(lines: DataFrame) -> DataFrame:
    """Lines and bytes of each landed file, with a byte for every line's end."""
    return lines.groupBy("source").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"))


def write_merged_files(lines: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the lines as text, a folder ``merged_file=N`` for each merged file, by source and line.
    Only a landed file of more than PART_BYTES comes in several parts, each written by a task."""
    ids = lines.groupBy(F.col("source").alias("of")).agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
    places = manifest.join(ids, F.col("source") == F.col("of")).select("of", "merged_file", "first", "last", F.ceil(F.col("bytes") / PART_BYTES).alias("parts"))
    part = F.floor((F.col("line_id") - F.col("first")) * F.col("parts") / (F.col("last") - F.col("first") + 1)).cast("int")
    (lines.join(places, F.col("source") == F.col("of")).select("merged_file", part.alias("part"), "source", "line_id", "line")
     .repartition("merged_file", "part").sortWithinPartitions("merged_file", "part", "source", "line_id")
     .select("merged_file", "part", "line").write.partitionBy("merged_file", "part").text(path))


def landed_file_compaction(spark, base_dir, path: str | None = None):
    """Merge landed text files into files of about 1 MiB; returns which went where."""
    lines = _lines(spark, base_dir)
    packed = run_dir(spark, "merged_files")
    pack_neighbours(file_sizes(lines), "source", "bytes", MERGED_BYTES, "merged_file").write.parquet(f"{packed}/manifest")
    manifest = spark.read.parquet(f"{packed}/manifest")
    write_merged_files(lines, manifest, path or f"{packed}/files")
    return manifest


# DuckDB SQL of the expected results over the same tables, used by the tests

FILE_SIZES_SQL = "SELECT source, count(*)::BIGINT AS lines, sum(strlen(line) + 1)::BIGINT AS bytes FROM text_lines GROUP BY source"

# Exact counts of all phrases per day.
PHRASE_COUNTS_SQL = r"""
SELECT day, phrase, count(*)::BIGINT AS count, sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_phrases
FROM (SELECT day, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS phrase
      FROM (SELECT arrived_at::DATE AS day, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS w FROM text_lines))
GROUP BY day, phrase
"""

# Space tokens per line with JVM split semantics.
LINE_TOKENS_SQL = """
SELECT line_id, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT line_id,
             CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS toks
      FROM text_lines)
"""

# Normalised words per line with their positions and the line's other columns.
LINE_WORDS_SQL = """
SELECT line_id, source, arrived_at, unnest(range(len(ws)))::INTEGER AS pos, unnest(ws) AS word
FROM (SELECT line_id, source, arrived_at,
             list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
      FROM text_lines)
"""

TOKEN_COUNTS_SQL = f"SELECT token AS word, count(*)::BIGINT AS count FROM ({LINE_TOKENS_SQL}) GROUP BY token"

RUNNING_TOKEN_COUNTS_SQL = f"""
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM ({LINE_TOKENS_SQL}) WHERE token <> ''
"""

WORD_POSITIONS_SQL = f"SELECT line_id, pos, word FROM ({LINE_WORDS_SQL})"

WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({LINE_WORDS_SQL}) GROUP BY word"

WINDOWED_WORD_COUNTS_SQL = f"""
SELECT make_timestamp(b * 5000000) AS window_start, make_timestamp(b * 5000000 + 5000000) AS window_end,
       word, count(*)::BIGINT AS count
FROM (SELECT word, epoch_us(arrived_at) // 5000000 AS b FROM ({LINE_WORDS_SQL}))
GROUP BY b, word
"""

HOURLY_TOP_WORDS_SQL = f"""
SELECT window_start, rnk::INTEGER AS rnk, word, count FROM (
  SELECT make_timestamp(b * 3600000000) AS window_start, word, count(*)::BIGINT AS count,
         row_number() OVER (PARTITION BY b ORDER BY count(*) DESC, word) AS rnk
  FROM (SELECT word, epoch_us(arrived_at) // 3600000000 AS b FROM ({LINE_WORDS_SQL}))
  GROUP BY b, word) WHERE rnk <= 10
"""

GROWING_WORDS_SQL = f"""
WITH hourly AS (SELECT epoch_us(arrived_at) // 3600000000 AS h, word, count(*)::BIGINT AS count FROM ({LINE_WORDS_SQL}) GROUP BY ALL)
SELECT make_timestamp(h * 3600000000) AS window_start, rnk::INTEGER AS rnk, word, count, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY growth DESC, word) AS rnk FROM (
    SELECT a.h, a.word, a.count, a.count - coalesce(b.count, 0) AS growth
    FROM hourly a LEFT JOIN hourly b ON a.word = b.word AND b.h = a.h - 1) WHERE growth > 0) WHERE rnk <= 10
"""

SOURCE_STATS_SQL = f"""
SELECT s.source, s.lines, s.distinct_lines, coalesce(w.words, 0)::BIGINT AS words,
       coalesce(w.distinct_words, 0)::BIGINT AS distinct_words
FROM (SELECT source, count(*)::BIGINT AS lines, count(DISTINCT line_no)::BIGINT AS distinct_lines
      FROM text_lines GROUP BY source) s
LEFT JOIN (SELECT source, count(*)::BIGINT AS words, count(DISTINCT word)::BIGINT AS distinct_words
           FROM ({LINE_WORDS_SQL}) GROUP BY source) w USING (source)
"""

DAILY_VOCABULARY_SQL = f"""
SELECT d.day, coalesce(w.words, 0)::BIGINT AS words, coalesce(w.distinct_words, 0)::BIGINT AS distinct_words
FROM (SELECT DISTINCT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day FROM text_lines) d
LEFT JOIN (SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day, count(*)::BIGINT AS words,
                  count(DISTINCT word)::BIGINT AS distinct_words
           FROM ({LINE_WORDS_SQL}) GROUP BY 1) w USING (day)
"""

REPEATED_LINES_SQL = """
SELECT source, line_no, count(*)::BIGINT AS copies, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, count(DISTINCT line) = 1 AS same_text
FROM text_lines GROUP BY source, line_no HAVING count(*) > 1
"""

ALL_TEXT_LINES_SQL = "SELECT line_id, source, line_no, arrived_at, line FROM text_lines"

"""Review text analyses: cleaning, stop-word removal and label and word counts.

``clean_reviews`` is the shared first step: it strips punctuation, lowercases,
tokenizes on the space character, removes stop words and regroups the
surviving tokens per (id, aspect, category, sentiment).

The counting analyses accept cleaned reviews in either of two equivalent
forms: the cleaned rows (``words`` arrays, as stored by the cleaning job) or
the cleaned token stream (one row per surviving token with ``word``, as
returned by ``remove_stopwords``). Counts of word occurrences and of label
rows are the same in both, because regrouping neither adds nor drops a token
and a group without tokens has no row. The token form lets a count skip the
regrouping shuffle altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import empty_as_null, review_tokens, stopword_entry
from reelscope.operators.partitioning import spread
from reelscope.operators.ranking import top_k, top_k_per_group
from reelscope.plans.common import with_scalar

LABELS = ("aspect", "category", "sentiment")
KEY = ("id", "aspect", "category", "sentiment")
TOP_WORDS_K = 5


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with an id and a review, minus stray header rows; empty labels become null."""
    kept = reviews.where(F.col("id").isNotNull() & F.col("review").isNotNull() & (F.col("id") != "id"))
    return kept.select("id", "review", *[empty_as_null(c).alias(c) for c in LABELS])


def load_stopwords(stopwords: DataFrame) -> DataFrame:
    """One row per distinct stop word: the text before the first tab, untrimmed, case kept."""
    entry = stopword_entry("stopword").alias("stopword")
    return stopwords.select(entry).where(F.col("stopword") != "").distinct()


def tokenize_reviews(reviews: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per non-empty token of each usable review row, stop words kept.

    ``pos`` is the 1-based place among the row's non-empty tokens. Reviews are spread
    over at least ``parts`` partitions first, by default one for each core.
    """
    usable = spread(usable_reviews(reviews), parts)
    return usable.select(
        "id", F.posexplode(review_tokens("review")).alias("pos", "word"), *LABELS
    ).select("id", (F.col("pos") + 1).cast("int").alias("pos"), "word", *LABELS)


def remove_stopwords(reviews: DataFrame, stopwords: DataFrame, parts: int | None = None) -> DataFrame:
    """Tokens whose word is not exactly a stop word.

    Written as a left anti join. The stop list is tiny, so Spark's size check
    broadcasts it and the token stream is never shuffled on its (heavily
    skewed) words; a stop list past the broadcast threshold falls back to a
    shuffle join.
    """
    tokens = tokenize_reviews(reviews, parts)
    stop = load_stopwords(stopwords)
    return tokens.join(stop, tokens["word"] == stop["stopword"], "left_anti")


def clean_reviews(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Cleaned rows: surviving tokens regrouped per (id, aspect, category, sentiment).

    Null labels are ordinary group values. Words keep repeats and are ordered
    by token position, then token. ``collect_list`` aggregates partially, so
    each task ships one row per group it holds, not one row per token.
    """
    kept = remove_stopwords(reviews, stopwords)
    grouped = kept.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_tokens"))
    return grouped.select("id", F.transform("_tokens", lambda t: t["word"]).alias("words"), *LABELS)


def _labelled(cleaned: DataFrame, *required: str) -> DataFrame:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cleaned.where(cond)


def word_occurrences(cleaned: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence (repeats within a row included), with the ``keep`` columns."""
    if "words" in cleaned.columns:
        return cleaned.select(*keep, F.explode("words").alias("word"))
    return cleaned.select(*keep, "word")


def label_rows(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned row: its (id, aspect, category, sentiment) and ``n_words``."""
    if "words" in cleaned.columns:
        return cleaned.select(*KEY, F.size("words").alias("n_words"))
    return cleaned.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_words"))


def top_words(cleaned: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    """The ``k`` most frequent words over rows with aspect and category, ties by word."""
    occ = word_occurrences(_labelled(cleaned, "aspect", "category"))
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    return top_k(counts, [F.desc("freq"), F.asc("word")], k)


def category_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per category, over rows with aspect and category."""
    rows = label_rows(_labelled(cleaned, "aspect", "category"))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("total"))


def aspect_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per aspect, over rows with aspect and category."""
    rows = label_rows(_labelled(cleaned, "aspect", "category"))
    return rows.groupBy("aspect").agg(F.count(F.lit(1)).alias("total"))


def aspect_sentiment_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per (aspect, sentiment), both present."""
    rows = label_rows(_labelled(cleaned, "aspect", "sentiment"))
    return rows.groupBy("aspect", "sentiment").agg(F.count(F.lit(1)).alias("total"))


def leading_aspect(counts: DataFrame, sentiment: str) -> DataFrame:
    """The aspect with the most rows of exactly ``sentiment``; a tie goes to the smallest aspect."""
    return top_k(counts.where(F.col("sentiment") == sentiment), [F.desc("total"), F.asc("aspect")], 1)


def most_negative_aspect(cleaned: DataFrame) -> DataFrame:
    return leading_aspect(aspect_sentiment_counts(cleaned), "negative")


def most_positive_aspect(cleaned: DataFrame) -> DataFrame:
    return leading_aspect(aspect_sentiment_counts(cleaned), "positive")


def top_words_by(cleaned: DataFrame, group: str, k: int = TOP_WORDS_K, sentiment: str | None = None) -> DataFrame:
    """The ``k`` most frequent words per value of ``group`` (optionally for one exact sentiment)."""
    rows = _labelled(cleaned, group)
    if sentiment is not None:
        rows = rows.where(F.col("sentiment") == sentiment)
    counts = word_occurrences(rows, group).groupBy(group, "word").agg(F.count(F.lit(1)).alias("freq"))
    return top_k_per_group(counts, [group], [F.desc("freq"), F.asc("word")], k).select(group, "word", "freq")


def top_words_by_category(cleaned: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    return top_words_by(cleaned, "category", k)


def top_positive_words_by_category(cleaned: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    return top_words_by(cleaned, "category", k, sentiment="positive")


def top_negative_words_by_category(cleaned: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    return top_words_by(cleaned, "category", k, sentiment="negative")


def top_words_by_aspect(cleaned: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    return top_words_by(cleaned, "aspect", k)


def review_count_report(cleaned: DataFrame) -> DataFrame:
    """Top words, rows per category and rows per aspect as one (report, label, total) table.

    The label rows are grouped once and shared by the two row counts.
    """
    words = top_words(cleaned).select(
        F.lit("top_words").alias("report"), F.col("word").alias("label"), F.col("freq").alias("total")
    )
    rows = label_rows(_labelled(cleaned, "aspect", "category"))
    cats = rows.groupBy("category").agg(F.count(F.lit(1)).alias("total")).select(
        F.lit("category").alias("report"), F.col("category").alias("label"), "total"
    )
    aspects = rows.groupBy("aspect").agg(F.count(F.lit(1)).alias("total")).select(
        F.lit("aspect").alias("report"), F.col("aspect").alias("label"), "total"
    )
    return words.unionByName(cats).unionByName(aspects)


def sentiment_leader_report(cleaned: DataFrame) -> DataFrame:
    """The aspects leading negative and positive rows, at most one row per sentiment."""
    counts = aspect_sentiment_counts(cleaned).where(F.col("sentiment").isin("negative", "positive"))
    return top_k_per_group(counts, ["sentiment"], [F.desc("total"), F.asc("aspect")], 1)


def category_sentiment_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per (category, sentiment), both present; sentiments compare exactly."""
    rows = label_rows(_labelled(cleaned, "category", "sentiment"))
    return rows.groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("total"))


def stopword_hits(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokens removed by each stop word and their share of all tokens.

    Tokens are counted per word first (partial aggregation), so the join with
    the stop list sees one row per distinct word.
    """
    per_word = tokenize_reviews(reviews).groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    total = per_word.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"))
    stop = load_stopwords(stopwords)
    hits = stop.join(per_word, stop["stopword"] == per_word["word"], "left").select(
        "stopword", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_removed")
    )
    return with_scalar(hits, total).select(
        "stopword", "n_removed", F.try_divide(F.col("n_removed"), F.col("_total")).alias("share")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

USABLE_CTE = """usable AS (
  SELECT id, review, nullif(aspect, '') AS aspect, nullif(category, '') AS category,
         nullif(sentiment, '') AS sentiment
  FROM reviews WHERE id IS NOT NULL AND review IS NOT NULL AND id <> 'id')"""

TOKENS_CTE = r"""tokens AS (
  SELECT id, CAST(row_number() OVER (PARTITION BY rid ORDER BY piece_no) AS INTEGER) AS pos, word,
         aspect, category, sentiment
  FROM (
    SELECT rid, id, aspect, category, sentiment, unnest(pieces) AS word,
           unnest(generate_series(1, len(pieces))) AS piece_no
    FROM (SELECT row_number() OVER () AS rid, id, aspect, category, sentiment,
                 string_split(lower(regexp_replace(review, '["\n\r,.!?:;()\[\]+\-*/]', ' ', 'g')), ' ') AS pieces
          FROM usable))
  WHERE word <> '')"""

STOP_CTE = r"""stop AS (
  SELECT DISTINCT split_part(stopword, chr(9), 1) AS stopword FROM stopwords
  WHERE split_part(stopword, chr(9), 1) <> '')"""

KEPT_TOKENS_CTE = """kept AS (SELECT * FROM tokens WHERE word NOT IN (SELECT stopword FROM stop))"""

CLEANED_CTE = f"""{USABLE_CTE}, {TOKENS_CTE}, {STOP_CTE}, {KEPT_TOKENS_CTE},
cleaned AS (
  SELECT id, list(word ORDER BY pos, word) AS words, aspect, category, sentiment
  FROM kept GROUP BY id, aspect, category, sentiment)"""

LOAD_STOPWORDS_SQL = f"WITH {STOP_CTE} SELECT stopword FROM stop"

TOKENIZE_REVIEWS_SQL = f"WITH {USABLE_CTE}, {TOKENS_CTE} SELECT id, pos, word, aspect, category, sentiment FROM tokens"

REMOVE_STOPWORDS_SQL = f"""WITH {USABLE_CTE}, {TOKENS_CTE}, {STOP_CTE}, {KEPT_TOKENS_CTE}
SELECT id, pos, word, aspect, category, sentiment FROM kept"""

CLEAN_REVIEWS_SQL = f"WITH {CLEANED_CTE} SELECT id, words, aspect, category, sentiment FROM cleaned"

TOP_WORDS_SQL = f"""WITH {CLEANED_CTE}
SELECT word, count(*) AS freq FROM (SELECT unnest(words) AS word FROM cleaned WHERE aspect IS NOT NULL AND category IS NOT NULL)
GROUP BY word ORDER BY freq DESC, word ASC LIMIT 5"""

CATEGORY_COUNTS_SQL = f"""WITH {CLEANED_CTE}
SELECT category, count(*) AS total FROM cleaned WHERE aspect IS NOT NULL AND category IS NOT NULL GROUP BY category"""

ASPECT_COUNTS_SQL = f"""WITH {CLEANED_CTE}
SELECT aspect, count(*) AS total FROM cleaned WHERE aspect IS NOT NULL AND category IS NOT NULL GROUP BY aspect"""

_LEADER_SQL = """WITH {cte}
SELECT aspect, sentiment, count(*) AS total FROM cleaned
WHERE aspect IS NOT NULL AND sentiment = '{sentiment}' GROUP BY aspect, sentiment
ORDER BY total DESC, aspect ASC LIMIT 1"""

MOST_NEGATIVE_ASPECT_SQL = _LEADER_SQL.format(cte=CLEANED_CTE, sentiment="negative")
MOST_POSITIVE_ASPECT_SQL = _LEADER_SQL.format(cte=CLEANED_CTE, sentiment="positive")

_TOP_BY_SQL = """WITH {cte}
SELECT {group}, word, freq FROM (
  SELECT {group}, word, count(*) AS freq,
         row_number() OVER (PARTITION BY {group} ORDER BY count(*) DESC, word ASC) AS rn
  FROM (SELECT {group}, unnest(words) AS word FROM cleaned WHERE {group} IS NOT NULL {extra})
  GROUP BY {group}, word)
WHERE rn <= 5"""

TOP_WORDS_BY_CATEGORY_SQL = _TOP_BY_SQL.format(cte=CLEANED_CTE, group="category", extra="")
TOP_POSITIVE_WORDS_BY_CATEGORY_SQL = _TOP_BY_SQL.format(
    cte=CLEANED_CTE, group="category", extra="AND sentiment = 'positive'"
)
TOP_NEGATIVE_WORDS_BY_CATEGORY_SQL = _TOP_BY_SQL.format(
    cte=CLEANED_CTE, group="category", extra="AND sentiment = 'negative'"
)
TOP_WORDS_BY_ASPECT_SQL = _TOP_BY_SQL.format(cte=CLEANED_CTE, group="aspect", extra="")

REVIEW_COUNT_REPORT_SQL = f"""WITH {CLEANED_CTE},
labelled AS (SELECT * FROM cleaned WHERE aspect IS NOT NULL AND category IS NOT NULL)
SELECT * FROM (
  SELECT 'top_words' AS report, word AS label, count(*) AS total
  FROM (SELECT unnest(words) AS word FROM labelled) GROUP BY word ORDER BY total DESC, label ASC LIMIT 5)
UNION ALL SELECT 'category', category, count(*) FROM labelled GROUP BY category
UNION ALL SELECT 'aspect', aspect, count(*) FROM labelled GROUP BY aspect"""

SENTIMENT_LEADER_REPORT_SQL = f"""WITH {CLEANED_CTE},
counts AS (SELECT aspect, sentiment, count(*) AS total FROM cleaned
           WHERE aspect IS NOT NULL AND sentiment IS NOT NULL GROUP BY aspect, sentiment)
SELECT * FROM (SELECT * FROM counts WHERE sentiment = 'negative' ORDER BY total DESC, aspect LIMIT 1)
UNION ALL
SELECT * FROM (SELECT * FROM counts WHERE sentiment = 'positive' ORDER BY total DESC, aspect LIMIT 1)"""

CATEGORY_SENTIMENT_COUNTS_SQL = f"""WITH {CLEANED_CTE}
SELECT category, sentiment, count(*) AS total FROM cleaned
WHERE category IS NOT NULL AND sentiment IS NOT NULL GROUP BY category, sentiment"""

STOPWORD_HITS_SQL = f"""WITH {USABLE_CTE}, {TOKENS_CTE}, {STOP_CTE}
SELECT s.stopword, CAST(count(t.word) AS BIGINT) AS n_removed,
       count(t.word) / (SELECT count(*) FROM tokens) AS share
FROM stop s LEFT JOIN tokens t ON t.word = s.stopword GROUP BY s.stopword"""

"""Word statistics over cleaned reviews and label statistics over raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.ranking import top_k, top_k_per_group
from reelscope.plans.common import with_scalar
from reelscope.plans.reviews import CLEANED_CTE, KEY, USABLE_CTE, label_rows, usable_reviews, word_occurrences

MIN_SPLIT_OCCURRENCES = 20


def word_document_frequency(cleaned: DataFrame, parts: int | None = None) -> DataFrame:
    """Per word: occurrences, cleaned rows containing it and distinct reviews containing it.

    Counted in three nested aggregations (row, review, word). Words are dealt out with
    their review's id, into ``parts`` partitions if given, for the first two; the last one is partially
    aggregated, so a very common word never gathers its rows in one task.
    """
    dealt = word_occurrences(cleaned, *KEY).repartition(*([parts] if parts else []), "id", "word")
    per_row = dealt.groupBy("word", *KEY).agg(F.count(F.lit(1)).alias("_c"))
    per_review = per_row.groupBy("word", "id").agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_rows"))
    return per_review.groupBy("word").agg(
        F.sum("_c").cast("bigint").alias("freq"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def word_tfidf_by_category(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words of each category with the highest tf * ln(N / df), score > 0.

    tf counts a word's occurrences in the category, df the categories using
    it, N the categories present. A word every category uses scores 0 and
    never appears.
    """
    rows = cleaned.where(F.col("category").isNotNull())
    tf = word_occurrences(rows, "category").groupBy("category", "word").agg(F.count(F.lit(1)).alias("tf"))
    # Each word's window holds at most one row per category.
    with_df = tf.withColumn("_df", F.count(F.lit(1)).over(Window.partitionBy("word")))
    n_categories = tf.agg(F.count_distinct("category").alias("_n"))
    scored = with_scalar(with_df, n_categories).withColumn(
        "score", F.col("tf") * F.log(F.col("_n") / F.col("_df"))
    ).where(F.col("score") > 0)
    best = top_k_per_group(scored, ["category"], [F.desc("score"), F.asc("word")], k)
    return best.select("category", "word", "tf", "score")


def adjacent_pairs(words) -> F.Column:
    """The (first, second) pairs of adjacent entries of an array, in order."""
    words = F.col(words) if isinstance(words, str) else words
    n = F.size(words)
    pairs = F.transform(
        F.sequence(F.lit(1), n - 1), lambda i: F.struct(words[i - 1].alias("first"), words[i].alias("second"))
    )
    return F.when(n >= 2, pairs).otherwise(F.array())


def top_bigrams(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent adjacent word pairs within cleaned rows; ties by first, then second.

    Adjacency is within a cleaned row's ordered ``words``, so this needs the row form.
    """
    pairs = cleaned.select(F.explode(adjacent_pairs("words")).alias("p")).select("p.first", "p.second")
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("freq"))
    return top_k(counts, [F.desc("freq"), F.asc("first"), F.asc("second")], k)


def word_sentiment_split(cleaned: DataFrame, min_occurrences: int = MIN_SPLIT_OCCURRENCES) -> DataFrame:
    """Per word with enough occurrences: positive and negative occurrences and the positive share."""
    rows = cleaned.where(F.col("sentiment").isin("positive", "negative"))
    occ = word_occurrences(rows, "sentiment")
    counts = occ.groupBy("word").agg(
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_negative"),
    )
    total = F.col("n_positive") + F.col("n_negative")
    return counts.where(total >= min_occurrences).withColumn("positive_share", F.col("n_positive") / total)


def review_length_stats(cleaned: DataFrame) -> DataFrame:
    """Cleaned row length in words per (category, sentiment), nulls as ordinary values."""
    n = F.col("n_words")
    return label_rows(cleaned).groupBy("category", "sentiment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(n).alias("avg_words"),
        F.max(n).cast("bigint").alias("max_words"),
        F.sum(n).cast("bigint").alias("total_words"),
    )


def sentiment_share_by_aspect(cleaned: DataFrame) -> DataFrame:
    """Per aspect: rows, exact 'positive' and 'negative' rows and their shares."""
    rows = label_rows(cleaned.where(F.col("aspect").isNotNull()))
    counts = rows.groupBy("aspect").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_negative"),
    )
    return counts.select(
        "*",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_share"),
        (F.col("n_negative") / F.col("n_rows")).alias("negative_share"),
    )


def shared_review_texts(reviews: DataFrame) -> DataFrame:
    """Review texts carried by at least two distinct ids, with those ids sorted as text."""
    pairs = usable_reviews(reviews).select("review", "id").distinct()
    grouped = pairs.groupBy("review").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("n_ids") >= 2)


def label_combinations(reviews: DataFrame) -> DataFrame:
    """Per (aspect, category): distinct label rows and distinct reviews carrying the pair."""
    labels = usable_reviews(reviews).select(*KEY).distinct()
    per_review = labels.groupBy("aspect", "category", "id").agg(F.count(F.lit(1)).alias("_labels"))
    return per_review.groupBy("aspect", "category").agg(
        F.sum("_labels").cast("bigint").alias("n_labels"), F.count(F.lit(1)).alias("n_reviews")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

WORD_DOCUMENT_FREQUENCY_SQL = f"""WITH {CLEANED_CTE},
occ AS (SELECT id, aspect, category, sentiment, unnest(words) AS word FROM cleaned)
SELECT word, count(*) AS freq,
       count(DISTINCT (id, aspect, category, sentiment)) AS n_rows, count(DISTINCT id) AS n_reviews
FROM occ GROUP BY word"""

WORD_TFIDF_BY_CATEGORY_SQL = f"""WITH {CLEANED_CTE},
occ AS (SELECT category, unnest(words) AS word FROM cleaned WHERE category IS NOT NULL),
tf AS (SELECT category, word, count(*) AS tf FROM occ GROUP BY category, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT category) AS n FROM cleaned WHERE category IS NOT NULL),
scored AS (SELECT tf.category, tf.word, tf.tf, tf.tf * ln(n.n / df.df) AS score
           FROM tf JOIN df ON tf.word = df.word, n)
SELECT category, word, tf, score FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, word ASC) AS rn
  FROM scored WHERE score > 0) WHERE rn <= 5"""

TOP_BIGRAMS_SQL = f"""WITH {CLEANED_CTE},
pairs AS (SELECT words[i] AS first, words[i + 1] AS second
          FROM (SELECT words, unnest(range(1, len(words))) AS i FROM cleaned WHERE len(words) >= 2))
SELECT first, second, count(*) AS freq FROM pairs GROUP BY first, second
ORDER BY freq DESC, first ASC, second ASC LIMIT 20"""

WORD_SENTIMENT_SPLIT_SQL = f"""WITH {CLEANED_CTE},
occ AS (SELECT sentiment, unnest(words) AS word FROM cleaned WHERE sentiment IN ('positive', 'negative'))
SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
FROM occ GROUP BY word HAVING count(*) >= 20"""

REVIEW_LENGTH_STATS_SQL = f"""WITH {CLEANED_CTE}
SELECT category, sentiment, count(*) AS n_rows, avg(len(words)) AS avg_words,
       CAST(max(len(words)) AS BIGINT) AS max_words, CAST(sum(len(words)) AS BIGINT) AS total_words
FROM cleaned GROUP BY category, sentiment"""

SENTIMENT_SHARE_BY_ASPECT_SQL = f"""WITH {CLEANED_CTE}
SELECT aspect, count(*) AS n_rows, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share,
       count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_share
FROM cleaned WHERE aspect IS NOT NULL GROUP BY aspect"""

SHARED_REVIEW_TEXTS_SQL = f"""WITH {USABLE_CTE}
SELECT review, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM usable GROUP BY review HAVING count(DISTINCT id) >= 2"""

LABEL_COMBINATIONS_SQL = f"""WITH {USABLE_CTE},
labels AS (SELECT DISTINCT id, aspect, category, sentiment FROM usable)
SELECT aspect, category, count(*) AS n_labels, count(DISTINCT id) AS n_reviews
FROM labels GROUP BY aspect, category"""

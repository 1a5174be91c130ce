"""Vocabulary queries: word frequencies, hash collisions and lexicon expansion."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.operators import lexicons, vocabulary
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql

VOCABULARY_COUNTS_SQL = f"""
WITH {sql.LABELLED}
SELECT word, count(*) AS n_occurrences, count(DISTINCT record_id) AS n_records,
       count(DISTINCT record_id) FILTER (label = 1) AS n_toxic_records,
       list_contains({sql.STOP_WORDS}, word) AS is_stop_word
FROM (SELECT record_id, label, unnest(regexp_extract_all(clean_text, '[a-z]+')) AS word
      FROM labelled)
GROUP BY word"""


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts overall and in toxic comments, and flag stop words."""
    return vocabulary.word_counts(inputs.labelled(spark, data_dir))


HASH_COLLISION_REPORT_SQL = f"""
WITH {sql.TERMS},
counts AS (SELECT token, count(*) AS n FROM occurrences GROUP BY token)
SELECT bucket, count(*) AS n_distinct_tokens, sum(n)::BIGINT AS n_occurrences,
       first(token ORDER BY n DESC, token) AS top_token, max(n) AS top_occurrences,
       coalesce(sum(n) FILTER (list_contains({sql.KEYWORDS}, token)), 0)::BIGINT
           AS keyword_occurrences
FROM counts JOIN buckets USING (token) GROUP BY bucket"""


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions per bucket, showing where other tokens outnumber a keyword."""
    return vocabulary.summarize_buckets(inputs.read_tokenized_comments(spark, data_dir))


COMMUNITY_TOP_WORDS_SQL = f"""
WITH {sql.LABELLED}, {sql.CONTENT_WORDS},
frequencies AS (
    SELECT token, count(DISTINCT record_id) AS doc_freq FROM occurrences GROUP BY token),
weighted AS (
    SELECT community, token AS word, count(*) AS n_occurrences,
           count(*) * ln(((SELECT count(*) FROM labelled) + 1) / (doc_freq + 1)) AS weight
    FROM occurrences JOIN labelled USING (record_id) JOIN frequencies USING (token)
    WHERE label = 1 AND community IS NOT NULL GROUP BY community, token, doc_freq)
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY round(weight, 6) DESC, word)::INT AS rank,
       word, n_occurrences, weight
FROM weighted QUALIFY rank <= 10"""


def community_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by TF-IDF weight in each community's toxic comments."""
    return vocabulary.top_toxic_words(inputs.labelled(spark, data_dir), "community")


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary growth across dump files to check that there are enough hash buckets."""
    return vocabulary.estimate_vocabulary_growth(
        inputs.read_tokenized_comments(spark, data_dir), "dump_file"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in toxic and in non-toxic comments."""
    return vocabulary.estimate_frequent_words(inputs.labelled(spark, data_dir))


def _expansion_step_sql(step: int) -> str:
    return f"""
added_{step} AS MATERIALIZED (
    SELECT token, {step} AS round_no, count(*) AS n_records, count(flagged.record_id) AS n_flagged,
           n_flagged / (n_records + 20) AS strength
    FROM held LEFT JOIN (
        SELECT DISTINCT record_id FROM held JOIN listed_{step - 1} USING (token)
    ) AS flagged USING (record_id)
    WHERE regexp_full_match(token, '[a-z]+') AND token NOT IN (FROM listed_{step - 1})
    GROUP BY token HAVING n_flagged > 0 ORDER BY strength DESC, token LIMIT 10),
listed_{step} AS (FROM listed_{step - 1} UNION ALL SELECT token FROM added_{step})"""


LEXICON_EXPANSION_SQL = f"""
WITH {sql.LABELLED}, {sql.TOKENS},
held AS MATERIALIZED (SELECT DISTINCT * FROM occurrences),
listed_0 AS (SELECT unnest({sql.KEYWORDS}) AS token),
{",".join(_expansion_step_sql(step) for step in range(1, 6))}
{" UNION ALL ".join(f"SELECT * FROM added_{step}" for step in range(1, 6))}"""


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the lexicon with 50 words that co-occur with its keywords, to cover missed slang."""
    return lexicons.expand_lexicon(inputs.read_tokenized_comments(spark, data_dir))

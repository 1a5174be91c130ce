"""Moderation reports on toxicity rates and the accuracy of keyword-based labels."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.functions.utc import utc_month
from barbwatch.operators import audits, lexicons, trends
from barbwatch.operators.labelling import get_latest_verdicts
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.sources.tables import read_table

TOXICITY_BY_COMMUNITY_SQL = f"""
WITH {sql.LABELLED}
SELECT community, date_trunc('month', {sql.to_utc("created_at")})::DATE AS month_start,
       count(*) AS n_records, count(*) FILTER (label = 1) AS n_toxic, avg(label) AS toxic_rate,
       count(DISTINCT author) FILTER (label = 1 AND author <> '[deleted]') AS n_toxic_authors
FROM labelled GROUP BY ALL"""


def toxicity_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the toxicity rate and distinct toxic author count by community and month."""
    month = utc_month("created_at").alias("month_start")
    return trends.aggregate_toxicity(
        inputs.labelled(spark, data_dir), ["community", month]
    )


TOXICITY_DAILY_TREND_SQL = f"""
WITH {sql.LABELLED},
daily AS (
    SELECT {sql.to_utc("created_at")}::DATE AS created_date, count(*) AS n_records,
           count(*) FILTER (label = 1) AS n_toxic, avg(label) AS toxic_rate
    FROM labelled WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT *, sum(n_toxic) OVER week / sum(n_records) OVER week AS toxic_rate_7d FROM daily
WINDOW week AS (ORDER BY created_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def toxicity_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily toxicity rate and the trailing seven-day rate."""
    return trends.compute_daily_trend(inputs.labelled(spark, data_dir))


TOP_TOXIC_AUTHORS_SQL = f"""
WITH {sql.LABELLED},
authors AS (
    SELECT author, count(DISTINCT comment_id) AS n_comments,
           count(DISTINCT comment_id) FILTER (label = 1) AS n_toxic_comments,
           count(DISTINCT community) FILTER (label = 1) AS n_communities
    FROM labelled WHERE author <> '[deleted]' GROUP BY author)
SELECT row_number() OVER (ORDER BY n_toxic_comments DESC, author)::INT AS rank, *
FROM authors WHERE n_toxic_comments > 0 QUALIFY rank <= 100"""


def top_toxic_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 authors by toxic comment count."""
    return trends.most_toxic_authors(inputs.labelled(spark, data_dir))


KEYWORD_REPORT_SQL = f"""
WITH {sql.LABELLED}, {sql.TOKENS}, {sql.VERDICTS},
hits AS (
    SELECT record_id, token AS keyword, count(*) AS n,
           count(*) OVER (PARTITION BY record_id) AS n_keywords
    FROM occurrences WHERE list_contains({sql.KEYWORDS}, token) GROUP BY record_id, token)
SELECT keyword, coalesce(sum(n), 0)::BIGINT AS n_occurrences, count(n) AS n_records,
       count(*) FILTER (n_keywords = 1) AS n_alone, count(verdict) AS n_reviewed,
       count(*) FILTER (verdict) AS n_confirmed, n_confirmed / nullif(n_reviewed, 0) AS "precision"
FROM (SELECT unnest({sql.KEYWORDS}) AS keyword)
LEFT JOIN hits USING (keyword) LEFT JOIN verdicts USING (record_id) GROUP BY keyword"""


def keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's match count, sole-match count and precision against verdicts."""
    verdicts = get_latest_verdicts(inputs.reviews(spark, data_dir))
    return audits.keyword_statistics(
        inputs.read_tokenized_comments(spark, data_dir), verdicts
    )


WEAK_LABEL_AUDIT_SQL = f"""
WITH {sql.LABELLED}, {sql.VERDICTS}
SELECT dump_file, {sql.confusion_counts_sql("verdict", "label = 1")},
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, (tn + tp) / count(*) AS accuracy
FROM labelled JOIN verdicts USING (record_id) GROUP BY dump_file"""


def weak_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate keyword labels against moderator verdicts for each dump file."""
    verdicts = get_latest_verdicts(inputs.reviews(spark, data_dir))
    return audits.label_agreement(
        inputs.labelled(spark, data_dir), verdicts, ["dump_file"]
    )


KEYWORD_ERRORS_BY_LANGUAGE_SQL = f"""
WITH {sql.labelled("documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1)", "text")},
misfires AS (
    SELECT lang, keyword, count(*) AS n
    FROM (SELECT lang, unnest(list_intersect(tokens, {sql.KEYWORDS})) AS keyword
          FROM labelled WHERE toxic = 0)
    GROUP BY ALL)
SELECT lang, {sql.confusion_counts_sql("toxic = 1", "label = 1")},
       (SELECT first(keyword ORDER BY n DESC, keyword) FROM misfires
        WHERE misfires.lang IS NOT DISTINCT FROM labelled.lang) AS top_false_keyword
FROM labelled GROUP BY lang"""


def keyword_errors_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the English keywords' errors by language on a labelled multilingual corpus."""
    return audits.keyword_errors(
        inputs.read_labelled_documents(spark, data_dir), "toxic", ["lang"]
    )


LEXICON_COMPARISON_SQL = f"""
WITH {sql.LABELLED}, {sql.TOKENS}, {sql.USABLE_TERMS},
flags AS (
    SELECT DISTINCT lexicon, record_id, label
    FROM occurrences JOIN usable_terms USING (token) JOIN labelled USING (record_id))
SELECT lexicon, (SELECT count(*) FROM usable_terms AS u WHERE u.lexicon = l.lexicon) AS n_terms,
       count(record_id) AS n_flagged, count(*) FILTER (label = 0) AS n_gained,
       (SELECT count(*) FROM labelled WHERE label = 1) - count(*) FILTER (label = 1) AS n_lost
FROM (SELECT DISTINCT lexicon FROM lexicons) AS l LEFT JOIN flags USING (lexicon)
GROUP BY lexicon"""


def lexicon_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the corpus with each alternative lexicon and compare against the default labels."""
    entries = read_table(spark, data_dir, "lexicons")
    lexicons.report_ignored_terms(entries)
    return lexicons.compare_lexicons(inputs.labelled(spark, data_dir), entries)
